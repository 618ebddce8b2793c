"""Text forms of times and numbers at their limits."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.numbers import short_double
from strata.functions.weblog import hour_key


def test_hour_key_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 doesn't exist in New York on this day.
        df = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' as ts")
        assert df.select(hour_key(F.col("ts"))).first()[0] == "2024031002"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_short_double_is_exact_for_all_sizes(spark):
    values = [0.0, 5.0, 0.1, 1e-19, -2.5e-7, 1e21, 12345678.0, 123456789.5, -1.25e300, 5e-324]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", short_double(F.col("x")).alias("s")).collect()
    for r in rows:
        assert float(r["s"]) == r["x"] and "E" not in r["s"] and "." in r["s"]
        assert len(r["s"]) <= len(format(Decimal(repr(r["x"])), "f")) + 2
