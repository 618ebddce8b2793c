"""Recommender jobs over the ``ratings`` table (``user_id, item_id, pref, rated_at``).

The full job writes the recommender's stages as tables: the user preference
vectors, the item co-occurrence and the scores; the scores are computed from
the written co-occurrence table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.plans.common import input_paths, load_sql, persist_table
from strata.sources.sinks import read_text_lines, write_text_version
from strata.sources.tables import read_table


def default_users() -> Column:
    """Users scored by :func:`recommend_for_users` unless others are chosen."""
    return F.col("user_id") % 10 == 7


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def stage_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the working ratings (rows with a preference) and the quarantine of the rest."""
    root = work_dir(spark, "stage_ratings", out_dir=out_dir)
    raw = _ratings(spark, tables_dir)
    staged = raw.withColumn(
        "table", F.when(F.col("pref").isNotNull(), F.lit("working")).otherwise(F.lit("quarantine"))
    )
    written = persist_table(
        spark, staged, root, inputs=input_paths(tables_dir, "ratings"), partition_by=["table"]
    )
    return written.where(F.col("table") == "working").select(
        "user_id", "item_id", "pref", "rated_at"
    )


# Queries with a DuckDB statement of their result.
EXPECTED_SQL_QUERIES = (
    "stage_ratings",
)


def expected_sql(name: str) -> str:
    """DuckDB SQL stating the result of query ``name``."""
    return load_sql(__name__, "rated_items") + "\n" + load_sql(__name__, name)
