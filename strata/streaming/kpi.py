"""All five traffic reports kept up to date from one stream of access log lines.

Each line is read and compared with earlier deliveries once. A micro-batch turns its new
records into partial counts of every report in one aggregate, and sets unusable lines aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.weblog import referer_domain
from strata.operators import weblog as ops
from strata.streaming import ACCESS_LOG_SCHEMA, _batches, _start, read_arrivals

UNIQUE_IPS = "page_unique_ips"
QUARANTINE = "quarantine"


def _entry(applies: Column, kpi: str, key: Column, member: Column | None = None, line_no: Column | None = None) -> Column:
    """What a record adds to one report, null where it doesn't count for it."""
    nothing = F.lit(None)
    return F.when(applies, F.struct(
        F.lit(kpi).alias("kpi"),
        key.cast("string").alias("key"),
        (nothing if member is None else member).cast("string").alias("member"),
        (nothing if line_no is None else line_no).cast("long").alias("line_no"),
    ))


def partial_reports(records: DataFrame, pages: Sequence[str]) -> DataFrame:
    """``kpi, key, member, line_no, n`` from one row per record (``log_file, line_no, line``).

    ``member`` is the client address where different ones are counted. Unusable lines come as
    ``quarantine`` with their file as the key, their number and the line itself as the member.
    """
    parsed = ops.with_log_time(ops.parse_access_log(records))
    valid, c = F.col("valid"), F.col
    listed = valid & c("request").isin(list(pages))
    entries = F.array(
        _entry(listed, "page_views", c("request")),
        _entry(listed, UNIQUE_IPS, c("request"), member=c("remote_addr")),
        _entry(valid & c("hour").isNotNull(), "hourly_views", c("hour")),
        _entry(valid, "user_agent_views", c("http_user_agent")),
        _entry(valid, "referer_domain_views", referer_domain(c("http_referer"))),
        _entry(~valid, QUARANTINE, c("log_file"), member=c("line"), line_no=c("line_no")),
    )
    added = parsed.select(F.inline(F.array_compact(entries)))
    return added.groupBy("kpi", "key", "member", "line_no").agg(F.count(F.lit(1)).alias("n"))


def start_log_kpi_report(
    spark: SparkSession, source_dir: str, out_dir: str, pages: Sequence[str], **trigger
) -> StreamingQuery:
    """Keep all reports up to date with the lines that arrive, each record counting once however often it comes."""
    stream = read_arrivals(spark, source_dir, ACCESS_LOG_SCHEMA, trigger.pop("max_files_per_trigger", None))
    records = stream.select("log_file", "line_no", "line").dropDuplicates(list(ops.RECORD_KEY))
    return _start(
        records, out_dir, "log_kpi_report", lambda batch, _: partial_reports(batch, pages), partition_by=["kpi"], **trigger
    )


def read_log_kpi_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """``kpi, key, value`` of all reports, over what has arrived so far."""
    rows = _batches(spark, out_dir).where(F.col("kpi") != QUARANTINE)
    members = rows.groupBy("kpi", "key", "member").agg(F.sum("n").alias("n"))
    value = F.when(F.col("kpi") == UNIQUE_IPS, F.count(F.lit(1))).otherwise(F.sum("n"))
    return members.groupBy("kpi", "key").agg(value.alias("value"))


def read_kpi_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The unusable lines so far."""
    rows = _batches(spark, out_dir).where(F.col("kpi") == QUARANTINE)
    return rows.select(F.col("key").alias("log_file"), "line_no", F.col("member").alias("line"))
