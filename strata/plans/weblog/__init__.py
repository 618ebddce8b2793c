"""Traffic reports over the raw ``access_log`` table.

``access_log`` holds ``log_file, line_no, line, received_at``; rows sharing
``log_file, line_no`` are copies of one record. Every job reads only the
columns it needs and counts each record once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.operators import weblog as ops
from strata.plans.common import input_paths, load_sql, persist_table
from strata.sources.sinks import write_table
from strata.sources.tables import read_table
from strata.sources.versions import current_path

# Default allow-list of the page reports; matched exactly and case-sensitively.
DEFAULT_PAGES = (
    "/",
    "/about",
    "/feed/",
    "/archive/",
    "/contact",
    "/posts/river-stones/",
    "/posts/lantern-notes/",
    "/tag/kettle/",
)

PARSED_COLUMNS = ("log_file", "line_no", *ops.PARSED_FIELDS, "valid")


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines with their record key; ``received_at`` is never read."""
    return read_table(spark, tables_dir, "access_log").select("log_file", "line_no", "line")


def parsed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed raw rows, copies still present (reports drop them after filtering)."""
    return ops.parse_access_log(raw_lines(spark, tables_dir))


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parsed row per record, with the validity flag."""
    records = ops.distinct_records(raw_lines(spark, tables_dir))
    return ops.parse_access_log(records).select(*PARSED_COLUMNS)


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and raw line of every valid record."""
    rows = ops.valid_requests(parsed_log(spark, tables_dir)).select("log_file", "line_no", "line")
    return ops.distinct_records(rows)


def filter_pages(
    spark: SparkSession, tables_dir: str, pages: Sequence[str] = DEFAULT_PAGES
) -> DataFrame:
    """Valid records on the page allow-list, with path and client address."""
    rows = ops.filter_pages(parsed_log(spark, tables_dir), pages)
    return ops.distinct_records(rows.select("log_file", "line_no", "request", "remote_addr"))


def log_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wall-clock time of every record with enough tokens (null when unparseable)."""
    rows = ops.long_enough(parsed_log(spark, tables_dir)).select(
        "log_file", "line_no", "time_local"
    )
    rows = ops.distinct_records(rows)
    return rows.withColumn("ts", ops.log_timestamp(F.col("time_local")))


def hour_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``yyyyMMddHH`` bucket of every record whose time parses."""
    rows = ops.with_log_time(ops.long_enough(parsed_log(spark, tables_dir)))
    rows = rows.where(F.col("hour").isNotNull()).select("log_file", "line_no", "hour")
    return ops.distinct_records(rows)


def referer_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referer domain of every record with enough tokens."""
    rows = ops.long_enough(parsed_log(spark, tables_dir)).select(
        "log_file", "line_no", ops.referer_domain(F.col("http_referer")).alias("domain")
    )
    return ops.distinct_records(rows)


def user_agent_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-agent key of every record with enough tokens."""
    rows = ops.long_enough(parsed_log(spark, tables_dir)).select(
        "log_file", "line_no", F.col("http_user_agent").alias("user_agent")
    )
    return ops.distinct_records(rows)


def _report(spark, tables_dir, name, report, out_dir):
    path = work_dir(spark, name, out_dir=out_dir)
    return persist_table(spark, report, path, inputs=input_paths(tables_dir, "access_log"))


def page_views(
    spark: SparkSession,
    tables_dir: str,
    pages: Sequence[str] = DEFAULT_PAGES,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return views per listed page."""
    report = ops.page_views(parsed_log(spark, tables_dir), pages)
    return _report(spark, tables_dir, "page_views", report, out_dir)


def page_unique_ips(
    spark: SparkSession,
    tables_dir: str,
    pages: Sequence[str] = DEFAULT_PAGES,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return exact distinct addresses per listed page."""
    report = ops.page_unique_ips(parsed_log(spark, tables_dir), pages)
    return _report(spark, tables_dir, "page_unique_ips", report, out_dir)


def hourly_views(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return valid records per hour bucket."""
    report = ops.hourly_views(parsed_log(spark, tables_dir))
    return _report(spark, tables_dir, "hourly_views", report, out_dir)


def user_agent_views(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return valid records per user-agent key."""
    report = ops.user_agent_views(parsed_log(spark, tables_dir))
    return _report(spark, tables_dir, "user_agent_views", report, out_dir)


def referer_domain_views(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return valid records per referer domain."""
    report = ops.referer_domain_views(parsed_log(spark, tables_dir))
    return _report(spark, tables_dir, "referer_domain_views", report, out_dir)


def hourly_page_views(
    spark: SparkSession, tables_dir: str, pages: Sequence[str] = DEFAULT_PAGES
) -> DataFrame:
    """Valid listed-page records per hour and page."""
    return ops.hourly_page_views(parsed_log(spark, tables_dir), pages)


def invalid_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per reason they are unusable, for monitoring the ingest."""
    return ops.invalid_line_report(parsed_log(spark, tables_dir))


def approx_page_unique_ips(
    spark: SparkSession, tables_dir: str, pages: Sequence[str] = DEFAULT_PAGES
) -> DataFrame:
    """Sketched distinct addresses per listed page."""
    return ops.approx_page_unique_ips(parsed_log(spark, tables_dir), pages)


def approx_hourly_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct addresses per hour bucket."""
    return ops.approx_hourly_unique_ips(parsed_log(spark, tables_dir))


def approx_heavy_pages(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Paths carrying at least ``share`` of valid traffic."""
    return ops.heavy_pages(parsed_log(spark, tables_dir), share)


# ---------------------------------------------------------------------------
# Ingest: one pass over the raw log into a typed request table and quarantine.
# ---------------------------------------------------------------------------

INGEST_OUTCOME = "outcome"


def ingest_records(records: DataFrame) -> DataFrame:
    """Rows of the ingest table for de-duplicated raw records.

    Valid records keep their typed fields and ``ts``; invalid ones keep only
    their key and raw line. ``outcome`` ('request' or 'quarantine') is the
    partition column, so both outputs come from a single scan and shuffle.
    """
    parsed = ops.parse_access_log(records)
    ts = ops.log_timestamp(F.col("time_local"))
    valid = F.col("valid")
    typed = [F.when(valid, F.col(c)).alias(c) for c in ops.PARSED_FIELDS]
    return parsed.select(
        "log_file",
        "line_no",
        *typed[:3],
        F.when(valid, ts).alias("ts"),
        *typed[3:],
        F.when(~valid, F.col("line")).alias("line"),
        F.when(valid, F.lit("request")).otherwise(F.lit("quarantine")).alias(INGEST_OUTCOME),
    )


REQUEST_COLUMNS = (
    "log_file",
    "line_no",
    "remote_addr",
    "remote_user",
    "time_local",
    "ts",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
)


def read_request_table(spark: SparkSession, path: str) -> DataFrame:
    """The typed request table written by :func:`access_log_ingest` (its current version)."""
    return spark.read.parquet(current_path(spark, path)).where(F.col(INGEST_OUTCOME) == "request").select(*REQUEST_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined raw lines written by :func:`access_log_ingest` (its current version)."""
    return spark.read.parquet(current_path(spark, path)).where(F.col(INGEST_OUTCOME) == "quarantine").select(
        "log_file", "line_no", "line"
    )


def access_log_ingest(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the raw log: drop repeated deliveries, validate, write both outputs.

    Re-running writes a new version of both outputs, which replaces the
    earlier one for readers. Returns the typed request table.
    """
    path = work_dir(spark, "access_log_ingest", out_dir=out_dir)
    records = ops.distinct_records(raw_lines(spark, tables_dir))
    persist_table(
        spark,
        ingest_records(records),
        path,
        inputs=input_paths(tables_dir, "access_log"),
        partition_by=[INGEST_OUTCOME],
    )
    return read_request_table(spark, path)


# Names the delivery that added a record; null for those of the first load.
DELIVERY = "delivery"


def _ingest_table(spark: SparkSession, path: str) -> DataFrame:
    """The current ingest table, whose files may lack the delivery column."""
    table = current_path(spark, path)
    schema = spark.read.parquet(table).drop(DELIVERY).schema.add(DELIVERY, "string")
    return spark.read.schema(schema).parquet(table)


def ingest_delivery(spark: SparkSession, delivery: DataFrame, path: str, name: str) -> DataFrame:
    """Add the records of ``delivery`` that the ingest table at ``path`` lacks; return its request table.

    ``delivery`` has raw lines (``log_file, line_no, line``), and ``is_new`` tells which requests came with
    the delivery ``name``. Rows already there aren't touched. Running it again, also after a run that stopped
    half-way, adds what is still missing. Of the table's keys, only those of files in the delivery are compared.
    Don't run two deliveries at once.
    """
    arrived = ops.distinct_records(delivery.select("log_file", "line_no", "line"))
    files = delivery.select("log_file").distinct()
    known = _ingest_table(spark, path).select(*ops.RECORD_KEY).join(files, "log_file", "left_semi")
    added = ingest_records(arrived.join(known, list(ops.RECORD_KEY), "left_anti")).withColumn(DELIVERY, F.lit(name))
    write_table(added, current_path(spark, path), mode="append", partition_by=[INGEST_OUTCOME])
    requests = _ingest_table(spark, path).where(F.col(INGEST_OUTCOME) == "request")
    return requests.select(*REQUEST_COLUMNS, F.col(DELIVERY).eqNullSafe(F.lit(name)).alias("is_new"))


# Day whose delivery is added by default, and how many days before it the delivery begins.
DELIVERY_DAY = dt.date(2024, 4, 30)
DELIVERY_OVERLAP_DAYS = 1


def log_ingest_incremental(
    spark: SparkSession, tables_dir: str, day: dt.date = DELIVERY_DAY, out_dir: str | None = None
) -> DataFrame:
    """Load what was received before ``day`` (UTC), then add the delivery of that day and later.

    The delivery begins a day early, so part of it was loaded before. Returns the whole request table.
    """
    path = work_dir(spark, "log_ingest_incremental", out_dir=out_dir)
    log, inputs = read_table(spark, tables_dir, "access_log"), input_paths(tables_dir, "access_log")
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    earlier = log.where(F.col("received_at") < F.lit(start)).select("log_file", "line_no", "line")
    persist_table(spark, ingest_records(ops.distinct_records(earlier)), path, inputs, partition_by=[INGEST_OUTCOME])
    delivery = log.where(F.col("received_at") >= F.lit(start - dt.timedelta(days=DELIVERY_OVERLAP_DAYS)))
    return ingest_delivery(spark, delivery, path, day.isoformat())


def log_kpi_report(
    spark: SparkSession,
    tables_dir: str,
    pages: Sequence[str] = DEFAULT_PAGES,
    out_dir: str | None = None,
) -> DataFrame:
    """All five traffic reports from one pass over the raw log.

    The raw lines are read once by the ingest, which writes the typed,
    de-duplicated request table and the quarantine; the five reports are
    computed from that table, each written as its own table, and returned
    as one ``(kpi, key, value)`` union.
    """
    root = work_dir(spark, "log_kpi_report", out_dir=out_dir)
    requests = access_log_ingest(spark, tables_dir, out_dir=root)
    parsed = requests.withColumn("valid", F.lit(True))
    reports = {
        "page_views": (ops.page_views(parsed, pages, key=None), "request", "pv"),
        "page_unique_ips": (ops.page_unique_ips(parsed, pages), "request", "ips"),
        "hourly_views": (ops.hourly_views(parsed, key=None), "hour", "pv"),
        "user_agent_views": (ops.user_agent_views(parsed, key=None), "user_agent", "pv"),
        "referer_domain_views": (ops.referer_domain_views(parsed, key=None), "domain", "pv"),
    }
    parts = []
    for kpi, (report, key_col, value_col) in reports.items():
        written = persist_table(spark, report, f"{root}/{kpi}")
        parts.append(ops.kpi_rows(kpi, written, key_col, value_col))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Queries with a DuckDB statement of their result, over tables registered
# as views under their own names (used by the tests as an independent check).
EXPECTED_SQL_QUERIES = (
    "parse_access_log",
    "valid_requests",
    "filter_pages",
    "page_views",
    "page_unique_ips",
    "hourly_views",
    "hourly_page_views",
    "user_agent_views",
    "referer_domain_views",
    "log_timestamp",
    "hour_key",
    "referer_domain",
    "user_agent_key",
    "invalid_line_report",
    "access_log_ingest",
    "log_ingest_incremental",
    "log_kpi_report",
)


def expected_sql(name: str) -> str:
    """DuckDB SQL stating the result of query ``name`` (shared parsing CTEs first)."""
    return load_sql(__name__, "parsed_access_log") + "\n" + load_sql(__name__, name)
