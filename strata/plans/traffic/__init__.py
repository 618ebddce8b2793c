"""Reports on visitors and visits over the raw ``access_log`` table.

Rows sharing ``log_file, line_no`` are copies of one record and count once. Unless a job
says otherwise, it counts valid records with a readable time, as the hourly report does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.functions.weblog import log_timestamp
from strata.operators import traffic as ops
from strata.operators import weblog
from strata.plans.common import input_paths, load_sql, persist_table
from strata.plans.weblog import parsed_log


def _records(parsed: DataFrame, *more: str) -> DataFrame:
    """One row per record: its key, client, time and path, and the columns ``more``."""
    ts = log_timestamp(F.col("time_local")).alias("ts")
    return weblog.distinct_records(parsed.select("log_file", "line_no", "remote_addr", ts, "request", *more))


def timed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records whose time is readable."""
    return _records(weblog.valid_requests(parsed_log(spark, tables_dir))).where("ts is not null")


def _written(spark: SparkSession, tables_dir: str, name: str, report: DataFrame, out_dir: str | None) -> DataFrame:
    return persist_table(spark, report, work_dir(spark, name, out_dir=out_dir), inputs=input_paths(tables_dir, "access_log"))


def site_visits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return all visits: a client's records with no pause of over 30 minutes between them."""
    return _written(spark, tables_dir, "site_visits", ops.site_visits(timed_requests(spark, tables_dir)), out_dir)


def page_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where visits go on to from each page."""
    return ops.page_flow(timed_requests(spark, tables_dir))


def daily_visitors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return page views, visitors and new visitors per day."""
    return _written(spark, tables_dir, "daily_visitors", ops.daily_visitors(timed_requests(spark, tables_dir)), out_dir)


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors of each week come back in later weeks."""
    return ops.visitor_retention(timed_requests(spark, tables_dir))


def client_peak_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's busiest minute, failed requests included."""
    records = _records(weblog.long_enough(parsed_log(spark, tables_dir)))
    return ops.client_peak_rates(records.where("ts is not null"))


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that were asked for but not found (status 404), with the page that most requests came from."""
    missing = parsed_log(spark, tables_dir).where("status = 404")
    return ops.broken_links(_records(missing, "http_referer"))


# Queries with a DuckDB statement of their result.
EXPECTED_SQL_QUERIES = (
    "site_visits",
    "page_flow",
    "daily_visitors",
    "visitor_retention",
    "client_peak_rates",
    "broken_links",
)


def expected_sql(name: str) -> str:
    """DuckDB SQL stating the result of query ``name``."""
    return load_sql("strata.plans.weblog", "parsed_access_log") + "\n" + load_sql(__name__, name)
