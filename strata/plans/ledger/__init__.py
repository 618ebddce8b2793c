"""Ledger jobs over the ``ledger_files`` table (``path, line_no, line``).

Paths look like ``ledger/<ledger>/<yyyy>/<MM>/<file>.csv``; the folder names
the ledger (purchase, sell or other).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.operators import ledger as ops
from strata.plans.common import input_paths, load_sql, persist_table
from strata.sources.tables import read_table
from strata.sources.versions import current_path

# Month reported by the single-month jobs unless another is given.
DEFAULT_MONTH = "2021-03"

PARSED_COLUMNS = ("path", "line_no", "ledger", "valid", "id", "quantity", "unit_price", "day", "amount")

# Partition column of the ingest table: the ledger of a counted entry, or
# 'quarantine' for an unreadable line.
INGEST_TABLE = "table"


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_ledger_lines(read_table(spark, tables_dir, "ledger_files"))


def entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted trades and expense lines, straight from the raw lines."""
    return ops.counted_entries(parsed_lines(spark, tables_dir))


def parse_ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields and validity of every ledger line."""
    return parsed_lines(spark, tables_dir).select(*PARSED_COLUMNS)


def ingest_rows(parsed: DataFrame) -> DataFrame:
    """Counted entries and quarantined lines as the rows of one ingest table."""
    counted = ops.counted_entries(parsed).select(
        *ops.ENTRY_COLUMNS,
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("line"),
        F.col("ledger").alias(INGEST_TABLE),
    )
    bad = ops.invalid_lines(parsed).select(
        *[F.lit(None).cast(t).alias(c) for c, t in zip(ops.ENTRY_COLUMNS, ENTRY_TYPES)],
        "path",
        "line_no",
        "line",
        F.lit("quarantine").alias(INGEST_TABLE),
    )
    return counted.unionByName(bad)


ENTRY_TYPES = ("string", "bigint", "bigint", "bigint", "date", "bigint")


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Counted entries of the purchase, sales and expense tables written by the ingest."""
    return (
        spark.read.parquet(current_path(spark, path))
        .where(F.col(INGEST_TABLE).isin(*ops.LEDGERS))
        .select(*ops.ENTRY_COLUMNS)
    )


def read_ledger_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(current_path(spark, path)).where(F.col(INGEST_TABLE) == "quarantine").select(
        "path", "line_no", "line"
    )


def ledger_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the purchase, sales and expense tables and the quarantine; return the entries.

    The tables are partitions of one written table (``table=purchase`` and
    so on), produced by one job; every run writes a new version.
    """
    path = work_dir(spark, "ledger_ingest", out_dir=out_dir)
    persist_table(
        spark,
        ingest_rows(parsed_lines(spark, tables_dir)),
        path,
        inputs=input_paths(tables_dir, "ledger_files"),
        partition_by=[INGEST_TABLE],
    )
    return read_entries(spark, path)


def line_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money of every counted purchase and sale."""
    return ops.counted_trades(parsed_lines(spark, tables_dir)).select("ledger", "id", "amount")


def filter_month(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Counted entries dated in ``month``."""
    return ops.filter_month(entries(spark, tables_dir), month).select("ledger", "id", "day", "amount")


def purchase_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase money per month."""
    return ops.ledger_total(entries(spark, tables_dir), "purchase")


def sales_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales money per month."""
    return ops.ledger_total(entries(spark, tables_dir), "sell")


def expense_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other costs per month."""
    return ops.ledger_total(entries(spark, tables_dir), ops.EXPENSE_LEDGER)


def monthly_profit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the ledgers (quarantining bad lines), then write and return monthly profit."""
    root = work_dir(spark, "monthly_profit", out_dir=out_dir)
    counted = ledger_ingest(spark, tables_dir, out_dir=root)
    return persist_table(spark, ops.monthly_profit(counted), f"{root}/profit")


def profit_for_month(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """One row of profit for ``month``."""
    return ops.profit_for_month(entries(spark, tables_dir), month)


def profit_complete_months(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profit for the months in which all three ledgers have entries.

    Each ledger's monthly totals, with their entry counts, are written first
    as the record of which ledger has arrived for which month; the report is
    built from that record.
    """
    root = work_dir(spark, "profit_complete_months", out_dir=out_dir)
    totals = persist_table(
        spark,
        ops.ledger_month_totals(entries(spark, tables_dir)),
        f"{root}/ledger_month_totals",
        inputs=input_paths(tables_dir, "ledger_files"),
    )
    return ops.profit_from_totals(totals, complete_only=True)


def late_entry_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far entries filed in a later month changed the profit of months already closed."""
    return ops.late_entry_adjustments(ops.counted_entries(parsed_lines(spark, tables_dir), "path"))


# Queries with a DuckDB statement of their result.
EXPECTED_SQL_QUERIES = (
    "parse_ledger_lines",
    "ledger_ingest",
    "line_amounts",
    "filter_month",
    "purchase_total",
    "sales_total",
    "expense_total",
    "monthly_profit",
    "profit_for_month",
    "profit_complete_months",
    "late_entry_adjustments",
)


def expected_sql(name: str) -> str:
    """DuckDB SQL stating the result of query ``name``."""
    return load_sql(__name__, "counted_entries") + "\n" + load_sql(__name__, name)
