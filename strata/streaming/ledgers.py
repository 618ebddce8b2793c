"""Monthly profit kept up to date from a stream of ledger lines.

The streaming state holds the first copy of every trade. A micro-batch writes the
trades it touched, as they stand then, so its work depends on what arrived and not on how much
came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators import ledger as ops
from strata.streaming import LEDGER_FILES_SCHEMA, _batches, _start, read_arrivals

BOOKED_AS = ("ledger", "id", "own_path", "own_line")


def start_monthly_profit(spark: SparkSession, source_dir: str, out_dir: str, **trigger) -> StreamingQuery:
    """Book ledger lines as they arrive: repeated trade ids count once, unreadable lines are set aside.

    A trade is known by its ledger and id, any other line by its own place. Of a trade's copies the one
    with the smallest path and line number counts, in whatever order they come.
    """
    stream = read_arrivals(spark, source_dir, LEDGER_FILES_SCHEMA, trigger.pop("max_files_per_trigger", None))
    parsed = ops.parse_ledger_lines(stream)
    trade = F.col("valid") & F.col("ledger").isin(*ops.TRADE_LEDGERS)
    kind = F.when(trade, "trade").when(F.col("valid"), "expense").otherwise("quarantine")
    lines = parsed.select(
        kind.alias("kind"),
        "ledger",
        "id",
        F.when(~trade, F.col("path")).alias("own_path"),
        F.when(~trade, F.col("line_no")).alias("own_line"),
        F.struct(
            "path", "line_no", "quantity", "unit_price", "day", "amount", F.when(~F.col("valid"), F.col("line")).alias("line")
        ).alias("entry"),
    )
    booked = lines.groupBy("kind", *BOOKED_AS).agg(F.min("entry").alias("entry"))
    return _start(booked, out_dir, "monthly_profit", lambda batch, _: batch, partition_by=["kind"], output_mode="update", **trigger)


def read_entries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counted trades and expenses so far."""
    rows = _batches(spark, out_dir).where("kind <> 'quarantine'")
    latest = rows.groupBy(*BOOKED_AS).agg(F.min("entry").alias("entry"))
    return latest.select("ledger", "id", "entry.quantity", "entry.unit_price", "entry.day", "entry.amount")


def read_monthly_profit(spark: SparkSession, out_dir: str, complete_only: bool = False) -> DataFrame:
    """Monthly profit so far, or only that of months in which all three ledgers have entries."""
    return ops.monthly_profit(read_entries(spark, out_dir), complete_only)


def read_ledger_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The unreadable lines so far."""
    rows = _batches(spark, out_dir).where("kind = 'quarantine'")
    return rows.select("entry.path", "entry.line_no", "entry.line")
