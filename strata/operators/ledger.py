"""Ledger operators: parse delimited ledger lines, de-duplicate trades, total by month.

Three ledgers share one line table: purchases and sales hold trades
``id,quantity,unit_price,yyyy-MM-dd``; the expense ledger ("other") holds
``yyyy-MM-dd,amount``. A line's ledger is the folder it was filed under.
A trade's money is quantity × unit price in 64-bit integers; a trade id
repeated within a ledger counts once, taking the copy filed first (smallest
path, then line number). Every valid expense line counts.

Months come from the entry's own date, never from its file, so late entries
filed under a later month are booked in the month they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import strict_int

TRADE_LEDGERS = ("purchase", "sell")
EXPENSE_LEDGER = "other"
LEDGERS = (*TRADE_LEDGERS, EXPENSE_LEDGER)

# A date written yyyy-MM-dd with exactly four, two and two digits.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

ENTRY_COLUMNS = ("ledger", "id", "quantity", "unit_price", "day", "amount")


def strict_date(text: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``, else null."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def ledger_of(path: Column) -> Column:
    """The ledger named by the second ``/``-separated part of a path."""
    return F.get(F.split(path, "/"), 1)


def parse_ledger_lines(files: DataFrame, path: str = "path", line: str = "line") -> DataFrame:
    """Add ``ledger, valid, id, quantity, unit_price, day, amount`` to raw lines.

    One trailing carriage return is removed and the line is split at every
    tab and comma. Typed fields are null on invalid lines; ``valid`` is never
    null. A product that does not fit 64 bits makes the line invalid.
    """
    text = F.col(line)
    text = F.when(text.endswith("\r"), F.expr(f"substr(`{line}`, 1, length(`{line}`) - 1)")).otherwise(text)
    # A one-element generator splits each line once; filters the optimizer
    # pushes below the field projection then read the split fields instead
    # of splitting the line again for every field they mention.
    split = files.select(
        "*",
        F.explode(F.array(F.struct(F.split(text, "[\t,]", -1).alias("f"), ledger_of(F.col(path)).alias("l")))).alias(
            "_split"
        ),
    )
    fields = F.col("_split.f")
    n = F.size(fields)
    ledger = F.col("_split.l")

    t_id = strict_int(F.get(fields, 0))
    t_qty = strict_int(F.get(fields, 1))
    t_price = strict_int(F.get(fields, 2))
    t_day = strict_date(F.get(fields, 3))
    t_amount = F.try_multiply(t_qty, t_price)
    trade_ok = (
        ledger.isin(*TRADE_LEDGERS)
        & (n >= 4)
        & t_id.isNotNull()
        & t_day.isNotNull()
        & t_amount.isNotNull()
    )

    e_day = strict_date(F.get(fields, 0))
    e_amount = strict_int(F.get(fields, 1))
    expense_ok = (ledger == EXPENSE_LEDGER) & (n >= 2) & e_day.isNotNull() & e_amount.isNotNull()

    trade_ok = F.coalesce(trade_ok, F.lit(False))
    expense_ok = F.coalesce(expense_ok, F.lit(False))
    return split.select(
        *files.columns,
        ledger.alias("ledger"),
        (trade_ok | expense_ok).alias("valid"),
        F.when(trade_ok, t_id).alias("id"),
        F.when(trade_ok, t_qty).alias("quantity"),
        F.when(trade_ok, t_price).alias("unit_price"),
        F.when(trade_ok, t_day).when(expense_ok, e_day).alias("day"),
        F.when(trade_ok, t_amount).when(expense_ok, e_amount).alias("amount"),
    )


def counted_trades(parsed: DataFrame, *more: str) -> DataFrame:
    """One row per (ledger, trade id): the copy with the smallest (path, line_no), and its columns ``more``.

    ``min`` over a struct compares field by field, so it keeps the whole
    first-filed copy; it is an ordinary aggregate, computed partially in
    each task, so even a trade id repeated very often stays cheap.
    """
    first = F.min(
        F.struct("path", "line_no", "quantity", "unit_price", "day", "amount")
    ).alias("first")
    return (
        parsed.where(F.col("valid") & F.col("ledger").isin(*TRADE_LEDGERS))
        .groupBy("ledger", "id")
        .agg(first)
        .select("ledger", "id", "first.quantity", "first.unit_price", "first.day", "first.amount", *[f"first.{c}" for c in more])
    )


def counted_expenses(parsed: DataFrame, *more: str) -> DataFrame:
    """Every valid expense line, identical lines included."""
    return parsed.where(F.col("valid") & (F.col("ledger") == EXPENSE_LEDGER)).select(*ENTRY_COLUMNS, *more)


def counted_entries(parsed: DataFrame, *more: str) -> DataFrame:
    """Counted trades and expense lines: ``ledger, id, quantity, unit_price, day, amount`` and the line's columns ``more``."""
    return counted_trades(parsed, *more).unionByName(counted_expenses(parsed, *more))


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Unreadable lines with their path and line number."""
    return parsed.where(~F.col("valid")).select("path", "line_no", "line")


def month_of(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def month_range(month: str) -> tuple[str, str]:
    """First day of ``month`` ('yyyy-MM') and of the month after it."""
    year, mon = (int(p) for p in month.split("-"))
    nxt = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}-{mon:02d}-01", f"{nxt[0]:04d}-{nxt[1]:02d}-01"


def filter_month(entries: DataFrame, month: str) -> DataFrame:
    """Entries dated in ``month``, as a half-open date range."""
    first, after = month_range(month)
    return entries.where((F.col("day") >= F.lit(first).cast("date")) & (F.col("day") < F.lit(after).cast("date")))


def ledger_total(entries: DataFrame, ledger: str) -> DataFrame:
    """``(month, total)``: money of one ledger per month with entries."""
    return (
        entries.where(F.col("ledger") == ledger)
        .groupBy(month_of(F.col("day")).alias("month"))
        .agg(F.sum("amount").cast("bigint").alias("total"))
    )


def ledger_month_totals(entries: DataFrame) -> DataFrame:
    """``(ledger, month, total, entries)``: one row per ledger and month with entries."""
    return entries.groupBy("ledger", month_of(F.col("day")).alias("month")).agg(
        F.sum("amount").cast("bigint").alias("total"), F.count(F.lit(1)).alias("entries")
    )


def _sum_for(ledger: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("ledger") == ledger, F.col("total"))), F.lit(0)).cast("bigint")


def profit_from_totals(totals: DataFrame, complete_only: bool = False) -> DataFrame:
    """``(month, sell, purchase, other, profit)`` from per-ledger monthly totals.

    A missing ledger counts as 0. With ``complete_only`` a month is reported
    only when all three ledgers have entries in it.
    """
    out = totals.groupBy("month").agg(
        _sum_for("sell").alias("sell"),
        _sum_for("purchase").alias("purchase"),
        _sum_for(EXPENSE_LEDGER).alias("other"),
        F.count_distinct("ledger").alias("_ledgers"),
    )
    if complete_only:
        out = out.where(F.col("_ledgers") == len(LEDGERS))
    return out.select(
        "month",
        "sell",
        "purchase",
        "other",
        (F.col("sell") - F.col("purchase") - F.col("other")).alias("profit"),
    )


def monthly_profit(entries: DataFrame, complete_only: bool = False) -> DataFrame:
    """Monthly profit for every month any ledger covers (or only complete months)."""
    return profit_from_totals(ledger_month_totals(entries), complete_only)


def profit_for_month(entries: DataFrame, month: str) -> DataFrame:
    """Exactly one row for ``month``; all zeros when no ledger has entries in it.

    An aggregate without grouping always yields one row.
    """
    def total(ledger: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("ledger") == ledger, F.col("amount"))), F.lit(0)
        ).cast("bigint")

    sums = filter_month(entries, month).agg(
        total("sell").alias("sell"),
        total("purchase").alias("purchase"),
        total(EXPENSE_LEDGER).alias("other"),
    )
    return sums.select(
        F.lit(month).alias("month"),
        "sell",
        "purchase",
        "other",
        (F.col("sell") - F.col("purchase") - F.col("other")).alias("profit"),
    )


def filing_month(path: Column) -> Column:
    """The month ('yyyy-MM') a line was filed under: the third and fourth parts of its path."""
    parts = F.split(path, "/")
    return F.concat_ws("-", F.get(parts, 2), F.get(parts, 3))


def late_entry_adjustments(entries: DataFrame) -> DataFrame:
    """``month, profit_at_close, profit, adjustment, late_entries`` from counted entries with their ``path``.

    An entry filed under a later month than its own came after its month was closed. The profit at closing
    time leaves such entries out; the adjustment is what they changed.
    """
    month = month_of(F.col("day"))
    signed = F.when(F.col("ledger") == "sell", F.col("amount")).otherwise(-F.col("amount"))
    late = filing_month(F.col("path")) > month
    sums = entries.groupBy(month.alias("month")).agg(
        F.coalesce(F.sum(F.when(~late, signed)), F.lit(0)).cast("bigint").alias("profit_at_close"),
        F.sum(signed).cast("bigint").alias("profit"),
        F.count_if(late).alias("late_entries"),
    )
    adjustment = (F.col("profit") - F.col("profit_at_close")).alias("adjustment")
    return sums.select("month", "profit_at_close", "profit", adjustment, "late_entries")
