"""Web access-log operators: parsing, validation and traffic reports.

Every report counts *records*. A log delivery may repeat a line, and rows
sharing a record key (by default ``log_file, line_no``) are copies of one
record, so they count once. Reports filter and project first and drop copies
afterwards: copies are identical, so the filters commute with de-duplication,
and only the few columns a report needs are shuffled. Pass ``key=None`` when
the input already holds one row per record (the ingested request table).

Counts are plain ``groupBy`` aggregates, which Spark computes partially in
each task before the shuffle, so a hot page or a crawler address does not
concentrate rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.weblog import (
    MIN_TOKENS,
    hour_key,
    log_fields,
    log_timestamp,
    log_tokens,
    referer_domain,
)

RECORD_KEY = ("log_file", "line_no")

PARSED_FIELDS = (
    "remote_addr",
    "remote_user",
    "time_local",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
)


def distinct_records(df: DataFrame, key: Sequence[str] | None = RECORD_KEY) -> DataFrame:
    """One row per record; identity when ``key`` is None.

    ``df`` must hold the key and only columns determined by the record.
    Copies of a record are identical, so a plain ``distinct`` over those
    columns drops them: a hash aggregate with no per-group buffers, computed
    partially in every task.
    """
    if key is None:
        return df
    missing = set(key) - set(df.columns)
    if missing:
        raise ValueError(f"record key columns missing: {sorted(missing)}")
    return df.distinct()


def parse_access_log(log: DataFrame, line: str = "line") -> DataFrame:
    """Add the parsed fields, ``n_tokens`` and ``valid`` to raw log rows.

    ``valid`` is true exactly when the line has at least 12 tokens and a
    numeric status below 400; it is never null. Other columns are kept.
    """
    # A one-element generator splits each line once. Filters that the
    # optimizer pushes below the field projection then read the tokens
    # instead of splitting the line again for every field they mention.
    split = log.select("*", F.explode(F.array(log_tokens(F.col(line)))).alias("_tokens"))
    tokens = F.col("_tokens")
    fields = log_fields(tokens)
    return split.select(
        *log.columns,
        *[fields[name].alias(name) for name in PARSED_FIELDS],
        F.size(tokens).alias("n_tokens"),
        fields["valid"].alias("valid"),
    )


def with_log_time(parsed: DataFrame) -> DataFrame:
    """Add ``ts`` (wall-clock timestamp or null) and its ``hour`` bucket."""
    ts = log_timestamp(F.col("time_local"))
    return parsed.withColumn("ts", ts).withColumn("hour", hour_key(F.col("ts")))


def long_enough(parsed: DataFrame) -> DataFrame:
    """Records with at least 12 tokens, valid or not."""
    return parsed.where(F.col("n_tokens") >= MIN_TOKENS)


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Records that parse and carry a status below 400."""
    return parsed.where("valid")


def filter_pages(parsed: DataFrame, pages: Sequence[str]) -> DataFrame:
    """Valid records whose path is on the allow-list, matched exactly.

    Query strings, trailing slashes and case all matter.
    """
    return valid_requests(parsed).where(F.col("request").isin(list(pages)))


def _count_records(
    rows: DataFrame, by: Sequence[str], name: str, key: Sequence[str] | None
) -> DataFrame:
    cols = list(by) + (list(key) if key else [])
    return (
        distinct_records(rows.select(*cols), key)
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias(name))
    )


def page_views(
    parsed: DataFrame, pages: Sequence[str], key: Sequence[str] | None = RECORD_KEY
) -> DataFrame:
    """``(request, pv)``: valid records per listed page; unseen pages are absent."""
    return _count_records(filter_pages(parsed, pages), ["request"], "pv", key)


def page_unique_ips(parsed: DataFrame, pages: Sequence[str]) -> DataFrame:
    """``(request, ips)``: exact distinct client addresses per listed page.

    Copies of a record carry the same address, so no de-duplication is
    needed; Spark pre-aggregates (page, address) pairs in each task.
    """
    return (
        filter_pages(parsed, pages)
        .groupBy("request")
        .agg(F.count_distinct("remote_addr").alias("ips"))
    )


def hourly_views(parsed: DataFrame, key: Sequence[str] | None = RECORD_KEY) -> DataFrame:
    """``(hour, pv)``: valid records per ``yyyyMMddHH`` hour; bad times are left out."""
    timed = with_log_time(valid_requests(parsed)).where(F.col("hour").isNotNull())
    return _count_records(timed, ["hour"], "pv", key)


def hourly_page_views(
    parsed: DataFrame, pages: Sequence[str], key: Sequence[str] | None = RECORD_KEY
) -> DataFrame:
    """``(hour, request, pv)``: valid listed-page records per hour."""
    timed = with_log_time(filter_pages(parsed, pages)).where(F.col("hour").isNotNull())
    return _count_records(timed, ["hour", "request"], "pv", key)


def user_agent_views(parsed: DataFrame, key: Sequence[str] | None = RECORD_KEY) -> DataFrame:
    """``(user_agent, pv)``: valid records per agent key (first two agent tokens)."""
    rows = valid_requests(parsed).withColumnRenamed("http_user_agent", "user_agent")
    return _count_records(rows, ["user_agent"], "pv", key)


def referer_domain_views(
    parsed: DataFrame, key: Sequence[str] | None = RECORD_KEY
) -> DataFrame:
    """``(domain, pv)``: valid records per referer domain."""
    rows = valid_requests(parsed).withColumn("domain", referer_domain(F.col("http_referer")))
    return _count_records(rows, ["domain"], "pv", key)


def invalid_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason``: the first of short_line, bad_status, error_status, bad_time, else ok."""
    ts = log_timestamp(F.col("time_local"))
    reason = (
        F.when(F.col("n_tokens") < MIN_TOKENS, F.lit("short_line"))
        .when(F.col("status").isNull(), F.lit("bad_status"))
        .when(F.col("status") >= 400, F.lit("error_status"))
        .when(ts.isNull(), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("reason", reason)


def invalid_line_report(
    parsed: DataFrame, key: Sequence[str] | None = RECORD_KEY
) -> DataFrame:
    """``(reason, records)``: records per reason they are unusable (or ``ok``)."""
    return _count_records(invalid_reason(parsed), ["reason"], "records", key)


# Size of the HyperLogLog sketches (log2 of the register count): 2^14 registers
# give about 0.8% relative standard error, well inside a 5% budget. Small groups
# stay in the sketch's exact list mode.
SKETCH_LG_K = 14


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Mergeable HyperLogLog estimate of distinct values of ``col``, at least 1."""
    return F.greatest(F.lit(1), F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)))


def approx_page_unique_ips(
    parsed: DataFrame, pages: Sequence[str], lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """``(request, ips_estimate)``: sketched distinct addresses per listed page.

    Each task builds a HyperLogLog sketch per page and only sketches are
    shuffled, so the state per page is fixed whatever the traffic.
    """
    return (
        filter_pages(parsed, pages)
        .groupBy("request")
        .agg(approx_distinct("remote_addr", lg_k).alias("ips_estimate"))
    )


def approx_hourly_unique_ips(parsed: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``(hour, ips_estimate)``: sketched distinct addresses per hour bucket."""
    timed = with_log_time(valid_requests(parsed)).where(F.col("hour").isNotNull())
    return timed.groupBy("hour").agg(approx_distinct("remote_addr", lg_k).alias("ips_estimate"))


def heavy_pages(
    parsed: DataFrame, share: float = 0.01, key: Sequence[str] | None = RECORD_KEY
) -> DataFrame:
    """``(request, pv_estimate)``: paths carrying at least ``share`` of valid traffic.

    Per-path counts are aggregated partially in each task, then compared
    with the total of valid records, taken as a scalar subquery. Counts are
    exact, which satisfies any error budget on the estimate.
    """
    counts = _count_records(valid_requests(parsed), ["request"], "pv_estimate", key)
    total = counts.agg(F.sum("pv_estimate")).scalar()
    return counts.where(F.col("pv_estimate") >= F.lit(share) * total)


def kpi_rows(kpi: str, report: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """One report in the common ``(kpi, key, value)`` shape."""
    return report.select(
        F.lit(kpi).alias("kpi"),
        F.col(key_col).cast("string").alias("key"),
        F.col(value_col).cast("bigint").alias("value"),
    )
