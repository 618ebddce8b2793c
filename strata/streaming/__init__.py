"""Incremental versions of the traffic and word-count jobs, and what all streams share.

:mod:`strata.streaming.kpi` has all traffic reports in one stream, :mod:`strata.streaming.ledgers` the monthly profit.

Each job is a Structured Streaming query over a folder that receives new
Parquet files as data arrives. Progress and operator state (the record keys
already seen) live in a checkpoint below the job's output folder, so a
stopped job restarts where it left off.

Results are written through ``foreachBatch``: micro-batch ``N`` writes a new
version folder below ``.../batch=N``; readers take one version per batch, so a
micro-batch replayed after a failure is counted once and nothing is deleted. Reports store
per-batch partial counts; the ``read_*`` functions add them up, which gives
the current totals at any time and the exact totals once all data arrived.

Copies of a record are dropped with keyed streaming state before counting.
For an exact result however late a copy arrives, that state is kept for
every key; on a cluster, use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so it lives on disk.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from strata.functions.weblog import hour_key, log_timestamp
from strata.operators import weblog as log_ops
from strata.operators import words as word_ops
from strata.sources.sinks import write_version
from strata.sources.versions import latest_version

ACCESS_LOG_SCHEMA = StructType(
    [
        StructField("log_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

TEXT_CORPUS_SCHEMA = StructType(
    [
        StructField("doc_path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

LEDGER_FILES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

BATCH = "batch"


def read_arrivals(
    spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the Parquet files landing in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _batch_writer(
    out_dir: str, compute: Callable[[DataFrame, int], DataFrame], partition_by: Sequence[str] = ()
) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(compute(batch, batch_id), posixpath.join(out_dir, f"{BATCH}={batch_id}"), partition_by=partition_by)

    return write


def _start(
    stream: DataFrame,
    out_dir: str,
    name: str,
    compute: Callable[[DataFrame, int], DataFrame],
    *,
    partition_by: Sequence[str] = (),
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).outputMode(output_mode).option(
        "checkpointLocation", posixpath.join(out_dir, "_checkpoint")
    ).foreachBatch(_batch_writer(posixpath.join(out_dir, "batches"), compute, partition_by))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def batch_versions(spark: SparkSession, batches_dir: str) -> list[str]:
    """The newest completed version of every written micro-batch.

    A micro-batch replayed after a failure writes a second, identical
    version; taking one version per batch keeps every row counted once.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(batches_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    chosen = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(f"{BATCH}=")):
            continue
        version = latest_version(spark, status.getPath().toString())
        if version:
            chosen.append(version)
    return sorted(chosen)


def _batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of all micro-batches so far."""
    batches_dir = posixpath.join(out_dir, "batches")
    paths = batch_versions(spark, batches_dir)
    if not paths:
        raise ValueError(f"no completed micro-batch below {out_dir}")
    return spark.read.option("basePath", batches_dir).parquet(*paths)


# ---------------------------------------------------------------------------
# Access log
# ---------------------------------------------------------------------------


def start_log_ingest(spark: SparkSession, source_dir: str, out_dir: str, **trigger) -> StreamingQuery:
    """Append each arriving record, once, to the request table or the quarantine."""
    from strata.plans.weblog import INGEST_OUTCOME, ingest_records

    stream = read_arrivals(spark, source_dir, ACCESS_LOG_SCHEMA, trigger.pop("max_files_per_trigger", None))
    records = stream.select("log_file", "line_no", "line").dropDuplicates(list(log_ops.RECORD_KEY))
    return _start(
        records, out_dir, "log_ingest", lambda b, _: ingest_records(b), partition_by=[INGEST_OUTCOME], **trigger
    )


def read_log_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed request table built so far."""
    from strata.plans.weblog import REQUEST_COLUMNS, INGEST_OUTCOME

    return _batches(spark, out_dir).where(F.col(INGEST_OUTCOME) == "request").select(*REQUEST_COLUMNS)


def read_log_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    from strata.plans.weblog import INGEST_OUTCOME

    return _batches(spark, out_dir).where(F.col(INGEST_OUTCOME) == "quarantine").select(
        "log_file", "line_no", "line"
    )


def start_hourly_views(spark: SparkSession, source_dir: str, out_dir: str, **trigger) -> StreamingQuery:
    """Count valid records per hour as they arrive, however late."""
    stream = read_arrivals(spark, source_dir, ACCESS_LOG_SCHEMA, trigger.pop("max_files_per_trigger", None))
    timed = log_ops.with_log_time(log_ops.valid_requests(log_ops.parse_access_log(stream)))
    records = timed.where(F.col("hour").isNotNull()).select("log_file", "line_no", "hour")
    records = records.dropDuplicates(list(log_ops.RECORD_KEY))
    return _start(
        records, out_dir, "hourly_views", lambda b, _: b.groupBy("hour").agg(F.count(F.lit(1)).alias("pv")), **trigger
    )


def read_hourly_views(spark: SparkSession, out_dir: str) -> DataFrame:
    return _batches(spark, out_dir).groupBy("hour").agg(F.sum("pv").alias("pv"))


# Hours close this long after they end; records first received later are ignored.
CLOSE_AFTER_HOURS = 3


def on_time(parsed: DataFrame, close_after_hours: int = CLOSE_AFTER_HOURS) -> DataFrame:
    """Valid, timed records received no later than their hour's end plus the delay, with that ``deadline``.

    The written hour is read as UTC. Works on batch and streaming frames.
    """
    ts = log_timestamp(F.col("time_local"))
    hour_start = F.make_timestamp_ltz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0), F.lit("UTC")
    )
    deadline = hour_start + F.expr(f"INTERVAL {close_after_hours + 1} HOURS")
    return (
        log_ops.valid_requests(parsed)
        .where(ts.isNotNull() & (F.col("received_at") <= deadline))
        .select("*", hour_key(ts).alias("hour"), deadline.alias("deadline"))
    )


def closed_hourly_views(parsed: DataFrame, close_after_hours: int = CLOSE_AFTER_HOURS) -> DataFrame:
    """``(hour, pv)`` of records whose earliest copy arrived on time (batch form)."""
    rows = on_time(parsed, close_after_hours).select("log_file", "line_no", "hour")
    return rows.dropDuplicates(list(log_ops.RECORD_KEY)).groupBy("hour").agg(F.count(F.lit(1)).alias("pv"))


def start_hourly_views_watermarked(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    close_after_hours: int = CLOSE_AFTER_HOURS,
    **trigger,
) -> StreamingQuery:
    """Count on-time valid records per hour; later copies are ignored.

    A record written with a future time stays on time for as long, so its copies may come
    any time later; the state keeps all keys of on-time records.
    """
    stream = read_arrivals(spark, source_dir, ACCESS_LOG_SCHEMA, trigger.pop("max_files_per_trigger", None))
    rows = on_time(log_ops.parse_access_log(stream), close_after_hours)
    rows = rows.select("log_file", "line_no", "hour", "deadline", "received_at").dropDuplicates(list(log_ops.RECORD_KEY))
    counts = F.count(F.lit(1)).alias("pv"), F.max("received_at").alias("received_at")
    return _start(
        rows, out_dir, "hourly_views_watermarked", lambda b, _: b.groupBy("hour", "deadline").agg(*counts), **trigger
    )


def read_closed_hourly_views(spark: SparkSession, out_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """``hour, pv`` of the hours whose deadline has passed, so that they can't change any more.

    ``now`` is the time up to which all records have arrived, by default that of the newest one counted.
    """
    hours = _batches(spark, out_dir)
    time = hours.agg(F.max("received_at")).scalar() if now is None else F.lit(now)
    return hours.where(F.col("deadline") < time).groupBy("hour").agg(F.sum("pv").alias("pv"))


def start_page_views(
    spark: SparkSession, source_dir: str, out_dir: str, pages: Sequence[str], **trigger
) -> StreamingQuery:
    """Count valid records per listed page as they arrive."""
    stream = read_arrivals(spark, source_dir, ACCESS_LOG_SCHEMA, trigger.pop("max_files_per_trigger", None))
    rows = log_ops.filter_pages(log_ops.parse_access_log(stream), pages).select("log_file", "line_no", "request")
    rows = rows.dropDuplicates(list(log_ops.RECORD_KEY))
    return _start(
        rows, out_dir, "page_views", lambda b, _: b.groupBy("request").agg(F.count(F.lit(1)).alias("pv")), **trigger
    )


def read_page_views(spark: SparkSession, out_dir: str) -> DataFrame:
    return _batches(spark, out_dir).groupBy("request").agg(F.sum("pv").alias("pv"))


def start_page_unique_ips(
    spark: SparkSession, source_dir: str, out_dir: str, pages: Sequence[str], **trigger
) -> StreamingQuery:
    """Exact distinct addresses per listed page; the (page, address) pairs seen are state."""
    stream = read_arrivals(spark, source_dir, ACCESS_LOG_SCHEMA, trigger.pop("max_files_per_trigger", None))
    pairs = log_ops.filter_pages(log_ops.parse_access_log(stream), pages).select("request", "remote_addr")
    pairs = pairs.dropDuplicates(["request", "remote_addr"])
    return _start(
        pairs, out_dir, "page_unique_ips",
        lambda b, _: b.groupBy("request").agg(F.count(F.lit(1)).alias("ips")), **trigger,
    )


def read_page_unique_ips(spark: SparkSession, out_dir: str) -> DataFrame:
    return _batches(spark, out_dir).groupBy("request").agg(F.sum("ips").alias("ips"))


# ---------------------------------------------------------------------------
# Corpus
# ---------------------------------------------------------------------------


def start_word_count(spark: SparkSession, source_dir: str, out_dir: str, **trigger) -> StreamingQuery:
    """Count tokens of arriving corpus lines; every line counts, so no state is kept."""
    stream = read_arrivals(spark, source_dir, TEXT_CORPUS_SCHEMA, trigger.pop("max_files_per_trigger", None))
    return _start(stream.select("line"), out_dir, "word_count", lambda b, _: word_ops.word_count(b), **trigger)


def read_word_count(spark: SparkSession, out_dir: str) -> DataFrame:
    return _batches(spark, out_dir).groupBy("word").agg(F.sum("n").alias("n"))
