"""Consecutive row positions in a global sort order, computed in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.config import ensure_checkpoint_dir

# monotonically_increasing_id keeps the partition index above bit 33 and the
# row's index within its partition below it.
_ROW_BITS = 33


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``; ``order`` must be a total order.

    The rows are range-partitioned and sorted by Spark, each row takes an id
    holding its partition and its place in it, and the sorted frame is
    checkpointed to the shared folder so that every later read sees the
    same partitions. A table with one row per partition then gives each
    partition's first position. No step moves all rows into one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        sorted_rows.withColumn("_part", part)
        .join(starts, "_part")
        .select((F.col("_start") + local + 1).alias(name), *df.columns)
    )


def sort_by_key(df: DataFrame, key: str, as_text: bool = False) -> DataFrame:
    """``df`` in ascending key order: numeric, or by the key's text bytes (``10`` before ``2``)."""
    col = F.col(key).cast("string") if as_text else F.col(key)
    return df.orderBy(col.asc())


def union_tagged(frames: dict[str, DataFrame], column: str = "source") -> DataFrame:
    """``UNION ALL`` of several frames with the same columns, each row tagged with its name."""
    tagged = [df.withColumn(column, F.lit(name)) for name, df in frames.items()]
    if not tagged:
        raise ValueError("union_tagged needs at least one frame")
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
