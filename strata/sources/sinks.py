"""Writers for job outputs.

Outputs are written into fresh version folders (``strata.sources.versions``):
nothing earlier is removed, and the newest complete version is the current
output, so a rerun replaces it for every reader. A writer also refuses a
target that is, contains or lies inside one of the job's inputs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.versions import current_path, new_version_path


def _norm(path: str) -> str:
    return path.rstrip("/") + "/"


def check_not_input(target: str, inputs: Iterable[str] = ()) -> None:
    """Raise if ``target`` overlaps any input path."""
    t = _norm(target)
    for src in inputs:
        s = _norm(src)
        if t.startswith(s) or s.startswith(t):
            raise ValueError(f"refusing to write {target!r}: it overlaps input {src!r}")


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "errorifexists",
    inputs: Iterable[str] = (),
    partition_by: Iterable[str] = (),
) -> None:
    """Write ``df`` as Parquet at ``path`` with an explicit save mode (default: the path must be new)."""
    check_not_input(path, inputs)
    writer = df.write.mode(mode)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def write_text_lines(
    df: DataFrame,
    line: Column | str,
    path: str,
    *,
    mode: str = "errorifexists",
    inputs: Iterable[str] = (),
    compression: str = "none",
) -> None:
    """Write one text line per row of ``df`` (the value of ``line``) at ``path``."""
    check_not_input(path, inputs)
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode(mode).text(path, compression=compression)


def kv_line(key: Column | None, value: Column) -> Column:
    """``key<TAB>value``, or the value alone when there is no key."""
    if key is None:
        return value
    return F.concat(key.cast("string"), F.lit("\t"), value)


def write_kv_text(
    df: DataFrame,
    path: str,
    value: Column,
    key: Column | None = None,
    *,
    inputs: Iterable[str] = (),
) -> str:
    """Write ``key<TAB>value`` lines (or the value alone) as a new version of ``path``.

    Composite values are packed by the caller, e.g. with ``concat_ws`` or
    ``array_join``. Returns the version folder written.
    """
    return write_text_version(df, kv_line(key, value), path, inputs=inputs)


def write_version(
    df: DataFrame, path: str, *, inputs: Iterable[str] = (), partition_by: Iterable[str] = ()
) -> str:
    """Write ``df`` as a new Parquet version of ``path``; return the version folder."""
    check_not_input(path, inputs)
    target = new_version_path(path)
    write_table(df, target, inputs=inputs, partition_by=partition_by)
    return target


def write_text_version(
    df: DataFrame, line: Column | str, path: str, *, inputs: Iterable[str] = (), compression: str = "none"
) -> str:
    """Write text lines as a new version of ``path``; return the version folder."""
    check_not_input(path, inputs)
    target = new_version_path(path)
    write_text_lines(df, line, target, inputs=inputs, compression=compression)
    return target


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of written text lines as a ``line`` column."""
    return spark.read.text(current_path(spark, path)).withColumnRenamed("value", "line")
