"""Readers for line-oriented text inputs.

Delimited inputs have no header or quoting; a field separator is a tab or a
comma, and both may be mixed in one line. Dense matrices are stored one row
per line, the 1-based line number being the row index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.numbers import strict_int

# Field separators of delimited inputs: a tab or a comma.
DELIMITER_PATTERN = "[\t,]"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the given files or folders, as ``line``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).withColumnRenamed("value", "line")


def split_delimited(line: str = "line") -> F.Column:
    """Fields of a delimited line; empty fields are kept."""
    return F.split(F.col(line), DELIMITER_PATTERN, -1)


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    on_error: str = "fail",
) -> DataFrame:
    """Read tab- or comma-separated lines into ``schema``'s typed columns.

    Fields are taken by position; extra fields are ignored. With
    ``on_error='fail'`` a short or non-numeric row fails the job (a strict
    cast); with ``on_error='drop'`` such rows are left out.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    fields = split_delimited()
    lines = read_lines(spark, paths).where(F.length(F.trim("line")) > 0)
    if on_error == "drop":
        cols = [
            F.trim(F.get(fields, pos)).try_cast(f.dataType).alias(f.name)
            for pos, f in enumerate(schema.fields)
        ]
        return lines.select(*cols).dropna(how="any")
    too_short = F.size(fields) < len(schema.fields)
    cols = [
        F.when(too_short, F.raise_error(F.lit("delimited row has too few fields")))
        .otherwise(F.trim(F.get(fields, pos)).cast(f.dataType))
        .alias(f.name)
        for pos, f in enumerate(schema.fields)
    ]
    return lines.select(*cols)


def read_tagged(
    spark: SparkSession, paths: str | Sequence[str], by: str = "file"
) -> DataFrame:
    """Read lines labelled with their origin: file name or parent folder name.

    Returns ``(source, line)``; ``by`` is ``'file'`` or ``'folder'``.
    """
    lines = spark.read.text([paths] if isinstance(paths, str) else list(paths))
    if by == "file":
        source = F.col("_metadata.file_name")
    elif by == "folder":
        source = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    else:
        raise ValueError("by must be 'file' or 'folder'")
    return lines.select(source.alias("source"), F.col("value").alias("line"))


def read_tagged_integers(spark: SparkSession, folders: str | Sequence[str], tag: str, columns: Sequence[str]) -> DataFrame:
    """Read delimited integers of several folders into ``tag`` (the folder's name) and 64-bit ``columns``.

    A folder may hold several files. Further fields of a line are ignored. A line with
    fewer fields, a blank one too, or with a field that isn't an integer fails the job.
    """
    fields = split_delimited()

    def strict(place: int, name: str) -> F.Column:
        number = strict_int(F.get(fields, place))
        refusal = F.concat(F.lit(f"no integer for {name} in the line: "), F.left("line", F.lit(200)))
        return F.coalesce(number, F.raise_error(refusal).cast("bigint")).alias(name)

    lines = read_tagged(spark, folders, by="folder").withColumnRenamed("source", tag)
    return lines.select(tag, *[strict(i, name) for i, name in enumerate(columns)])


def read_dense_matrix_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a dense integer matrix whose 1-based line number is the row index.

    Returns ``(i bigint, cells array<bigint>)``. Cells are separated by
    commas (tabs are accepted too). Text files carry no row index, so lines
    are numbered per file block: within a block, rows keep their order and
    consecutive ids from ``monotonically_increasing_id``; a small table of
    per-block line counts, ordered by file and block start, gives each
    block's first line number. Several files are numbered as one text in
    path order. Blank lines count as rows, as they hold a line number.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
    )
    blocks = raw.groupBy("file", "block").agg(
        F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n_lines")
    )
    ordered = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "file",
        "block",
        "first_rid",
        F.coalesce(F.sum("n_lines").over(ordered), F.lit(0)).alias("start"),
    )
    numbered = raw.join(starts, ["file", "block"])
    cells = F.transform(
        F.split(F.trim(F.col("line")), "[\t,]"), lambda x: F.trim(x).cast("bigint")
    )
    return numbered.select(
        (F.col("start") + F.col("rid") - F.col("first_rid") + 1).alias("i"),
        F.when(F.length(F.trim("line")) > 0, cells)
        .otherwise(F.array().cast("array<bigint>"))
        .alias("cells"),
    )


def stage_dataset(
    spark: SparkSession,
    src: str | Sequence[str],
    dst: str,
    schema: StructType,
    on_error: str = "fail",
) -> DataFrame:
    """Load delimited text into a new version of the typed Parquet table ``dst``; return it.

    The source is never modified; ``dst`` may not overlap it.
    """
    from strata.sources.sinks import write_version

    sources = [src] if isinstance(src, str) else list(src)
    return spark.read.parquet(write_version(read_delimited(spark, sources, schema, on_error), dst, inputs=sources))


def read_user_vectors(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read packed ``user<TAB>item:pref,...`` lines into ``(user_id, prefs, n_ratings)``."""
    from strata.operators.recommend import parse_vector_lines

    return parse_vector_lines(read_lines(spark, paths))
