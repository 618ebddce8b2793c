"""Word-count jobs over the ``text_corpus`` table (``doc_path, line_no, line``).

Every corpus row counts, and whole lines are tokenised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.config import work_dir
from strata.operators import words as ops
from strata.plans.common import input_paths, load_sql, persist_table
from strata.sources.sinks import read_text_lines, write_text_version
from strata.sources.tables import read_table


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_corpus")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with its line and 1-based position."""
    return ops.tokens(corpus_lines(spark, tables_dir), keep=("doc_path", "line_no"))


def word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return token counts; the input is only read."""
    counts = ops.word_count(corpus_lines(spark, tables_dir).select("line"))
    path = work_dir(spark, "word_count", out_dir=out_dir)
    return persist_table(spark, counts, path, inputs=input_paths(tables_dir, "text_corpus"))


def sorted_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts numbered in the byte order of the tokens."""
    return ops.sorted_word_count(ops.word_count(corpus_lines(spark, tables_dir).select("line")))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens."""
    return ops.top_words(ops.word_count(corpus_lines(spark, tables_dir).select("line")), k)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched number of distinct tokens."""
    return ops.approx_distinct_words(corpus_lines(spark, tables_dir).select("line"))


def word_count_text_export(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``word<TAB>n`` text lines as a new version of the output folder."""
    counts = ops.word_count(corpus_lines(spark, tables_dir).select("line"))
    path = work_dir(spark, "word_count_text", out_dir=out_dir)
    written = write_text_version(
        ops.word_count_lines(counts), "line", path, inputs=input_paths(tables_dir, "text_corpus")
    )
    return read_text_lines(spark, written)


# Queries with a DuckDB statement of their result.
EXPECTED_SQL_QUERIES = (
    "tokenize",
    "word_count",
    "sorted_word_count",
    "top_words",
    "word_count_text_export",
)


def expected_sql(name: str) -> str:
    """DuckDB SQL stating the result of query ``name``."""
    return load_sql(__name__, "corpus_words") + "\n" + load_sql(__name__, name)
