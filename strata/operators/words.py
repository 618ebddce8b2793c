"""Word-count operators over lines of text.

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed; case, punctuation and Unicode form are kept.
Counting is a ``groupBy`` that Spark pre-aggregates in every task, so a very
frequent word costs one partial count per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import tokenize
from strata.operators.ordering import with_positions

# Size of the HyperLogLog sketch for distinct words: 2^16 registers, about
# 0.4% relative standard error.
DISTINCT_WORDS_LG_K = 16


def tokens(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``pos`` (1-based) and ``word``."""
    exploded = lines.select(*keep, F.posexplode(tokenize(F.col(line))).alias("pos0", "word"))
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "word")


def words(lines: DataFrame, line: str = "line") -> DataFrame:
    """One ``word`` row per token occurrence."""
    return lines.select(F.explode(tokenize(F.col(line))).alias("word"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of each distinct token."""
    return words(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def sorted_word_count(counts: DataFrame) -> DataFrame:
    """``(position, word, n)`` numbered in the unsigned UTF-8 byte order of the word.

    Spark compares strings by their UTF-8 bytes, so a plain ascending sort
    gives byte order ('Z' before 'a', '10' before '2').
    """
    return with_positions(counts, [F.col("word").asc()], "position")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(rnk, word, n)``: the ``k`` most frequent words, ties by byte order.

    ``orderBy`` followed by ``limit`` keeps only the best ``k`` rows of each
    task before merging, so at most ``k`` rows per task are moved.
    """
    order = [F.col("n").desc(), F.col("word").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rnk"), "word", "n"
    )


def approx_distinct_words(lines: DataFrame, line: str = "line", lg_k: int = DISTINCT_WORDS_LG_K) -> DataFrame:
    """One row: ``distinct_estimate``, a HyperLogLog estimate of distinct tokens."""
    return words(lines, line).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).alias("distinct_estimate")
    )


def word_count_lines(counts: DataFrame) -> DataFrame:
    """``line``: each word, a tab and its count in decimal."""
    return counts.select(F.concat(F.col("word"), F.lit("\t"), F.col("n").cast("string")).alias("line"))
