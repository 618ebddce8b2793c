"""Token counts of texts by a two-tier lookup, without shuffling any pieces of text.

First tier: a small table with the lengths of the corpus's most frequent
pieces, found by a frequent-items sketch over all texts and sent to every
task. Second tier: each worker process remembers the pieces it had to encode.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tokens import PieceLengths, tokenizer_path
from strata.sources import read_table

FREQUENT_PIECES = 5_000
SKETCH_ITEMS = 65_536
TOKEN_LIMIT = 512

_workers: dict[str, PieceLengths] = {}


def frequent_lengths(docs: DataFrame, path: str, text: str = "text", size: int = FREQUENT_PIECES) -> dict[str, int]:
    """Token counts of the (about) ``size`` most frequent pieces of all texts; at most ``size`` entries.

    Tasks keep a sketch of at most ``SKETCH_ITEMS`` pieces each; only sketches are shuffled.
    """
    pieces = F.explode(F.split(F.replace(F.col(text), F.lit("\n"), F.lit(" \n")), " ", -1)).alias("piece")
    top = docs.select(pieces).where(F.length("piece") <= 40)
    row = top.agg(F.expr(f"approx_top_k(piece, {size}, {SKETCH_ITEMS})").alias("top")).first()
    lengths = PieceLengths(path)
    return {item["item"]: lengths[item["item"]] for item in row["top"] or []}


def token_count(path: str, frequent: dict[str, int], spark: SparkSession):
    """A column function that counts the tokens of a text column; 0 for null and empty texts."""
    table = spark.sparkContext.broadcast(frequent)
    use = uuid.uuid4().hex

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if use not in _workers:
            _workers.clear()
            _workers[use] = PieceLengths(path, table.value)
        lengths = _workers[use]
        for batch in texts:
            yield pd.Series([lengths.count(t) for t in batch], dtype="int64")

    return count


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer: str | None = None, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``documents``, repeated rows included.

    Counts are those of the byte-level tokenizer file, without added special
    tokens; a special token written out in a text counts as the library reads
    it. A null text counts as empty: 0 bytes, 0 tokens.
    """
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    count = token_count(path, frequent_lengths(docs, path), spark)
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
