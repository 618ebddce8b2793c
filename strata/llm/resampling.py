"""Importance resampling towards a target distribution.

Texts are compared by hashed runs of words. A splitter of the tokenizers library,
which needs no training, gives the words of a text and their offsets; the span from
one word's start to another's end is a run, and the run's checksum its bucket. A bucket
gains where the target texts use it more than the documents do. A document's weight is
the sum of the gains of its runs. Adding Gumbel noise to the weights and keeping the highest
draws documents without replacement, in proportion to the exponential of their weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from strata.llm.staging import stage
from strata.llm.words import in_slices
from strata.operators.ordering import with_positions
from strata.sources import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT_DRAWN = 10
SEED = 2024
# Gains and noise are counted in thousandths, so that sums don't depend on their order.
SCALE = 1000

_GAP = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SPLIT = pre_tokenizers.Split(Regex(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), behavior="removed", invert=True)
# Characters given to the splitter at once; its time for a word grows with the text.
_PIECE = 4_000


def run_codes(text: str | None, longest: int = LONGEST_RUN) -> tuple[int, np.ndarray]:
    """Number of words in ``text``, and the CRC32 of every run of 1 to ``longest`` words joined by spaces."""
    # One space between words makes a span of the text the run as it is hashed.
    spaced = _GAP.sub(" ", text.encode().lower().decode()).strip(" ") if text else ""
    codes, words, begin, done, carried = [np.zeros(0, np.uint32)], 0, 0, 0, 0
    while done < len(spaced):
        done = spaced.find(" ", done + _PIECE) % (len(spaced) + 1)
        piece = spaced[begin:done]
        offsets = [span for _, span in _SPLIT.pre_tokenize_str(piece)]
        for n in range(1, longest + 1):  # runs that end in the words carried over have been counted
            spans = zip(offsets[max(0, carried - n + 1) :], offsets[max(carried, n - 1) :])
            codes.append(np.fromiter((crc32(piece[i:j].encode()) for (i, _), (_, j) in spans), np.uint32))
        words += len(offsets) - carried
        carried = min(longest - 1, len(offsets))
        begin = begin + offsets[-carried][0] if carried else done + 1
    return words, np.concatenate(codes)


def hashed_runs(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_words, n_features`` and the packed buckets of all runs, for each row of ``doc_id, text``."""
    packed = np.min_scalar_type(buckets - 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [run_codes(text, longest) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array([n for n, _ in found], pa.int64()),
                "n_features": pa.array([len(codes) for _, codes in found], pa.int64()),
                "runs": pa.array([(codes % buckets).astype(packed).tobytes() for _, codes in found], pa.binary()),
            })

    rows = texts.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, "doc_id long, n_words long, n_features long, runs binary")


def histogram(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs each bucket has. Tasks add up their rows, so the driver gets one row a bucket."""
    packed = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in in_slices(batches):
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), packed), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": total[filled]})

    counted = np.zeros(buckets, np.int64)
    for row in hashed.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counted[row["bucket"]] = row["n"]
    return counted


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share of the target to its share of the source, one run added to every bucket."""
    of_source, of_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = [(t + 1.0) * of_source / ((s + 1.0) * of_target) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise that depends on the seed and the id alone; a null id counts as an empty one."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("long")
    return F.floor(F.lit(-float(SCALE)) * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def importance_resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT_DRAWN, least_words: int = LEAST_WORDS,
    longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row of ``docs`` (``doc_id, text``).

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred (rounded
    down) are drawn towards the texts of ``target`` (``text``) and ranked from 1; the others'
    rank is null. Equal scores go by ``doc_id``, null ids last. Repeated rows count and are drawn
    one by one. A null text has no words. Without documents there are no rows; without target
    texts, documents of rare words weigh most.
    """
    hashed = stage(hashed_runs(docs, longest, buckets), "hashed-runs")
    wanted = histogram(hashed_runs(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets), buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(histogram(hashed, buckets), wanted))
    packed = np.min_scalar_type(buckets - 1)

    @F.pandas_udf("long")
    def weight(runs: pd.Series) -> pd.Series:
        return runs.map(lambda row: int(gains.value[np.frombuffer(row, packed)].sum()))

    weighed = hashed.select("doc_id", "n_words", "n_features", weight("runs").alias("weight"))
    scored = stage(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scored-documents")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = with_positions(scored.where(long_enough), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`importance_resample` of the whole ``documents`` table towards the texts of ``benchmark``."""
    return importance_resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
