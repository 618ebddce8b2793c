"""Language-model scores of texts by a weighted backoff automaton.

A text is its words (A-Z lower-cased) and one end token; words that the
training texts don't hold are one and the same unknown token. The automaton's
states are histories: none (the root), one word, or two words, as the training
texts hold them. A state has an arc for each word seen after its history and a
failure arc to the state of the next shorter history, whose weight is what the
arcs leave. A text is walked once from left to right. It starts in the state of
the end token, and the state after a word is the longest known history there.
The probabilities of all continuations of a state add up to one.

An n-gram's arc weighs ``(c + prior * p) / (h + prior)``, where ``c`` counts the
n-gram, ``h`` its history and ``p`` is what the shorter history gives; the
failure arc weighs ``prior / (h + prior)``. So counts are all that has to be
gathered.

N-grams grow with the corpus and are never sent whole to a task. Texts are coded
into blocks. Each block sends its distinct n-grams once, as ascending hashes cut
into ranges; one task adds up a range over all blocks and answers each block
with counts in the order of its hashes. Frequent n-grams are thus one entry per
block, and ranges are equally full whatever words are frequent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import stage
from strata.llm.words import in_slices, split_words
from strata.sources import read_table

DISCOUNT = 0.75
# Weight of the shorter history against the counts after a history of one and of two words.
PRIORS = (100.0, 10.0)
BLOCK_TOKENS = 1_000_000
# Of so many bits are the hashes of n-grams; among n of them, one is taken for another with a chance of n / 2^56.
HASH_BITS = 56
# N-grams of all blocks that one task adds up.
RANGE_NGRAMS = 6_000_000

_BLOCKS = "block long, doc_ids array<long>, training array<boolean>, lengths array<long>, tokens binary, words binary"
_RANGES = "range int, block long, ngrams array<binary>, counts array<binary>"
_SUMS = "range int, block long, counts array<binary>, kinds long"
_SCORES = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 as compressed bytes, all first bytes before all second ones and so on."""
    planes = np.ascontiguousarray(numbers, np.uint64).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel()


def code_blocks(docs: DataFrame) -> DataFrame:
    """Rows of ``doc_id, text, training`` as blocks of places in a word list; the empty word stands for the end.

    ``words`` lists the hashes of a block's distinct words. ``block`` is unique
    in the written table, whatever rows repeat.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        size, blocks = 0, count(TaskContext.get().partitionId() << 32)

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {
                    "block": [next(blocks)],
                    "doc_ids": pa.array([[r[0] for r in rows]], pa.list_(pa.int64())),
                    "training": [[r[1] for r in rows]],
                    "lengths": [[len(r[2]) for r in rows]],
                    "tokens": [_pack(np.concatenate([r[2] for r in rows]))],
                    "words": [_pack(np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers)))],
                }
            )

        for batch in in_slices(batches):
            for doc_id, text, training in zip(*(c.to_pylist() for c in batch.columns)):
                words = split_words(text)
                if rows and size + len(words) > BLOCK_TOKENS:
                    yield block()
                    rows, size = [], 0
                    numbers = defaultdict(count().__next__)
                words.append(b"")
                rows.append((doc_id, training, np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))))
                size += len(words)
        if rows:
            yield block()

    return docs.select("doc_id", "text", "training").mapInArrow(code, _BLOCKS)


def _join(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of their histories and last words."""
    x = history * np.uint64(0x9E3779B97F4A7C15) + word
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _ngrams(block: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one, two and three words: the block's distinct n-grams as ascending hashes, and which of them ends at each token.

    A text follows the end token of the text before it, the first one that of the
    last. No three words end at a text's first token; there the hash is 0.
    """
    word = _unpack(block["words"].as_py())[_unpack(block["tokens"].as_py())]
    pair = _join(np.roll(word, 1), word)
    triple = _join(np.roll(pair, 1), word)
    triple[_begins(block)] = 0
    for ngram in (word, pair, triple):
        yield np.unique(ngram >> np.uint64(64 - HASH_BITS), return_inverse=True)


def _begins(block: dict) -> np.ndarray:
    lengths = block["lengths"].values.to_numpy()
    return np.cumsum(lengths) - lengths


def _cut(ranges: int):
    """Cuts each block's n-grams, with their counts in its training texts, into ``ranges`` equal ranges of hashes."""
    bounds = np.array([(i << HASH_BITS) // ranges for i in range(1, ranges)], np.uint64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            block = {c: batch[c][0] for c in batch.schema.names}
            learned = np.repeat(block["training"].values.to_numpy(zero_copy_only=False), block["lengths"].values.to_numpy())
            parts = []
            for hashes, at in _ngrams(block):
                places = np.searchsorted(hashes, bounds)
                counts = np.bincount(at[learned], minlength=len(hashes))
                parts.append(list(zip(np.split(hashes, places), np.split(counts, places))))
            for number, part in enumerate(zip(*parts)):
                if any(len(hashes) for hashes, _ in part):
                    steps = [_pack(np.diff(hashes, prepend=np.uint64(0))) for hashes, _ in part]
                    columns = [[number], [block["block"].as_py()], [steps], [[_pack(counts) for _, counts in part]]]
                    kinds = (pa.int32(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.binary()))
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=["range", "block", "ngrams", "counts"])

    return cut


def _add_up(rows: pa.Table) -> pa.Table:
    """Counts over all blocks for the n-grams of one range, in each block's order; ``kinds`` has the number of known words once."""
    answers: list[list[bytes]] = [[] for _ in range(rows.num_rows)]
    kinds = np.zeros(rows.num_rows, np.int64)
    ngrams, counts = rows["ngrams"].to_pylist(), rows["counts"].to_pylist()
    for size in range(3):
        hashes = [np.cumsum(_unpack(r[size]), dtype=np.uint64) for r in ngrams]
        at = np.unique(np.concatenate(hashes), return_inverse=True)[1]
        sums = np.bincount(at, np.concatenate([_unpack(r[size]) for r in counts]))
        if size == 0:
            kinds[0] = np.count_nonzero(sums)
        for answer, part in zip(answers, np.split(sums[at], np.cumsum([len(h) for h in hashes])[:-1])):
            answer.append(_pack(part))
    return pa.table({"range": rows["range"], "block": rows["block"], "counts": pa.array(answers, pa.list_(pa.binary())), "kinds": kinds})


def _walk(total: int, kinds: int):
    """Walks the texts of a block through the automaton of ``total`` training tokens of ``kinds`` kinds."""

    def walk(key: tuple, blocks: pa.Table, sums: pa.Table) -> pa.Table:
        block = {c: blocks[c][0] for c in blocks.column_names}
        parts = sums.sort_by("range")["counts"].to_pylist()
        # How often the one, two and three words that end at each token occur in the training texts.
        one, two, three = (
            np.concatenate([_unpack(p[size]) for p in parts])[at].astype(float) for size, (_, at) in enumerate(_ngrams(block))
        )
        begins, known = _begins(block), one > 0
        after_one, after_two = np.roll(one, 1), np.roll(two, 1)
        after_two[begins] = three[begins] = 0  # a text starts in the state of the end token alone
        chance = np.where(known, one - DISCOUNT, DISCOUNT * kinds) / total if total else np.ones(len(known))
        for seen, history, prior in zip((two, three), (after_one, after_two), PRIORS):
            chance = (seen + prior * chance) / (history + prior)
        return pa.table(
            {
                "doc_id": block["doc_ids"].values,
                "training": block["training"].values,
                "n_tokens": block["lengths"].values,
                "n_known": np.add.reduceat(known.astype(np.int64), begins),
                "train_tokens": np.full(len(begins), total, np.int64),
                "base_score": np.add.reduceat(np.log10((one + 1) / (total + kinds + 1)), begins),
                "score": np.add.reduceat(np.log10(chance), begins),
            }
        )

    return walk


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``), learning from the rows where ``training`` holds.

    Returns ``doc_id, training, n_tokens, n_known, train_tokens, base_score,
    score``. ``n_known`` counts tokens that occur in the training texts,
    ``base_score`` is the log10 probability under add-one word frequencies with
    one place for unknown words, ``score`` the automaton's. A null text is
    empty: its only token is the end. Repeated rows and rows with a null
    ``doc_id`` are scored like all others; without training texts every score is 0.
    """
    blocks = stage(code_blocks(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))), "coded-texts")
    learned = F.aggregate(F.arrays_zip("training", "lengths"), F.lit(0).cast("long"), lambda n, t: n + F.when(t.training, t.lengths).otherwise(0))
    total, tokens = blocks.agg(
        F.coalesce(F.sum(learned), F.lit(0)), F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, t: n + t)), F.lit(0))
    ).first()
    ranges = blocks.mapInArrow(_cut(1 + 3 * tokens // RANGE_NGRAMS), _RANGES)
    sums = stage(ranges.groupBy("range").applyInArrow(_add_up, _SUMS), "ngram-counts")
    kinds = sums.agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0]
    answers = sums.select(F.col("block").alias("of_block"), "range", "counts").groupBy("of_block")
    return blocks.groupBy("block").cogroup(answers).applyInArrow(_walk(total, kinds), _SCORES)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`score` for all ``documents``; a seventh, chosen by checksum of ``doc_id``, is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    scores = score(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
