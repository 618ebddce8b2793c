"""Sets of five-word shingles as sorted numbers, rarest first.

A record (a document or a line) with fewer than five words has its whole word
sequence as its one shingle; without words its set is empty. A shingle's number
starts with the frequency class of its rarest word, which bounds how often the
shingle can occur, so ascending numbers are an order of rarity all records share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage
from strata.llm.words import in_slices, split_words

WORDS = 5
# Similarity in percent, so that comparisons are exact.
SIMILARITY = 80
# Least share of all words for a word to get a frequency class above the lowest.
FREQUENT = 2e-5
_CLASS_BITS = 4
_KEPT_WORDS = 800_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def frequency_classes(docs: DataFrame) -> dict[bytes, int]:
    """Class (1 to 15) of each word that makes up ``FREQUENT`` of all words or more; about ``1 / FREQUENT`` at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 5_000):
            counts: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                counts.update(split_words(text))
            total = sum(counts.values())
            often = {w: n for w, n in counts.items() if n >= max(2, FREQUENT * total)}
            words, numbers = [None, *often], [total, *often.values()]
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(numbers, pa.int64())})

    partial = docs.select("text").mapInArrow(count, "word string, n long")
    counted = stage(partial.groupBy("word").agg(F.sum("n").alias("n")), "frequent-words")
    least = FREQUENT * (counted.where("word is null").agg(F.sum("n")).first()[0] or 0)
    often = counted.where(F.col("word").isNotNull() & (F.col("n") >= least)).collect()
    return {r["word"].encode(): min(15, 1 + int(np.log2(r["n"] / max(least, 1)))) if r["n"] > least else 1 for r in often}


class WordNumbers(dict):
    """Hash of each word, with its frequency class in the lowest bits."""

    def __init__(self, classes: dict[bytes, int]):
        super().__init__()
        self.classes = classes

    def __missing__(self, word: bytes) -> int:
        number = xxhash.xxh64_intdigest(word) >> _CLASS_BITS << _CLASS_BITS
        number |= self.classes.get(word, 0)
        if len(word) <= 40:
            if len(self) >= _KEPT_WORDS:
                self.clear()
            self[word] = number
        return number


def shingle_sets(records: list[list[bytes]], numbers: WordNumbers) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct shingles of all records behind each other, as signed 64-bit numbers, and each record's set size."""
    sizes = np.fromiter(map(len, records), np.int64, len(records))
    flat = np.fromiter(map(numbers.__getitem__, chain.from_iterable(records)), np.uint64, int(sizes.sum()))
    padded = np.where((sizes > 0) & (sizes < WORDS), WORDS, sizes)
    if len(flat) != padded.sum():  # short records are filled up with zeros to one window
        starts = np.cumsum(padded) - padded
        places = np.arange(len(flat)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        wide = np.zeros(int(padded.sum()), np.uint64)
        wide[places] = flat
        flat = wide
    windows = np.maximum(padded - WORDS + 1, 0)
    if not windows.sum():
        return np.zeros(0, np.int64), np.zeros(len(records), np.int64)
    owner = np.repeat(np.arange(len(records)), windows)
    at = np.arange(len(owner)) + np.repeat(np.cumsum(padded) - padded - (np.cumsum(windows) - windows), windows)
    low = np.uint64((1 << _CLASS_BITS) - 1)
    h, rarest = np.zeros(len(at), np.uint64), np.full(len(at), low)
    for i in range(WORDS):
        word = flat[at + i]
        h = (h ^ word) * _MIX
        h ^= h >> np.uint64(31)
        rarest = np.minimum(rarest, np.where(word == 0, low, word & low))
    codes = ((h >> np.uint64(_CLASS_BITS + 1)) | (rarest << np.uint64(63 - _CLASS_BITS))).astype(np.int64)
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return codes[new], np.bincount(owner[new], minlength=len(records))


def distinct_words(
    words: np.ndarray, lengths: np.ndarray, rarity: Callable[[np.ndarray], np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each record, given the words of all records behind each other: see :func:`word_sets`."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    order = np.argsort(words)
    order = order[np.argsort((owner << 31 | rarity(words) if rarity else owner)[order], kind="stable")]
    words, owner = words[order], owner[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    return words[new], np.bincount(owner[new], minlength=len(lengths)), np.diff(np.append(starts, len(words)))


def word_sets(
    records: list[list[bytes]], numbers: WordNumbers, rarity: Callable[[np.ndarray], np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of all records behind each other as signed 64-bit numbers, each record's set size, and how often each word occurs in it.

    Words ascend by what ``rarity`` returns for them, 31 bits at most, where given, and then by number.
    """
    lengths = np.fromiter(map(len, records), np.int64, len(records))
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(records)), np.uint64, int(lengths.sum())).astype(np.int64)
    return distinct_words(words, lengths, rarity)


def set_keys(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each set, which together tell sets apart."""
    filled = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[filled]
    out = []
    for seed in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F):
        h = (codes.astype(np.uint64) ^ np.uint64(seed)) * np.uint64(seed | 1)
        h = (h ^ (h >> np.uint64(32))) * _MIX
        key = np.zeros(len(sizes), np.uint64)
        if len(filled):
            key[filled] = np.add.reduceat(h ^ (h >> np.uint64(29)), starts)
        out.append(key.astype(np.int64))
    return out[0], out[1]


def first_of_each(codes: np.ndarray, sizes: np.ndarray, take: np.ndarray) -> pa.ListArray:
    """The ``take`` rarest shingles of each set as an Arrow list column."""
    rank = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    take = np.minimum(take, sizes)
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(take)]), pa.int32()), pa.array(codes[rank < np.repeat(take, sizes)], pa.int64())
    )


def rarest_needed(n):
    """How many of its rarest shingles a set of ``n`` is looked up by.

    Similar sets differ from each other in a fifth of their shingles at most. With a
    tenth more, the rarest ``1 + n // 10`` common ones are among these of either set.
    """
    return n // 5 + n // 10 + 1


def least_shared(n: Column) -> Column:
    """How many of these a set of ``n`` shares with any similar set, which has at least four fifths of its size."""
    return F.floor(F.ceil(4 * n / 5) / 10) + 1


class Overlaps:
    """How many shingles, or what else ``sets`` makes of them, other texts share with each of some ``texts``; ``sizes`` are the set sizes of these."""

    def __init__(self, texts: Iterable[str], sets: Callable = shingle_sets):
        self.sets = sets
        codes, self.sizes = sets([split_words(t) for t in texts], WordNumbers({}))[:2]
        order = np.argsort(codes)
        self.codes, self.owner = codes[order], np.repeat(np.arange(len(self.sizes)), self.sizes)[order]

    def of(self, texts: Iterable[str]) -> Iterator[tuple[int, np.ndarray]]:
        """For each text its set size and the overlaps."""
        asked, sizes = self.sets([split_words(t) for t in texts], WordNumbers({}))[:2]
        begin, end = np.searchsorted(self.codes, asked), np.searchsorted(self.codes, asked, "right")
        stops = np.cumsum(sizes)
        for start, stop in zip(stops - sizes, stops):
            found = [self.owner[i:j] for i, j in zip(begin[start:stop], end[start:stop]) if j > i]
            common = np.concatenate(found) if found else self.owner[:0]
            yield int(stop - start), np.bincount(common, minlength=len(self.sizes))
