"""Near duplicates by SimHash fingerprints, found through pigeonring filtering.

A fingerprint's 64 bits are cut into a ring of segments, one more than the bits that two
linked fingerprints may differ in. Wherever all segments together keep to that budget, the ring
has a place from which every chain of consecutive segments keeps to its share of the budget: the first
segment is equal, the first two differ in one bit at most, and so on. Fingerprints are therefore
brought together by one equal segment, looked up by the next, and dropped as soon as a
longer chain exceeds its share; only what is left gets the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.staging import stage
from strata.llm.words import in_slices, split_words
from strata.sources import read_table

SHINGLE_WORDS = 4
SEED = 42
DIFFERENT_BITS = 4
SEGMENTS = DIFFERENT_BITS + 1
# Bits of every segment but the last, which has the rest.
WIDTH = -(-64 // SEGMENTS)
# Fingerprints with one equal segment that a task compares; larger groups are split by the next segment.
GROUP_ROWS = 10_000
_PAIRS = 1_000_000

# Bits of the chains that start at each segment, by the number of segments in them.
_MASKS = [sum(1 << b for b in range(s * WIDTH, min(64, (s + 1) * WIDTH))) for s in range(SEGMENTS)]
_CHAINS = np.array([[sum(_MASKS[(s + k) % SEGMENTS] for k in range(n)) for s in range(SEGMENTS)] for n in range(SEGMENTS + 1)], np.uint64)


def fingerprint(words: list[bytes]) -> int:
    """Bits that are set in over half the hashes of all four-word shingles, repeats included; 0 without words."""
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(SHINGLE_WORDS, len(words)) - 1 :].tolist()
    often = np.zeros(64, np.int64)
    for at in range(0, len(ends), 50_000):
        spans = zip(starts[at : at + 50_000], ends[at : at + 50_000])
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans), "<u8")
        often += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * often > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed number, for each row of ``doc_id, text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = np.array([fingerprint(split_words(t)) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, fingerprint long")


def _segment(prints: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The given segment of each fingerprint."""
    return ((prints & _CHAINS[1][number]) >> (number * WIDTH).astype(np.uint64)).astype(np.int64)


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every id to the smallest one it is connected with through ``a, b``."""
    ids, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[: len(a)], places[len(a) :]
    least = np.arange(len(ids))
    while True:
        before = least.copy()
        both = np.minimum(least[x], least[y])
        for side in (x, y):
            np.minimum.at(least, side, both)
        least = least[least]
        if (least == before).all():
            moved = least != np.arange(len(ids))
            return ids[moved], ids[least[moved]]


def linked_prints(rows: pd.DataFrame) -> pd.DataFrame:
    """Links ``a, b`` that connect all fingerprints within the budget, among those brought together.

    Rows hold a document ``id``, its ``fingerprint``, the equal ``segment``, and whether the
    fingerprint is ``held`` here or asks only.
    """
    prints, segment, ids = rows["fingerprint"].to_numpy().view(np.uint64), rows["segment"].to_numpy(), rows["id"].to_numpy()
    # The equal segment first, the next one in the lowest bits.
    place = ((segment << WIDTH) + _segment(prints, segment) << WIDTH) + _segment(prints, (segment + 1) % SEGMENTS)
    held = np.flatnonzero(rows["held"].to_numpy())
    held = held[np.argsort(place[held])]
    links = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for flipped in (0, *(1 << b for b in range(WIDTH))):
        begin, end = (np.searchsorted(place[held], place ^ flipped, side) for side in ("left", "right"))
        until = np.cumsum(end - begin)
        at = 0
        while at < len(rows):
            stop = max(at + 1, int(np.searchsorted(until, (until[at - 1] if at else 0) + _PAIRS, "right")))
            n = (end - begin)[at:stop]
            a = np.repeat(np.arange(at, stop), n)
            b = held[np.arange(len(a)) + np.repeat(begin[at:stop] - (np.cumsum(n) - n), n)]
            at = stop
            different, start = prints[a] ^ prints[b], segment[a]
            near = ids[a] < ids[b]
            for length in range(2, SEGMENTS + 1):
                a, b, different, start = a[near], b[near], different[near], start[near]
                near = np.bitwise_count(different & _CHAINS[length][start]) <= length * DIFFERENT_BITS // SEGMENTS
            if near.any():
                links = _spanning(np.concatenate([links[0], ids[a[near]]]), np.concatenate([links[1], ids[b[near]]]))
    return pd.DataFrame({"a": links[0], "b": links[1]})


def _gathered(prints: DataFrame) -> DataFrame:
    """``prints`` (``id, fingerprint``) once for each segment, put together where that segment is equal.

    A group of over ``GROUP_ROWS`` is split by the first bits of the next segment. As that may differ in one bit,
    a fingerprint also asks where one of these bits is the other way round, so its copies grow with the logarithm of the group.
    """
    cut = lambda s: F.shiftrightunsigned(F.col("fingerprint"), s * WIDTH).bitwiseAND(F.lit((1 << WIDTH) - 1))
    segments = F.array(*[F.struct(F.lit(s).cast("long").alias("segment"), cut(s).alias("equal"), cut((s + 1) % SEGMENTS).alias("next")) for s in range(SEGMENTS)])
    rows = prints.select("id", "fingerprint", F.inline(segments))
    # At most one row for each value of each segment.
    sizes = rows.groupBy("segment", "equal").agg(F.count(F.lit(1)).alias("n"))
    bits = F.least(F.lit(WIDTH), F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / GROUP_ROWS)))).cast("int")
    rows = rows.join(F.broadcast(sizes.select("segment", "equal", bits.alias("bits"))), ["segment", "equal"])
    part = F.expr(f"shiftright(next, {WIDTH} - bits)")
    asked = F.concat(F.array(part), F.expr(f"transform(sequence(0, bits), b -> if(b < bits, shiftright(next, {WIDTH} - bits) ^ shiftleft(1L, b), null))"))
    rows = rows.withColumn("part", part).withColumn("asked", F.explode(F.array_compact(asked)))
    return rows.select("id", "fingerprint", "segment", "equal", "asked", (F.col("asked") == F.col("part")).alias("held"))


def simhash_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``doc_id, text``.

    Documents are linked where their fingerprints differ in ``DIFFERENT_BITS`` bits at most;
    ``component_id`` is the smallest ``doc_id`` reachable by links. Texts without words (or null) have
    the fingerprint zero and are linked like any other. Repeated rows are linked as copies. Rows without a ``doc_id``
    can't give a component its name, nor connect others; alone they have none.
    """
    printed = stage(fingerprints(docs), "fingerprints")
    distinct = stage(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"), "distinct-fingerprints")
    gathered = _gathered(distinct.select("id", "fingerprint"))
    # Small groups are put together, so that a call has enough to do.
    calls = 1 + distinct.count() * SEGMENTS // GROUP_ROWS
    call = F.pmod(F.xxhash64("segment", "equal", "asked"), F.lit(calls)).alias("call")
    links = gathered.groupBy(call).applyInPandas(linked_prints, "a long, b long")
    linked = components(links).withColumnRenamed("id", "member")
    named = distinct.join(linked, F.col("id") == F.col("member"), "left")
    named = named.select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    found = printed.join(named, "fingerprint", "left")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`simhash_duplicates` over the whole ``documents`` table."""
    return simhash_duplicates(read_table(spark, tables_dir, "documents"))
