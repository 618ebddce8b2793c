"""Words of a text: runs of characters other than the six ASCII white-space characters."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: str | None) -> list[bytes]:
    """Words of ``text`` in order as UTF-8, with A-Z lower-cased; none for null.

    Bytes are lower-cased and split by ASCII rules alone, which are the ones wanted here.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``rows`` rows, to bound what is held for one of them."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTES_AT_ONCE = 1 << 20


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    """A random number for each byte: the same for A-Z as for a-z, and zero for white space."""
    codes = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[[0x20, *range(0x09, 0x0E)]] = 0
    return codes


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for ``i`` below ``n``."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts behind each other, and each text's number of words.

    The words are those of :func:`split_words`. A word's hash is a polynomial in its bytes, so that all
    words are hashed together by array operations.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    codes = _byte_codes()
    inside = (codes != 0)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    words = np.zeros(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), _BYTES_AT_ONCE)), len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        part = data[starts[a] : starts[b] if b < len(starts) else len(data)]
        # Lengths are rounded up, so that few different tables are made.
        room = max(2 * _BYTES_AT_ONCE, 1 << int(len(part)).bit_length())
        at = starts[a:b] - starts[a]
        words[a:b] = np.add.reduceat(codes[part] * _powers(_FACTOR, room)[: len(part)], at) * _powers(_INVERSE, room)[at]
    words ^= words >> np.uint64(32)
    words *= np.uint64(_FACTOR)
    words ^= words >> np.uint64(29)
    return words.view(np.int64), np.diff(np.searchsorted(starts, offsets))
