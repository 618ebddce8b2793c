"""Token-id files: every document compressed on its own with one shared dictionary.

A file set is a folder with two Parquet tables, which any store that Spark
writes to can hold:

* ``dictionary``: one row, the zstandard ``dictionary`` and its ``dictionary_hash``;
* ``blocks``: documents in ascending ``doc_id`` order, some hundreds a row.
  ``frames`` holds their compressed ids one behind the other, ``offsets`` the
  place where each frame ends, ``doc_ids`` and ``n_tokens`` whose it is and how
  many ids it has, ``part`` and ``part_start`` the block's place in the whole,
  and ``dictionary_hash`` the dictionary it needs.

A single short document is read by its block's ``first_doc`` and ``last_doc``,
which Parquet keeps statistics of, and its own frame; nothing else is decompressed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.llm.tokens import piece_ids, tokenizer_path
from strata.sources import read_table

END_ID = 2
BLOCK_BYTES = 4 << 20
BLOCK_DOCS = 1024
# The dictionary is fitted on this many documents at most, and on this much of the ids of each.
SAMPLE_DOCS = 2_000
SAMPLE_BYTES = 8_192
DICTIONARY_BYTES = 64 << 10
_LEVEL = 3

_BLOCKS = (
    "part long, part_start long, first_doc long, last_doc long, doc_ids array<long>, n_tokens array<long>,"
    " offsets array<long>, dictionary_hash string, frames binary"
)


def _document_ids(path: str, end_id: int) -> Callable[[str | None], bytes]:
    end = np.array([end_id], "<u4").tobytes()
    ids = piece_ids(path).ids
    return lambda text: ids(text) + end


def train_dictionary(docs: DataFrame, path: str, end_id: int = END_ID) -> bytes:
    """A zstandard dictionary fitted on the ids of a bounded sample of documents, chosen by hash.

    Empty if the sample is too small for one; frames are then compressed without.
    """
    share = min(1.0, 2 * SAMPLE_DOCS / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(SAMPLE_DOCS)

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        ids = _document_ids(path, end_id)
        return texts.map(lambda t: ids(t)[:SAMPLE_BYTES])

    samples = [bytes(r[0]) for r in chosen.select(encoded("text")).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def _zstd_dict(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of every row's ``text`` (null: empty) in ascending ``doc_id`` order below ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. A null
    ``doc_id`` comes first, rows with equal ids follow each other by text.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, path, end_id)
    digest = _hash(dictionary)
    spark.createDataFrame(
        [(digest, bytearray(dictionary))], "dictionary_hash string, dictionary binary"
    ).coalesce(1).write.parquet(f"{folder}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _document_ids(path, end_id)
        compressor = zstandard.ZstdCompressor(level=_LEVEL, dict_data=_zstd_dict(dictionary))
        part, written = TaskContext.get().partitionId(), 0
        doc_ids, counts, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            known = [d for d in doc_ids if d is not None]
            row = (
                part, written, min(known, default=None), max(known, default=None), doc_ids, counts,
                np.cumsum([len(f) for f in frames]).tolist(), digest, b"".join(frames),
            )
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = ids_of(text)
                frame = compressor.compress(ids)
                if frames and (size + len(frame) > BLOCK_BYTES or len(frames) >= BLOCK_DOCS):
                    yield block()
                    written += sum(counts)
                    doc_ids, counts, frames, size = [], [], [], 0
                doc_ids.append(doc_id)
                counts.append(len(ids) // 4)
                frames.append(frame)
                size += len(frame)
        if frames:
            yield block()

    longs = pa.list_(pa.int64())
    types = [pa.int64()] * 4 + [longs] * 3 + [pa.string(), pa.binary()]
    names = [field.split()[0] for field in _BLOCKS.split(", ")]
    ordered = docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, _BLOCKS).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers. Fails if a block was written with
    another dictionary.
    """
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    dictionary, digest = bytes(stored["dictionary"]), stored["dictionary_hash"]
    if _hash(dictionary) != digest:
        raise ValueError(f"the dictionary in {folder} doesn't match its hash")
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    # One row for each file part: where its ids begin in the whole.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=_zstd_dict(dictionary))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != digest:
                    raise ValueError("a block needs another dictionary")
                ends = row["offsets"]
                frames = [row["frames"][a:b] for a, b in zip([0, *ends], ends)]
                starts = row["start"] + np.cumsum([0, *row["n_tokens"][:-1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                        pa.array(row["n_tokens"], pa.int64()), pa.array([reader.decompress(f) for f in frames], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    placed = blocks.join(starts, "part").select(
        (F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "n_tokens", "offsets", "dictionary_hash", "frames"
    )
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all ``documents`` as token-id files in the shared work folder and describe what they hold.

    Returns ``doc_id, start, n_tokens, ids_crc32`` per document, read back from
    the files; ``n_tokens`` includes the end id and ``ids_crc32`` covers it.
    """
    folder = work_dir(spark, "llm", f"token-files-{uuid.uuid4().hex}")
    docs = read_table(spark, tables_dir, "documents")
    write_token_files(docs, folder, tokenizer or tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
