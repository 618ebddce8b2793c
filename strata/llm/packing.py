"""Packing of tokenized documents into fixed-length sequences with an even mixture of sources.

Every source keeps a queue of documents. Deficit round-robin fills one window
(sequence) after the other: in each round a source is credited its share of a
window and sends what it can pay for; credit that it can't use yet is carried
on. The target proportions are the sources' shares of all tokens, so all
queues run dry together and every document is packed.

The documents are dealt at random to chunks of a few million tokens, which are
packed in parallel. A chunk starts with the deficits and at the place in the
token stream that the chunks before it leave, which follow from their token
totals alone. Only the very last sequence can be short.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import stage
from strata.llm.tokens import piece_ids, tokenizer_path
from strata.sources import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
CHUNK_TOKENS = 4_000_000


def tokenize(docs: DataFrame, path: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, source, ids``: the text's ids and an end id as little-endian 32-bit integers."""

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids, end = piece_ids(path).ids, np.array([end_id], "<u4").tobytes()
        for batch in texts:
            yield batch.map(lambda text: ids(text) + end, na_action=None)

    return docs.select("doc_id", "source", encode("text").alias("ids"))


def deficit_round_robin(
    queues: Sequence[Sequence[int]], shares: Sequence[float], deficits: Sequence[float], room: int, window: int
) -> Iterator[tuple[int, int, int, int]]:
    """Order in which the documents of all queues fill the windows: ``queue, document, start, length``.

    ``queues`` holds document lengths, ``room`` the tokens left in the first
    window. A piece ends with its document or its window.
    """
    credit = [float(d) for d in deficits]
    at = [[0, 0] for _ in queues]
    active = deque(i for i, q in enumerate(queues) if len(q))
    while active:
        quantum = window / sum(shares[i] for i in active)
        for _ in range(len(active)):
            i = active.popleft()
            credit[i] += shares[i] * quantum
            doc, start = at[i]
            while doc < len(queues[i]):
                length = min(queues[i][doc] - start, room)
                if credit[i] < length:
                    break
                yield i, doc, start, length
                credit[i] -= length
                room = room - length or window
                start += length
                if start == queues[i][doc]:
                    doc, start = doc + 1, 0
            at[i] = [doc, start]
            if doc < len(queues[i]):
                active.append(i)


def pack(tokenized: DataFrame, window: int = SEQUENCE_TOKENS, chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """Pack rows of ``doc_id, source, ids`` into sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id, source, start, doc_tokens, ids`` (the
    piece's own), ``sequence_id`` and ``offset``, its place in the sequence.
    Rows are packed one by one, so repeated rows are packed repeatedly; a null
    source is a source of its own. No rows give no pieces.
    """
    tokenized = stage(tokenized.withColumn("n", F.octet_length("ids") / 4), "tokenized")
    total = tokenized.agg(F.sum("n")).first()[0] or 0
    chunks = max(1, round(total / chunk_tokens))
    order = F.xxhash64("doc_id", F.lit("pack"))
    dealt = tokenized.withColumn("order", order).withColumn("chunk", F.pmod("order", F.lit(chunks)))

    earlier = (Window.unboundedPreceding, -1)
    sums = dealt.groupBy("chunk", "source").agg(F.sum("n").alias("n"))
    # One row for each chunk: the tokens of all chunks before it.
    starts = sums.groupBy("chunk").agg(F.sum("n").alias("n")).select(
        "chunk", F.coalesce(F.sum("n").over(Window.orderBy("chunk").rowsBetween(*earlier)), F.lit(0.0)).alias("before")
    )
    of_source = Window.partitionBy("source")
    carried = sums.join(starts, "chunk").select(
        F.col("chunk").alias("c"),
        F.col("source").alias("s"),
        "before",
        (F.sum("n").over(of_source) / total if total else F.lit(1.0)).alias("share"),
        F.coalesce(F.sum("n").over(of_source.orderBy("chunk").rowsBetween(*earlier)), F.lit(0.0)).alias("sent"),
    )
    # One row per chunk, so that documents are shuffled by chunk alone and only once.
    carried = carried.groupBy("c").agg(F.first("before").alias("before"), F.collect_list(F.struct("s", "share", "sent")).alias("k"))
    carried = carried.select("c", "before", F.col("k.s").alias("names"), F.col("k.share").alias("shares"), F.col("k.sent").alias("sent"))

    def pack_chunk(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["source", "order", "doc_id"], na_position="first", kind="stable")
        groups = [g for _, g in docs.groupby("source", dropna=False, sort=False)]
        queues = [(g["ids"].str.len() // 4).tolist() for g in groups]
        place = int(docs["before"].iat[0])
        known = {name: (share, sent) for name, share, sent in zip(*(docs[c].iat[0] for c in ("names", "shares", "sent")))}
        state = [known[None if pd.isna(g["source"].iat[0]) else g["source"].iat[0]] for g in groups]
        shares = [share for share, _ in state]
        deficits = [share * place - sent for share, sent in state]
        columns = [(g["doc_id"].tolist(), g["source"].iat[0], g["ids"].tolist()) for g in groups]
        rows = []
        for i, doc, start, length in deficit_round_robin(queues, shares, deficits, window - place % window, window):
            doc_ids, source, ids = columns[i]
            piece = ids[doc][4 * start : 4 * (start + length)]
            rows.append((doc_ids[doc], source, start, queues[i][doc], piece, place // window, place % window))
            place += length
        return pd.DataFrame(rows, columns=["doc_id", "source", "start", "doc_tokens", "ids", "sequence_id", "offset"])

    return (
        dealt.join(carried, F.col("chunk") == F.col("c"))
        .select("doc_id", "source", "ids", "order", "chunk", "before", "names", "shares", "sent")
        .groupBy("chunk")
        .applyInPandas(
            pack_chunk,
            "doc_id long, source string, start long, doc_tokens long, ids binary, sequence_id long, offset long",
        )
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize and pack all rows of ``docs``; the pieces as sizes and checksums.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset,
    source``. A null text counts as empty: its document is the end id alone.
    """
    pieces = pack(tokenize(docs, tokenizer or tokenizer_path("byte_bpe_50k.json")))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`pack_documents` over the whole ``documents`` table."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
