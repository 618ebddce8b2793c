"""Removal of repeated and near-repeated lines across documents by an exact set-similarity join.

A line is the set of its words (A-Z lower-cased). It is removed if an earlier
line, in order of ``doc_id`` and line number, has a Jaccard similarity of at
least 0.8 with it. Equal sets are settled by their hash. The others are joined
on their rarest words: two similar sets must share one of the first few in a
common order of rarity (prefix filter), be of similar size (length filter),
have enough words left behind the shared one (positional filter) and differ in
few bits of a short signature (bitmap filter). What passes is verified.

The rarest words of all lines are many times as many rows as lines, so they are
moved once, compressed, and each line is compared with the earliest few that pass
the filters. That settles all but large groups of lines that are nearly similar.
These, and lines that share a common word, are first compared with the earliest
line of the word only, then inside tasks with all others, in blocks of bounded
size, so that the pairs of large groups are never written out.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from strata.llm.blocks import compare_in_blocks
from strata.llm.shingles import SIMILARITY, Overlaps, distinct_words, first_of_each, set_keys, word_sets
from strata.llm.staging import stage
from strata.llm.words import hashed_words, in_slices
from strata.sources import read_table


# A line's place is its number in the text, plus this for every earlier row with the same doc_id.
NEXT_COPY_BITS = 32
# Stands for a missing doc_id where lines are put in order; it comes before all others.
NO_ID = -(2**63)
# Words are counted in this many places by their hash, so that the counts fit into every task. Words in one place count together.
COUNTERS_BITS = 22
# Words that all texts together have more often aren't looked up in one task.
COMMON = 10_000
# Rows that are looked up in one call, about, and lines whose words are packed together.
CALL_ROWS = 300_000
PACKED_LINES = 50_000
# Earlier lines that a line is compared with for each of its words before the word counts as open.
FIRST_FITS = 8


def _counter(words: np.ndarray) -> np.ndarray:
    return (words.astype(np.uint64) >> np.uint64(64 - COUNTERS_BITS)).astype(np.int64)


def _word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each counter occur in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTERS_BITS, np.int64)
        for batch in in_slices(batches):
            np.add.at(counts, _counter(hashed_words(batch.column(0))[0]), 1)
        used = np.flatnonzero(counts)
        yield from in_slices([pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])], 100_000)

    found = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTERS_BITS, np.int32)
    counts[found["counter"].to_numpy()] = np.minimum(found["n"].to_numpy(), 2**31 - 1)
    return counts


def _signatures(words: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit numbers for each non-empty set; sets that differ in some words differ in no more bits."""
    bits = words.astype(np.uint64)
    bit, half = np.uint64(1) << (bits >> np.uint64(10) & np.uint64(63)), bits >> np.uint64(16) & np.uint64(1)
    starts = np.cumsum(sizes) - sizes
    return [np.bitwise_xor.reduceat(np.where(half == i, bit, np.uint64(0)), starts).astype(np.int64) if len(sizes) else sizes for i in (0, 1)]


def _lines(docs: DataFrame, counts: Broadcast) -> DataFrame:
    """One row per line with words: its place, set hash, set size, signature and the first half of the hashes of its rarest words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            doc_ids, texts, copies = batch.columns
            cut = pc.split_pattern(texts, "\n")
            lines, row = cut.flatten(), pc.list_parent_indices(cut).to_numpy()
            words, lengths = hashed_words(lines)
            filled = np.flatnonzero(lengths)
            line_no = (copies.to_numpy()[row] << NEXT_COPY_BITS) + np.arange(len(row)) - np.searchsorted(row, row)
            codes, sizes, _ = distinct_words(words, lengths[filled], lambda words: counts.value[_counter(words)])
            high, low = set_keys(codes, sizes)
            # Similar sets differ from each other in a fifth of their words at most; sets of less than four are similar only if they are equal.
            prefix = first_of_each(codes, sizes, np.where(sizes >= 4, sizes // 5 + 1, 0))
            # A word that all texts have once can't be shared; its place stays empty, as places count.
            rarest = prefix.values.to_numpy()
            halves = pa.array((rarest >> 32).astype(np.int32), mask=counts.value[_counter(rarest)] == 1)
            prefix = pa.ListArray.from_arrays(prefix.offsets, halves)
            yield pa.RecordBatch.from_arrays(
                [
                    doc_ids.take(pa.array(row[filled])), pa.array(line_no[filled]), pa.array(high), pa.array(low),
                    pa.array(sizes, pa.int32()), *map(pa.array, _signatures(codes, sizes)), prefix,
                ],
                names=["doc_id", "line_no", "high", "low", "n", "s", "t", "prefix"],
            )

    schema = "doc_id long, line_no long, high long, low long, n int, s long, t long, prefix array<int>"
    return stage(docs.select("doc_id", "text", "copy").mapInArrow(cut, schema), "lines")


@F.pandas_udf(BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    (left, n, _), (right, m, _) = (distinct_words(*hashed_words(pa.array(lines, pa.string()))) for lines in (a, b))
    pair = np.concatenate([np.repeat(np.arange(len(a)), n), np.repeat(np.arange(len(a)), m)])
    words = np.concatenate([left, right])
    order = np.lexsort((words, pair))
    words, pair = words[order], pair[order]
    common = np.bincount(pair[1:][(words[1:] == words[:-1]) & (pair[1:] == pair[:-1])], minlength=len(a))
    return pd.Series(100 * common >= SIMILARITY * (n + m - common))


def _texts(places: DataFrame, docs: DataFrame) -> DataFrame:
    """``p, line`` for each of the ``places``, cut from the texts again."""
    # Once written, the places have a known size, by which Spark chooses the join.
    wanted = stage(places.distinct(), "compared-places")
    lines = docs.select("doc_id", "copy", F.posexplode(F.split("text", "\n")).alias("i", "line"))
    line_no = (F.shiftleft("copy", NEXT_COPY_BITS) + F.col("i")).alias("line_no")
    return stage(lines.select(F.struct("doc_id", line_no).alias("p"), "line").join(wanted, "p"), "compared-lines")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Places ``p`` of lines that are similar to the line at ``q`` of one of their ``pairs``."""
    pairs = stage(pairs.distinct(), "line-pairs")
    texts = _texts(pairs.select("p").union(pairs.select("q")), docs)
    left, right = texts.withColumnRenamed("line", "a"), texts.select(F.col("p").alias("q"), F.col("line").alias("b"))
    return pairs.join(left, "p").join(right, "q").where(_similar("a", "b")).select("p").distinct()


def _with_earlier(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """Places of the queries that an earlier member is similar to."""
    found = []
    if len(queries) and len(members):
        members = members.sort_values(["doc_id", "line_no"])
        places = list(zip(members["doc_id"].tolist(), members["line_no"].tolist()))
        overlaps = Overlaps(members["line"], word_sets)
        for place, (n, common) in zip(zip(queries["doc_id"].tolist(), queries["line_no"].tolist()), overlaps.of(queries["line"])):
            reached = 100 * common >= SIMILARITY * (n + overlaps.sizes - common)
            if reached[: bisect_left(places, place)].any():
                found.append(place)
    return pd.DataFrame(found, columns=["doc_id", "line_no"])


def _fit(a: str, b: str) -> Column:
    """Whether the lines of two rows with a common word can be similar; ``a`` and ``b`` are the prefixes of their columns."""
    (n, i, s, t), (m, j, u, v) = ([F.col(f"{side}.{c}") for c in "nist"] for side in (a, b))
    # Words before the common one are shared among themselves, those behind it too.
    overlap = F.least(i, j) + F.least(n - i, m - j)
    bits = F.bit_count(s.bitwiseXOR(u)) + F.bit_count(t.bitwiseXOR(v))
    sizes = (100 * n >= SIMILARITY * m) & (100 * m >= SIMILARITY * n)
    return sizes & (overlap * (100 + SIMILARITY) >= SIMILARITY * (n + m)) & (bits * (100 + SIMILARITY) <= (100 - SIMILARITY) * (n + m))


def _packed_words(first: DataFrame, counts: Broadcast, calls: int) -> DataFrame:
    """``call, rows``: the rarest words of the lines, but for common ones, as compressed tables for each of the ``calls``."""

    def pack(lines: pa.Table) -> pa.RecordBatch:
        words = lines["prefix"].combine_chunks()
        sizes = np.diff(words.offsets.to_numpy())
        owner, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        words = words.flatten()
        halves = words.fill_null(0).to_numpy()
        used = np.flatnonzero(words.is_valid().to_numpy(zero_copy_only=False) & (counts.value[_counter(halves.astype(np.int64) << 32)] <= COMMON))
        call = halves[used].astype(np.uint32) % np.uint32(calls)
        order = np.lexsort((halves[used], call))
        used, call = used[order], call[order]
        rows = lines.select(["doc_id", "line_no", "n", "s", "t"]).take(pa.array(owner[used]))
        rows = rows.append_column("i", pa.array(place[used], pa.int32())).append_column("word", pa.array(halves[used])).combine_chunks()
        cuts = np.flatnonzero(np.diff(call, prepend=-1, append=-1)) if len(call) else [0]
        packed = []
        for start, stop in zip(cuts[:-1], cuts[1:]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(rows.slice(start, stop - start))
            packed.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(call[cuts[:-1]], pa.int32()), pa.array(packed, pa.binary())], names=["call", "rows"])

    def pack_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= PACKED_LINES:
                yield pack(pa.Table.from_batches(held))
                held, n = [], 0
        if n:
            yield pack(pa.Table.from_batches(held))

    return first.select("f.doc_id", "f.line_no", "f.n", "f.s", "f.t", "f.prefix").mapInArrow(pack_all, "call int, rows binary")


def _earliest_fits(packed: pa.Table) -> pa.Table:
    """Each line next to the earliest ``FIRST_FITS`` that have a word in common with it and pass the filters, for every word.

    ``open`` tells that there may be more of them.
    """
    rows = pa.concat_tables(pa.ipc.open_stream(r.as_buffer()).read_all() for chunk in packed["rows"].chunks for r in chunk)
    doc_id, line_no, n, s, t, i, word = (rows[c].to_numpy() for c in ("doc_id", "line_no", "n", "s", "t", "i", "word"))
    order = np.lexsort((line_no, doc_id, word))
    doc_id, line_no, n, s, t, i, word = (column[order] for column in (doc_id, line_no, n, s.view(np.uint64), t.view(np.uint64), i, word))
    later, other = np.arange(len(word)), np.searchsorted(word, word)
    found, fits = [(later[:0], later[:0])], np.zeros(len(word), np.int64)
    while len(later):
        left = other < later
        later, other = later[left], other[left]
        a, b = n[later], n[other]
        near = np.flatnonzero((100 * a >= SIMILARITY * b) & (100 * b >= SIMILARITY * a))
        x, y = later[near], other[near]
        bits = np.bitwise_count(s[x] ^ s[y]).astype(np.int64) + np.bitwise_count(t[x] ^ t[y])
        overlap = np.minimum(i[x], i[y]) + np.minimum(n[x] - i[x], n[y] - i[y])
        both = n[x] + n[y]
        fit = (overlap * (100 + SIMILARITY) >= SIMILARITY * both) & (bits * (100 + SIMILARITY) <= (100 - SIMILARITY) * both)
        fit &= (line_no[x] != line_no[y]) | (doc_id[x] != doc_id[y])
        found.append((x[fit], y[fit]))
        fits[x[fit]] += 1
        some = fits[later] < FIRST_FITS
        later, other = later[some], other[some] + 1
    x, y = (np.concatenate(side) for side in zip(*found))
    return pa.table({"d": doc_id[x], "l": line_no[x], "e": doc_id[y], "m": line_no[y], "word": word[x], "open": fits[x] == FIRST_FITS})


def with_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with ``copy``: how many other rows with the same ``doc_id``, or also without one, come before the row."""
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.withColumn("copy", F.lit(0).cast("long"))
    rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    copy = (F.row_number().over(Window.partitionBy("doc_id").orderBy("_row")) - 1).cast("long")
    copies = stage(rows.select("doc_id", "_row").withColumn("copy", copy).where("copy > 0").select("_row", "copy"), "repeated-ids")
    return rows.join(copies, "_row", "left").drop("_row").fillna(0, "copy")


def removed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, line_no`` (from 0) of every line of ``doc_id, text, copy`` that an earlier line is similar to.

    Rows are told apart by ``doc_id`` and ``copy`` (see :func:`with_copies`), and come in this order, null ids
    first. Lines without words are never removed; null texts have none.
    """
    spark = docs.sparkSession
    counts = spark.sparkContext.broadcast(_word_counts(docs))
    lines = _lines(docs, counts)
    first = stage(lines.groupBy("high", "low").agg(F.min(F.struct("doc_id", "line_no", "n", "s", "t", "prefix")).alias("f")), "distinct-lines")

    calls = 1 + (first.agg(F.sum(F.size("f.prefix"))).first()[0] or 0) // CALL_ROWS
    ordered = first.withColumn("f", F.col("f").withField("doc_id", F.coalesce("f.doc_id", F.lit(NO_ID))))
    fits = _packed_words(ordered, counts, calls).groupBy("call").applyInArrow(_earliest_fits, "d long, l long, e long, m long, word int, open boolean")
    place = lambda doc_id, line_no: F.struct(F.nullif(F.col(doc_id), F.lit(NO_ID)).alias("doc_id"), F.col(line_no).alias("line_no"))
    fits = stage(fits.select(place("d", "l").alias("p"), place("e", "m").alias("q"), "word", "open"), "earliest-fits")
    near = stage(_verified(fits.select("p", "q"), docs), "near-lines")

    # Words by which a line may still be similar to another one than the earliest that passed, and the common ones.
    again = stage(fits.where("open").join(near, "p", "left_anti").select("word").distinct(), "open-words")
    common = spark.createDataFrame(pa.table({"counter": np.flatnonzero(counts.value > COMMON)}))
    rarest = first.select(F.struct("f.doc_id", "f.line_no").alias("p"), "f.n", "f.s", "f.t", F.posexplode("f.prefix").alias("i", "word")).where("word is not null")
    counter = F.shiftrightunsigned("word", 32 - COUNTERS_BITS)
    rarest = rarest.join(again, "word", "left_semi").select(rarest.columns).union(rarest.join(common, counter == F.col("counter"), "left_semi"))

    # Each line next to the earliest one with the same word. Words that only one set has among its rarest can't lead to a pair.
    in_order = Window.partitionBy("word").orderBy("p")
    line = F.struct("p", "n", "i", "s", "t")
    ranked = rarest.select("word", line.alias("a"), F.first(line).over(in_order).alias("g"), F.lead("n").over(in_order).isNull().alias("last"))
    shared = stage(ranked.where("a.p <> g.p or not last").drop("last"), "shared-words")
    later = shared.where("a.p <> g.p")
    settled = stage(_verified(later.where(_fit("a", "g")).select("a.p", F.col("g.p").alias("q")), docs).union(near).distinct(), "settled-lines")

    # Then those left open against all others with the same word, where any passes the filters.
    others = later.select("word", F.col("a").alias("b"))
    fits = (F.col("x.word") == F.col("y.word")) & (F.col("y.b.p") < F.col("x.a.p")) & _fit("x.a", "y.b")
    queries = later.select("word", "a", "a.p").join(settled, "p", "left_anti")
    queries = stage(queries.alias("x").join(others.alias("y"), fits, "left_semi").select("word", "a"), "open-lines")
    members = stage(others.alias("y").join(queries.alias("x"), fits, "left_semi").select("b.p", F.col("word").alias("g")), "earlier-lines")
    queries = queries.select("a.p", F.col("word").alias("g"))
    texts = _texts(members.select("p").union(queries.select("p")), docs).select("p", F.coalesce("p.doc_id", F.lit(NO_ID)).alias("doc_id"), "p.line_no", "line")
    found = compare_in_blocks(queries, members, texts, _with_earlier, "doc_id long, line_no long")
    similar = settled.union(found.select(F.struct(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "line_no").alias("p")).distinct())

    kept = first.select(F.struct("f.doc_id", "f.line_no").alias("p")).join(similar, "p", "left_anti")
    kept = kept.select(F.col("p.doc_id").alias("d"), F.col("p.line_no").alias("l"))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("line_no") == F.col("l"))
    number = F.col("line_no")
    return lines.select("doc_id", "line_no").join(kept, same, "left_anti").select(
        "doc_id",
        F.shiftright(number, NEXT_COPY_BITS).alias("copy"),
        number.bitwiseAND(F.lit((1 << NEXT_COPY_BITS) - 1)).cast("int").alias("line_no"),
    )


@F.pandas_udf(StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(text: str | None, numbers) -> str | None:
        if text is None or numbers is None:
            return None
        gone = set(numbers)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([cut(t, n) for t, n in zip(texts, removed)], dtype=object)


def deduplicate_lines(docs: DataFrame, numbers: str = "removed_lines") -> DataFrame:
    """``docs`` with the lines of :func:`removed_lines` cut from ``text``, and their numbers as the column ``numbers``.

    Documents without such lines keep their text as it is and get an empty array. Every row counts as a document
    of its own, so of repeated rows the first keeps its lines, also where ``doc_id`` is null. A column
    that is named like ``numbers`` is replaced.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", numbers)]
    rows = with_copies(docs.select("doc_id", "text", F.struct(*others).alias("_others") if others else F.lit(None).alias("_others")))
    lines = F.sort_array(F.collect_list("line_no")).alias("_gone")
    # Written first, so that Spark knows its size and can leave the texts where they are.
    gone = stage(removed_lines(rows).groupBy(F.col("doc_id").alias("_doc"), F.col("copy").alias("_copy")).agg(lines), "removed-lines")
    joined = rows.join(gone, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("copy") == F.col("_copy")), "left")
    some = F.col("_gone").isNotNull()
    text = F.when(some, _without(F.when(some, F.col("text")), "_gone")).otherwise(F.col("text"))
    columns = {"doc_id": F.col("doc_id"), "text": text} | {c: F.col("_others")[c] for c in others}
    kept = [columns[c].alias(c) for c in docs.columns if c != numbers]
    return joined.select(*kept, F.coalesce("_gone", F.array().cast("array<int>")).alias(numbers))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, the remaining ``text`` and the numbers of ``removed_lines`` for all ``documents``."""
    return deduplicate_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def keep_new_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, and without documents that consisted of nothing else.

    ``n_chars``, where present, follows the text.
    """
    out = deduplicate_lines(docs, "_removed")
    changed = F.size("_removed") > 0
    out = out.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return out.select(docs.columns)
