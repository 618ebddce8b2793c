"""Operators on documents against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import language, lines, mixing, packing, scoring, staging, token_counts, token_files
from strata.llm.tokens import PieceIds, PieceLengths

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long"
SYLLABLES = "ka lo mi nu re so ta vi".split()


def _text(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=3)) for _ in range(words))


def _edited(text: str, at: int) -> str:
    words = text.split(" ")
    words[at] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    long = _text(1, 120)
    texts = [long, long, _edited(long, 60), _edited(long, 3) + "\n" + _text(2, 30), None, "", "  \n\t ", "One two", "one TWO", "naïve ß 中文 <|endoftext|> x"]
    texts += [_text(2, 30) + "\n\n" + _text(i, 40) for i in range(3, 8)] + [_text(9, 6000)]
    langs, sources = ["a", "b", None], ["s1", "s2", None, "s10"]
    return [(i, t, langs[i % 3], sources[i % 4], None, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tables_dir(docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_dir(docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    docs.limit(0).write.parquet(f"{folder}/documents.parquet")
    return folder


def _tokenizer(name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def _shingles(text: str | None) -> frozenset:
    words = _words(text)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _alike(a: frozenset, b: frozenset) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_tokenizers_ids(name):
    path, whole = _tokenizer(name)
    pieces, lengths, draw = PieceIds(path), PieceLengths(path), random.Random(5)
    parts = ["a", "Word", "'s", "é", "́", " ", "  ", "\n", "\n\n", "\t", ".", "!!", "12", "\x1c", "\x85", "中", "\0", "İ", "<|endoftext|>", "Éßª", "\u212b", "***", ",&"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        ids = whole.encode(text, add_special_tokens=False).ids
        assert pieces.ids(text) == array("I", ids).tobytes(), repr(text)
        assert lengths.count(text) == len(ids)


def test_token_counts(spark, tables_dir, rows):
    tokenizer = _tokenizer("byte_bpe_50k.json")[1]
    got = {r["doc_id"]: r for r in token_counts.document_token_counts(spark, tables_dir).collect()}
    for doc_id, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (got[doc_id]["n_tokens"], got[doc_id]["n_bytes"]) == (n, len((text or "").encode()))
        assert got[doc_id]["over_limit"] == (n > 512)


def test_token_files_round_trip(spark, tables_dir, rows):
    tokenizer, start = _tokenizer("word_bpe_49k.json")[1], 0
    got = {r["doc_id"]: r for r in token_files.document_token_files(spark, tables_dir).collect()}
    for doc_id, text, *_ in sorted(rows):
        ids = array("I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        assert tuple(got[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_places_every_token_once(spark, tables_dir, rows):
    tokenizer = _tokenizer("byte_bpe_50k.json")[1]
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in packing.packed_documents(spark, tables_dir).collect():
        documents[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc_id, text, *_ in rows:
        ids, at = array("I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]), 0
        for p in sorted(documents[doc_id], key=lambda p: p["start"]):
            assert p["start"] == at and p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids) == documents[doc_id][0]["doc_tokens"]
    ends = []
    for pieces in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(pieces), sorted(pieces)[1:])) and min(pieces)[0] == 0
        ends.append(sum(n for _, n in pieces))
    assert sum(e != packing.SEQUENCE_TOKENS for e in ends) <= 1 and max(ends) <= packing.SEQUENCE_TOKENS


def test_round_robin_keeps_to_the_shares():
    queues, shares = [[300] * 200, [700] * 30, [5000] * 4], [0.6, 0.21, 0.2]
    sent, total = [0, 0, 0], 0
    for queue, _, _, length in packing.deficit_round_robin(queues, shares, [0, 0, 0], 2048, 2048):
        sent[queue] += length
        total += length
        if total < 70_000:
            assert all(abs(s - share * total) <= 3 * 2048 for s, share in zip(sent, shares))
    assert sent == [sum(q) for q in queues]


def test_mixture_meets_its_targets(spark, tables_dir, rows):
    got = mixing.mixed_documents(spark, tables_dir).collect()
    source = {r[0]: r[3] for r in rows}
    taken, target = defaultdict(int), {}
    for r in got:
        assert r["size"] == len(_words(rows[r["doc_id"]][1])) and r["taken"] <= 3 * r["size"]
        assert r["target"] <= 3 * r["source_size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 3 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in got))
    assert sorted(got) == sorted(mixing.mixed_documents(spark, tables_dir).collect())


def test_lines_equal_brute_force(spark, tables_dir, rows):
    seen, expected = [], {}
    for doc_id, text, *_ in sorted(rows):
        expected[doc_id] = []
        for i, line in enumerate((text or "").split("\n")):
            if found := frozenset(_words(line)):
                if any(_alike(found, other) for other in seen):
                    expected[doc_id].append(i)
                seen.append(found)
    for r in lines.documents_without_repeated_lines(spark, tables_dir).collect():
        text, gone = rows[r["doc_id"]][1], expected[r["doc_id"]]
        assert r["removed_lines"] == gone
        assert r["text"] == (text if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))


def test_similar_lines_of_all_sizes_are_removed(spark):
    eight, thirty = _text(20, 8), _text(21, 30)
    texts = [eight[: eight.rindex(" ")], eight, "a b c d", "a b c d e", "x a b c d", "a b c", thirty, _edited(thirty, 15), _edited(thirty, 2)]
    draw = random.Random(4)
    for size in range(3, 30):  # versions of one line, each some words away from the others
        words = _text(size + 100, size).split(" ")
        texts += [" ".join(draw.choice(["u", "v", w]) if draw.random() < 0.12 else w for w in words) for _ in range(8)]
    seen, expected = [], set()
    for i, text in enumerate(texts):
        found = frozenset(_words(text))
        if any(_alike(found, other) for other in seen):
            expected.add(i)
        seen.append(found)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r["doc_id"] for r in lines.removed_lines(lines.with_copies(docs)).collect()} == expected
    assert {1, 3, 4, 7, 8} <= expected


def test_similar_lines_that_share_common_words_only_are_removed(spark, monkeypatch):
    monkeypatch.setattr(lines, "COMMON", 2)
    test_similar_lines_of_all_sizes_are_removed(spark)


def test_finding_similar_lines_writes_less_than_the_texts(spark, monkeypatch, out_dir):
    monkeypatch.setattr(staging, "work_dir", lambda spark, *parts: os.path.join(out_dir, *parts))
    texts = [(i, _text(i + 1000, 60)) for i in range(4000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    assert lines.removed_lines(lines.with_copies(docs)).count() == 0
    written = sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(out_dir) for f in files)
    assert written < sum(len(t) for _, t in texts) / 2


def test_repeated_rows_and_null_ids_lose_no_line(spark):
    one, two, three = (_text(i, 12) for i in (31, 32, 33))
    rows = [(None, one, 1), (None, f"{two}\n{three}", 2), (4, f"{three}\n{one}", 3), (5, one, 4), (5, "new words here", 5), (6, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_lines int").coalesce(1)
    got = {r["removed_lines"]: r["text"] for r in lines.keep_new_lines(docs).collect()}
    assert got == {1: one, 2: f"{two}\n{three}", 5: "new words here", 6: None}
    twice = lines.keep_new_lines(docs.union(docs)).where("text is not null").collect()
    assert sorted(r["removed_lines"] for r in twice) == [1, 2, 5]
    numbers = [r["removed_lines"] for r in lines.deduplicate_lines(docs).where("doc_id = 4").collect()]
    assert numbers == [[0, 1]]


def test_scores(spark, tables_dir, rows):
    got = {r["doc_id"]: r for r in scoring.document_scores(spark, tables_dir).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, *_ in rows}
    known = {w for i, t, *_ in rows if not held[i] for w in [*_words(t), ""]}
    total = sum(len(_words(t)) + 1 for i, t, *_ in rows if not held[i])
    for doc_id, text, *_ in rows:
        tokens, r = [*_words(text), ""], got[doc_id]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held[doc_id], len(tokens), total)
        assert r["n_known"] == sum(t in known for t in tokens) and r["score"] < 0


def test_scores_equal_a_plain_walk_through_the_automaton(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BLOCK_TOKENS", 2000)
    monkeypatch.setattr(scoring, "RANGE_NGRAMS", 3000)
    rare = " ".join(f"w{i}" for i in range(2500))
    texts = [(0, rare), (1, "w7 w8 w9 w7 w8"), (2, "w8 w7 new w9 w7 w8"), (3, None), (4, "w100 w101 w102"), (5, "W7 w8 w9 w7 w8 w9")]
    learned = {0, 1, 3}
    seen = Counter()
    for i, t in texts:
        tokens = ["", *_words(t), ""]
        if i in learned:
            seen.update(tuple(tokens[a : b + 1]) for b in range(1, len(tokens)) for a in range(max(b - 2, 0), b + 1))
    words = {g[0]: n for g, n in seen.items() if len(g) == 1}
    total = sum(words.values())

    def chance(history, word):
        """Follows the word's arc, or failure arcs until there is one."""
        if not history:
            return (words[word] - 0.75 if word in words else 0.75 * len(words)) / total
        prior, times = scoring.PRIORS[len(history) - 1], seen[history]
        shorter = chance(history[1:], word)
        failure = prior / (times + prior)
        return seen[*history, word] / (times + prior) + failure * shorter

    known = [*words, "never seen"]
    for history in ((), ("w7",), ("w7", "w8"), ("", "w7"), ("w8", "w7")):
        assert sum(chance(history, w) for w in known) == pytest.approx(1)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    got = {r["doc_id"]: r for r in scoring.score(docs, F.col("doc_id").isin(learned)).collect()}
    for i, text in texts:
        tokens = ["", *_words(text), ""]
        steps = [chance(tuple(tokens[max(b - 2, 0) : b]), tokens[b]) for b in range(1, len(tokens))]
        assert got[i]["score"] == pytest.approx(sum(map(math.log10, steps)))
        base = [(words.get(t, 0) + 1) / (total + len(words) + 1) for t in tokens[1:]]
        assert got[i]["base_score"] == pytest.approx(sum(map(math.log10, base)))


def test_scores_without_training_texts(spark, docs):
    assert {r["score"] for r in scoring.score(docs.limit(5), F.lit(None).cast("boolean")).collect()} == {0.0}


def test_repeated_rows_are_all_scored(docs, rows):
    got = defaultdict(list)
    for r in scoring.score(docs.union(docs), F.lit(True)).collect():
        got[r["doc_id"]].append((r["n_tokens"], round(r["score"], 9)))
    assert all(len(got[i]) == 2 and got[i][0] == got[i][1] and got[i][0][0] == len(_words(t)) + 1 for i, t, *_ in rows)


def test_language_accuracy_and_odd_texts(spark, docs):
    vowels = {"aa": "a e i".split(), "oo": "o u y".split()}
    draw = random.Random(3)
    made = [
        (i, " ".join("".join(draw.choice("klmnrst") + draw.choice(vowels[lang]) for _ in range(3)) for _ in range(30)), lang)
        for i in range(200)
        for lang in [draw.choice(list(vowels))]
    ]
    fitted = language.fit(spark.createDataFrame(made[:150], "doc_id long, text string, lang string"))
    tested = spark.createDataFrame([*made[150:], (900, None, None), (901, "12 !!", None)], "doc_id long, text string, lang string")
    got = tested.select("doc_id", "lang", language.identify(fitted, spark)("text").alias("r")).collect()
    assert all(r["r"]["lang_pred"] == (r["lang"] or "und") for r in got)
    assert all(r["r"]["accepted"] == (r["lang"] is not None) for r in got)


def test_no_language_is_known_without_labels(spark, docs, empty_dir):
    assert language.document_languages(spark, empty_dir).collect() == []
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    found = unlabelled.select(language.identify(language.fit(unlabelled), spark)("text").alias("r")).select("r.*").distinct().collect()
    assert [(r["lang_pred"], r["score"], r["accepted"]) for r in found] == [("und", 0.0, False)]
    assert language.keep_identified(unlabelled).count() == 0


def test_pipeline_over_an_empty_table(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
