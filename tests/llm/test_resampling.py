"""Importance resampling against a plain Python version, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from strata.llm import resampling

WORDS = "kettle lantern river Stone naïve 中文 v2 don't x—y".split()


def _runs(text: str | None, longest: int = 1) -> tuple[list[str], list[str]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _expected(texts: dict, target: list, percent: int, least_words: int, buckets: int) -> dict:
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    used, wanted = (Counter(bucket(r) for t in side for r in _runs(t)[1]) for side in (texts.values(), target))
    of_source, of_target = used.total() + buckets, wanted.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * of_source / ((used[b] + 1) * of_target)))
    out = {}
    for doc_id, text in texts.items():
        drawn = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(r)) for r in _runs(text)[1])
        out[doc_id] = [len(_runs(text)[1]), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None]
    eligible = sorted((-out[i][2], i) for i, t in texts.items() if len(_runs(t)[0]) >= least_words)
    for rank, (_, doc_id) in enumerate(eligible[: len(eligible) * percent // 100], 1):
        out[doc_id][3] = rank
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_runs_are_the_same_in_pieces(monkeypatch, longest):
    draw = random.Random(1)
    for piece in (1, 7, 4000):
        monkeypatch.setattr(resampling, "_PIECE", piece)
        for n in (0, 1, 2, 60):
            text = draw.choice(["", " ", "--"]) + "".join(draw.choice(WORDS) + draw.choice([" ", "\n\n", ". ", "\0"]) for _ in range(n))
            words, runs = _runs(text, longest)
            got = resampling.run_codes(text, longest)
            assert got[0] == len(words) and Counter(got[1].tolist()) == Counter(zlib.crc32(r.encode()) for r in runs)


def test_drawn_documents_equal_brute_force(spark):
    draw = random.Random(2)
    texts = {i: " ".join(draw.choices(WORDS[: 3 + i % 7], k=draw.randint(0, 40))) for i in range(120)} | {200: None, 201: "", 202: "!? --"}
    target = [" ".join(draw.choices(WORDS[:4], k=30)), None, "LANTERN lantern"]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, rank int")
    got = resampling.importance_resample(docs.withColumn("score", docs.doc_id), wanted, buckets=50)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == _expected(texts, target, 10, 20, 50)


def test_repeated_rows_nulls_and_empty_tables(spark):
    long = " ".join(WORDS * 5)
    docs = spark.createDataFrame([(1, long), (1, long), (None, long), (None, None)], "doc_id long, text string")
    rows = resampling.importance_resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 1, 2, 3]
    assert resampling.importance_resample(docs.limit(0), docs).collect() == []


def test_draws_favour_the_target(spark):
    texts = [(i, " ".join([("river" if i % 2 else "stone")] * 30)) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    target = spark.createDataFrame([("river river",)], "text string")
    drawn = [r["doc_id"] for r in resampling.importance_resample(docs, target).where("rank is not null").collect()]
    assert len(drawn) == 40 and np.mean([i % 2 for i in drawn]) > 0.9
