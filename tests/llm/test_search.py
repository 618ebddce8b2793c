"""Exact and approximate search against brute force, on vectors and texts made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import neighbours, words
from strata.llm.words import hashed_words, split_words


def test_neighbours_recall_and_odd_vectors(spark):
    random_vectors = np.random.default_rng(0)
    centres = random_vectors.normal(size=(12, 8))
    vectors = [(i, (centres[i % 12] + 0.3 * random_vectors.normal(size=8)).tolist()) for i in range(1500)]
    odd = [(2000, None), (2050, [0.0] * 8), (2100, [float("nan")] * 8), (2150, [None] * 8), (2200, vectors[0][1])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = neighbours.search(df, F.col("vec_id") % 50 == 0).collect()
    usable = dict(vectors) | {2200: vectors[0][1]}
    ids, unit = np.array(list(usable)), np.array([np.array(v) / np.linalg.norm(v) for v in usable.values()])
    expected = set()
    for i in (i for i in usable if i % 50 == 0):
        near = unit @ unit[list(usable).index(i)]
        near[ids == i] = -2
        expected |= {(i, int(j)) for j in ids[np.lexsort((ids, -near))[:5]]}
    pairs = {(r["query_id"], r["vec_id"]) for r in got}
    assert len(pairs) == len(expected) and len(pairs & expected) >= 0.9 * len(expected)
    assert (0, 2200) in pairs
    assert neighbours.search(df.limit(0), F.col("vec_id") % 50 == 0).collect() == []


def test_every_query_gets_all_neighbours_there_are(spark):
    draw = np.random.default_rng(3)
    # Tight groups of three vectors, so that the nearest leaf holds fewer than twenty others.
    vectors = [(i, (np.eye(40)[i // 3] + 0.001 * draw.normal(size=40)).tolist()) for i in range(120)]
    other_lengths = [(500, [1.0, 2.0]), (501, [1.0])]
    df = spark.createDataFrame(vectors + other_lengths, "vec_id long, embedding array<double>")
    found = neighbours.search(df, F.lit(True), k=20, recall=0.01).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys(range(120), 20)
    few = neighbours.search(df.where("vec_id < 3"), F.lit(True)).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in few} == dict.fromkeys(range(3), 2)


def test_hashed_words_are_those_of_the_splitter():
    texts = ["Apple  pear\tAPPLE", None, "", " \n", "é É x", "last", "first" * 9, "a\x1cb  c"]
    hashes, counts = hashed_words(pa.array(["left out", *texts])[1:])
    found = [w for t in texts for w in split_words(t)]
    assert counts.tolist() == [len(split_words(t)) for t in texts]
    assert len(set(zip(found, hashes.tolist()))) == len(set(found)) == len(set(hashes.tolist()))


def test_words_are_hashed_alike_across_blocks(monkeypatch):
    text = pa.array(["one two three " * 40 + "x" * 300, "two"])
    whole = hashed_words(text)[0]
    monkeypatch.setattr(words, "_BYTES_AT_ONCE", 16)
    assert hashed_words(text)[0].tolist() == whole.tolist()
