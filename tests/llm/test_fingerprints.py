"""SimHash near duplicates against brute force, on small texts and numbers made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from strata.llm import fingerprints


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _components(prints: dict) -> dict:
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


def test_documents_equal_brute_force(spark):
    draw = random.Random(1)
    words = "ka lo mi nu re so ta vi".split()
    base = draw.choices(words, k=900)
    texts = [None, "", " \n", "one", "ONE", "one two three", "naïve 中文 ß x", " ".join(draw.choices(words, k=60_000))]
    for _ in range(60):  # versions of one text, some of them a few bits apart
        changed = list(base)
        for _ in range(draw.randint(0, 12)):
            changed[draw.randrange(len(changed))] = draw.choice(words)
        texts.append(" ".join(changed))
    prints = {i: _fingerprint(t) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in fingerprints.simhash_duplicates(docs.repartition(3)).collect()}
    component = _components(prints)
    assert got == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}
    assert component[1] == component[2] == 0 and len(set(component.values())) < len({*prints.values()})


@pytest.mark.parametrize("group_rows", [1, 20, 10_000])
def test_no_link_is_lost_however_groups_are_split(spark, monkeypatch, group_rows):
    monkeypatch.setattr(fingerprints, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(fingerprints, "_PAIRS", 50)
    draw, prints = random.Random(3), {}
    for start in (0, (1 << 64) - 1, draw.getrandbits(64), draw.getrandbits(64)):
        for _ in range(70):
            flipped = draw.sample(range(64), draw.choice([0, 2, 3, 4, 5, 6]))
            prints[len(prints)] = start ^ sum(1 << b for b in flipped)
    rows = {p: i for i, p in reversed(prints.items())}
    signed = [(i, p - (1 << 64) if p >> 63 else p) for p, i in rows.items()]
    gathered = fingerprints._gathered(spark.createDataFrame(signed, "id long, fingerprint long"))
    links = gathered.groupBy("asked").applyInPandas(fingerprints.linked_prints, "a long, b long")
    got = {r["id"]: r["component"] for r in fingerprints.components(links).collect()}
    expected = _components({i: p for p, i in rows.items()})
    assert {i: got.get(i, i) for i in expected} == expected


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (None, "a b c"), (None, "x y z")], "doc_id long, text string")
    got = [(r["doc_id"], r["component_id"]) for r in fingerprints.simhash_duplicates(docs).collect()]
    assert sorted(got, key=str) == [(7, 7), (7, 7), (None, 7), (None, None)]
    assert fingerprints.simhash_duplicates(docs.limit(0)).collect() == []
