"""Conversation repair against a search over all edits, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from strata.llm import conversations as repair

ALLOWED = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s?(ua)*u?")


def search(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, letters and new initials of the first cheapest edits, found by trying cheaper and earlier ones first."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, n, roles = heapq.heappop(heap)
        if n == len(turns) and ALLOWED.fullmatch(roles):
            return cost, audit, roles
        if len(audit) > 2 * len(turns) + 4:
            continue
        steps = [(2, "I", n, roles + r) for r in "ua"]
        if n < len(turns):
            initial, fault = turns[n]
            steps.append((3, "D", n + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                steps += [(extra, "K", n + 1, roles + initial), *((2 + extra, "R", n + 1, roles + r) for r in "ua")]
        for added, letter, after, made in steps:
            if BEGUN.fullmatch(made) and len(made) == len(roles) + (letter != "D"):
                heapq.heappush(heap, (cost + added, audit + letter, after, made))


def test_cheapest_edits_equal_a_full_search():
    draw = random.Random(1)
    faults = ["", "", "", "truncated", "blank", "duplicate"]
    for _ in range(1500):
        turns = [(draw.choice("suuaax"), draw.choice(faults)) for _ in range(draw.randint(0, 6))]
        cost, audit, roles = repair.cheapest_repair(turns)
        assert (cost, audit, "".join(roles)) == search(turns), turns


def test_long_conversations_and_equal_hashes(monkeypatch):
    draw = random.Random(2)
    turns = [(draw.choice("ua"), draw.choice(["", "truncated"])) for _ in range(3000)]
    found = repair.cheapest_repair(turns)
    assert ALLOWED.fullmatch("".join(found[2])) and sum(e != "I" for e in found[1]) == 3000
    expected = repair.cheapest_repair(turns[:300])
    monkeypatch.setattr(repair, "_PRIME", 3)  # many hashes are equal now, so letters decide
    assert repair.cheapest_repair(turns[:300]) == expected


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", "And then"),
        (2, None, "system", "Be kind."), (2, 3, "user", " \t"), (2, 4, None, "Who?"),
        (3, 1, "assistant", None), (None, 1, "user", "Left. "), (None, 2, "assistant", "Alone?\n"),
    ]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_reports_and_repaired_turns(turns):
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    got = {r[0]: tuple(r)[1:] for r in repair.repair_report(turns.withColumn("n", turns.turn).withColumn("_conv", turns.turn)).collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 6, "KKDD", digest("user:Hello.", "assistant:Hi!")),
        2: (0, 1, 0, 0, 1, 7, "KDIR", digest("system:Be kind.", "user:", "assistant:Who?")),
        3: (0, 1, 0, 0, 0, 3, "D", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Left. ", "assistant:Alone?\n")),
    }


def test_empty_table(turns):
    assert repair.repair_report(turns.limit(0)).collect() == []
