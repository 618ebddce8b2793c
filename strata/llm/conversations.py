"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation may start with a system turn; after it, user and assistant turns
alternate, beginning with the user and ending with the assistant. The cheapest edits that
lead there are found by dynamic programming over the turns. Its states, which tell what the
next turn has to be, share their edits: an edit is a node linked to the one before
it, with links to ancestors at every power of two and a rolling hash of all letters up to it. Where
two ways cost the same, the one whose letters come first wins; a search over the
ancestors finds where they part, and equal hashes are confirmed letter by letter.
"""

from __future__ import annotations

import hashlib
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.llm.staging import stage

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
# State after a turn with the given initial: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
MAY_END = (START, ASSISTANT)
ADJACENT = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
_PRIME, _BASE = (1 << 61) - 1, 1_000_003
# Digest of the empty text.
NOTHING_SHA256 = hashlib.sha256().hexdigest()
_BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"

FAULTS = ("blank", "duplicate", "truncated")
REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<n:long,role:string>>"
)


class Edit:
    """The last edit of a way through the turns: its letter, the new turn's initial, and what came before."""

    __slots__ = ("letter", "role", "depth", "hash", "up")

    def __init__(self, before: Edit | None = None, letter: str = "", role: str = ""):
        self.letter, self.role, self.up = letter, role, []
        self.depth, self.hash = (before.depth + 1, (before.hash * _BASE + ord(letter)) % _PRIME) if before else (0, 0)
        while before:
            self.up.append(before)
            k = len(self.up) - 1
            before = before.up[k] if k < len(before.up) else None

    def ancestor(self, depth: int) -> Edit:
        """The edit at ``depth`` on the way to this one."""
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def same_way(self, other: Edit) -> bool:
        """Whether the letters up to two edits of equal depth are the same."""
        if self.hash != other.hash:
            return False
        while self is not other:
            if self.letter != other.letter:
                return False
            self, other = self.up[0], other.up[0]
        return True

    def __lt__(self, other: Edit) -> bool:
        depth = min(self.depth, other.depth)
        a, b = self.ancestor(depth), other.ancestor(depth)
        if a.same_way(b):
            return self.depth < other.depth
        for k in reversed(range(len(a.up))):  # up to the first edits that differ
            if k < len(a.up) and not a.up[k].same_way(b.up[k]):
                a, b = a.up[k], b.up[k]
        return a.letter < b.letter

    def way(self) -> tuple[str, list[str]]:
        """Letters and new initials of all edits up to this one; a deletion's initial is empty."""
        letters, roles, node = [], [], self
        while node.up:
            letters.append(node.letter)
            roles.append(node.role)
            node = node.up[0]
        return "".join(reversed(letters)), roles[::-1]


Way = namedtuple("Way", "cost edit")


def _extended(way: Way, letter: str, role: str = "", extra: int = 0) -> Way:
    return Way(way.cost + COSTS[letter] + extra, (way.edit, letter, role))


def _cheapest(ways: Iterable[Way]) -> Way | None:
    """The cheapest way, of equally cheap ones the first by its letters."""
    ways = list(ways)
    least = min((w.cost for w in ways), default=None)
    tied = [w.edit if isinstance(w.edit, Edit) else Edit(*w.edit) for w in ways if w.cost == least]
    return Way(least, min(tied)) if tied else None


def _with_insertions(ways: list[Way | None]) -> list[Way | None]:
    """Each state's way, where it's cheaper with turns inserted after it. Two insertions are the most that help."""
    ways = list(ways)
    for state, role in ((USER, "u"), (ASSISTANT, "a")):
        before = [w for at, w in enumerate(ways) if w and NEXT[at].get(role) == state]
        ways[state] = _cheapest([*filter(None, [ways[state]]), *(_extended(w, INSERT, role) for w in before)])
    return ways


def after_turn(ways: list[Way | None], initial: str, fault: str) -> list[Way | None]:
    """The cheapest way to each state once a turn has been dealt with."""
    options: list[list[Way]] = [[] for _ in NEXT]
    for at, way in enumerate(ways):
        if way is None:
            continue
        options[at].append(_extended(way, DELETE))
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            if initial in NEXT[at]:
                options[NEXT[at][initial]].append(_extended(way, KEEP, initial, extra))
            for role in ROLES.keys() & NEXT[at].keys():
                options[NEXT[at][role]].append(_extended(way, REROLE, role, extra))
    return _with_insertions([_cheapest(o) for o in options])


def cheapest_repair(turns: Iterable[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, letters and new initials of the edits, for turns given as role initial and fault."""
    ways = _with_insertions([Way(0, Edit()), None, None, None])
    for initial, fault in turns:
        ways = after_turn(ways, initial, fault)
    best = _cheapest(ways[s] for s in MAY_END if ways[s])
    return best.cost, *best.edit.way()


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, n, fault``: the turns of each conversation in order, numbered from 1.

    Null roles and texts count as one space. Order is by ``turn``, nulls first, then by role and
    text. ``fault`` is the first that applies of ``blank`` (no visible character), ``duplicate``
    (role and text seen earlier) and ``truncated`` (no full stop, exclamation or question mark at the end), else empty.
    """
    filled = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    in_order = [F.asc_nulls_first("turn"), "role", "text"]
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    visible = F.rtrim(F.col("text"), F.lit(_BLANKS))
    fault = (
        F.when(visible == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    marked = filled.withColumn("copy", F.row_number().over(copies))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*in_order, "copy"))
    return marked.select("conv_id", "turn", "role", "text", number.alias("n"), fault.alias("fault"))


def _for_each_conversation(rows: DataFrame, order: str, summary: Callable[[Iterator[tuple]], tuple], schema: str) -> DataFrame:
    """``conv_id`` and the columns that ``summary`` makes of each conversation's rows, which it gets as a stream in order."""
    fields = StructType([rows.schema["conv_id"], *StructType.fromDDL(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = ((conv_id, *summary(turns)) for conv_id, turns in groupby(stream, itemgetter(0)))
        while some := list(islice(found, 1000)):
            arrow = to_arrow_schema(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", order).mapInArrow(run, fields)


def _report(turns: Iterator[tuple]) -> tuple:
    """The columns of :data:`REPORT` for the rows ``conv_id, n, turn, initial, fault`` of one conversation."""
    counts = dict.fromkeys(("gaps", *FAULTS, "illegal"), 0)

    def counted() -> Iterator[tuple[str, str]]:
        number = previous = None
        for _, _, turn, initial, fault in turns:
            if fault:
                counts[fault] += 1
            if previous is not None and previous + initial not in ADJACENT:
                counts["illegal"] += 1
            if number is not None and turn > number:
                counts["gaps"] += turn - number - 1
            number, previous = turn, initial
            yield initial, fault

    cost, audit, roles = cheapest_repair(counted())
    kept, n = [], 0
    for letter, role in zip(audit, roles):
        n += letter != INSERT
        if letter != DELETE:
            kept.append({"n": None if letter == INSERT else n, "role": None if letter == KEEP else ROLES[role]})
    return *counts.values(), cost, audit, kept


def conversation_repairs(numbered: DataFrame) -> DataFrame:
    """One row per conversation of :func:`numbered_turns`: its faults, and the cheapest edits that repair it.

    ``gaps`` counts the turn numbers missing between the least and the greatest, ``illegal`` the neighbours in a wrong
    order. ``audit`` has one letter per edit (K keep, R change the role, D delete, I insert). ``turns`` lists what
    is left: the number of the turn, null if it is inserted, and its new role, null if it stays. The edits follow from each
    other, so one task reads a conversation, without texts and as a stream; it holds the edits only.
    """
    initials = numbered.select("conv_id", "n", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    return _for_each_conversation(initials, "n", _report, REPORT)


def repaired_turns(numbered: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns that the ``repairs`` leave, change or insert, in order of ``place``."""
    left = repairs.select(F.col("conv_id").alias("_conv"), F.posexplode("turns").alias("place", "edit"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("n") == F.col("edit.n"))
    return left.join(numbered, same, "left").select(
        F.col("_conv").alias("conv_id"), "place", F.coalesce("edit.role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def _digest(turns: Iterator[tuple]) -> tuple[str]:
    """SHA-256 of the lines ``role:text`` of one conversation."""
    digest, separator = hashlib.sha256(), ""
    for _, _, role, text in turns:
        digest.update(f"{separator}{role}:{text}".encode())
        separator = "\n"
    return (digest.hexdigest(),)


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text, for each conversation in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; all may be null, and rows without a ``conv_id`` form one conversation.
    Columns: those of :func:`conversation_repairs` but ``turns``, and ``repaired_sha256``, the
    SHA-256 of the repaired lines ``role:text`` joined by line feeds (of nothing, if no turn is left).
    """
    numbered = stage(numbered_turns(turns), "numbered-turns")
    repairs = stage(conversation_repairs(numbered), "conversation-repairs")
    digests = _for_each_conversation(repaired_turns(numbered, repairs), "place", _digest, "repaired_sha256 string")
    digests = digests.withColumnRenamed("conv_id", "_conv")
    found = repairs.drop("turns").join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(NOTHING_SHA256)))
