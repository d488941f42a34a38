"""Repair of the structure of conversations.

Turns of a conversation may be missing, empty, repeated, cut off or under the
wrong role.  A repaired one is an optional system turn and then user and
assistant turns in strict alternation, ending with the assistant.  Of all edits
that lead there the cheapest are taken; of equally cheap ones those whose audit,
one letter per edit, sorts first.

The search goes through the turns and keeps, for each role that may come next,
the best edits so far.  These share their beginnings, so each is a node that
points to the one before; nodes also know their 2nd, 4th, 8th ... predecessor
and a rolling hash of their audit.  The first difference between two audits is
then found in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What an edit costs; a turn that stays although it is cut off adds one.
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1
SPACE = " \t\n\r\x0b\f"
ALTERNATION = {"su", "ua", "au"}
BASE, MODULUS = 1_000_003, (1 << 61) - 1

#: What came last: nothing, the system, the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {
    "s": {NOTHING: SYSTEM},
    "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}


class Edits:
    """The edits up to some point, as the last one and links to earlier ones."""

    __slots__ = ("letter", "length", "hash", "up")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter = letter
        if before is None:
            self.length, self.hash, self.up = 0, 0, []
            return
        self.length = before.length + 1
        self.hash = (before.hash * BASE + ord(letter)) % MODULUS
        self.up = [before]
        while len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def first(self, length: int) -> Edits:
        """The node of the first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def audit(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))


def _same(a: Edits, b: Edits) -> bool:
    """Whether two audits of one length are equal.  Equal hashes are verified
    letter by letter, up to where both are the same node."""
    if a.hash != b.hash:
        return False
    while a is not b and a.length:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def sorts_before(a: Edits, b: Edits) -> bool:
    """Whether the audit of ``a`` comes before that of ``b``."""
    x, y = (n.first(min(a.length, b.length)) for n in (a, b))
    if _same(x, y):
        return a.length < b.length
    for power in range(x.length.bit_length() - 1, -1, -1):
        if power < len(x.up) and not _same(x.up[power], y.up[power]):
            x, y = x.up[power], y.up[power]
    return x.letter < y.letter


def _offer(best: dict, state: int, cost: int, before: Edits, letter: str) -> None:
    held = best.get(state)
    if held is None or cost <= held[0]:
        node = Edits(before, letter)
        if held is None or cost < held[0] or sorts_before(node, held[1]):
            best[state] = (cost, node)


def _with_insertions(best: dict) -> dict:
    for role, sources in (("u", (NOTHING, SYSTEM, ASSISTANT)), ("a", (USER,))):
        for state in sources:
            if state in best:
                cost, node = best[state]
                _offer(best, STEPS[role][state], cost + COSTS[INSERT], node, INSERT)
    return best


@lru_cache(100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the best repair.  ``turns`` has two characters per
    turn: the initial of its role, and ``x`` if it must go, ``~`` if it is cut
    off, or ``.``."""
    best = {NOTHING: (0, Edits())}
    for initial, fault in zip(turns[::2], turns[1::2]):
        after: dict = {}
        for state, (cost, node) in _with_insertions(best).items():
            _offer(after, state, cost + COSTS[DELETE], node, DELETE)
            if fault == "x":
                continue
            extra = CUT_OFF if fault == "~" else 0
            if state in STEPS.get(initial, {}):
                _offer(after, STEPS[initial][state], cost + extra + COSTS[KEEP], node, KEEP)
            due = "a" if state == USER else "u"
            _offer(after, STEPS[due][state], cost + extra + COSTS[REROLE], node, REROLE)
        best = after
    ends = [v for k, v in _with_insertions(best).items() if k in (NOTHING, ASSISTANT)]
    cost, node = min(ends, key=lambda end: end[0])
    for other_cost, other in ends:
        if other_cost == cost and other is not node and sorts_before(other, node):
            node = other
    return cost, node.audit()


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns after the edits of ``audit``."""
    left, out = iter(turns), []
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(left)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = "assistant" if out and out[-1][0][:1] == "u" else "user"
        out.append((role, text))
    return out


def examined(turns: list[tuple[int | None, str, str]]) -> dict:
    """The faults and the repair of one conversation's (turn, role, text)
    rows, in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.rstrip(SPACE)
        if not said:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    marks = {"": ".", "truncated": "~"}
    cost, audit = cheapest_edits("".join((role[:1] or "?") + marks.get(fault, "x") for (_, role, _), fault in zip(turns, faults)))
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [role[:1] for _, role, _ in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ALTERNATION for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "turns": [{"role": role, "text": text} for role, text in edited([t[1:] for t in turns], audit)],
    }


REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "turns array<struct<role:string,text:string>>"
)


def repaired_conversations(rows: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of the repair,
    and the repaired ``turns``.

    ``gaps`` counts turn numbers that are missing inside the conversation.  Each row counts for
    its first fault: ``blank``, ``duplicate`` (role and text seen before) or
    ``truncated`` (no closing ``.``, ``!`` or ``?``).  ``illegal`` counts neighbours
    whose roles don't alternate.  NULL roles and texts count as one space.  Rows
    go by turn, a NULL turn first, then by role and text.  A NULL conv_id is a conversation of its own.
    Conversations of ``listed`` (column ``conv_id``) that have no rows left are
    reported with zeros and without turns.

    Spark deals and sorts the rows by conversation; a task holds one
    conversation at a time, as its repaired text is one value.
    """
    space = F.lit(" ")
    turns = rows.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"), F.lit(True).alias("held"),
    )
    if listed is not None:
        turns = turns.unionByName(listed.select("conv_id").distinct(), allowMissingColumns=True)
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    kind = rows.schema["conv_id"].dataType.simpleString()

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, done, current, held = None, [], None, []
        for batch in batches:
            for conv_id, turn, role, text, real in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current[0]:
                    if current is not None:
                        done.append({"conv_id": current[0], **examined(held)})
                    current, held = (conv_id,), []
                if real:
                    held.append((turn, role, text))
            schema = schema or _report_schema(batch.schema.field("conv_id").type)
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": current[0], **examined(held)}], schema)

    return turns.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(reports, f"conv_id {kind}, {REPORT}")


def _report_schema(conv_id: pa.DataType) -> pa.Schema:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    numbers = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return pa.schema([("conv_id", conv_id), *numbers, ("audit", pa.string()), ("turns", pa.list_(turn))])
