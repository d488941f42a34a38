"""Repairs of conversations against trying out all edits."""

import re
from itertools import product

from almanac.llm.repair import Edits, cheapest_edits, edited, repaired_conversations, sorts_before


def best_by_trying_all(turns):
    """All ways to keep, rename or delete each turn, with up to two insertions
    before, between and after them."""
    found = []
    own = [[("D", 3, "")] if f == "x" else [("D", 3, ""), ("K", f == "~", r), ("R", 2 + (f == "~"), "u"), ("R", 2 + (f == "~"), "a")]
           for r, f in zip(turns[::2], turns[1::2])]
    gaps = [("", 0, "")] + [("I", 2, r) for r in "ua"] + [("II", 4, "ua"), ("II", 4, "au")]
    for choice in product(*[c for edits in own for c in (gaps, edits)], gaps):
        if re.fullmatch("(s?(ua)+)?", "".join(r for _, _, r in choice)):
            found.append((sum(c for _, c, _ in choice), "".join(e for e, _, _ in choice)))
    return min(found)


def test_cheapest_edits():
    for n in range(4):
        for turns in product(*["suaq", ".~x"] * n):
            assert cheapest_edits("".join(turns)) == best_by_trying_all("".join(turns)), turns


def test_audits_are_compared_as_text():
    audits = ["", "D", "DD", "DDK", "DK", "K", "KI", "K" * 40 + "D", "K" * 41, "K" * 40 + "DR", "K" * 200]

    def node(audit):
        found = Edits()
        for letter in audit:
            found = Edits(found, letter)
        return found

    for a in audits:
        for b in audits:
            assert node(a).audit() == a
            assert sorts_before(node(a), node(b)) == (a < b)


def test_equal_hashes_are_verified(monkeypatch):
    monkeypatch.setattr("almanac.llm.repair.MODULUS", 3)  # nearly all hashes collide
    cheapest_edits.cache_clear()
    for turns in product(*["sua", ".~x"] * 3):
        assert cheapest_edits("".join(turns)) == best_by_trying_all("".join(turns)), turns
    cheapest_edits.cache_clear()


def test_edited_turns():
    turns = [("system", "Rules."), ("user", ""), ("user", "Hello?"), ("user", "Hi.")]  # made up for the test
    assert edited(turns, "KDKR") == [("system", "Rules."), ("user", "Hello?"), ("assistant", "Hi.")]
    assert edited(turns, "DDKIKI") == [("user", "Hello?"), ("assistant", ""), ("user", "Hi."), ("assistant", "")]


def test_repaired_conversations(spark):
    rows = [  # turns made up for the test, with faults put in on purpose
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "user", "And then"),
        (2, None, None, "No role."), (2, 3, "assistant", None),
        (None, 1, "user", "One?"), (None, 2, "assistant", "Two."),
    ]
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id int, turn int, role string, text string, cost int, held string")
    listed = spark.createDataFrame([(1,), (3,), (3,)], "conv_id int")
    found = {r.conv_id: r for r in repaired_conversations(turns.repartition(4), listed).collect()}
    assert set(found) == {1, 2, 3, None}
    assert tuple(found[1])[1:8] == (2, 0, 1, 1, 2, 5, "KKDKI") or tuple(found[1])[1:8] == (2, 0, 1, 1, 1, 6, "KKDD")
    assert tuple(found[2])[1:8] == (0, 1, 0, 0, 1, 6, "DD")
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert found[None].audit == "KK" and [t.text for t in found[None].turns] == ["One?", "Two."]
    assert repaired_conversations(turns.limit(0)).collect() == []


def test_a_very_long_conversation(spark):
    n = 20_000
    rows = spark.range(n).selectExpr("'c' AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    found = repaired_conversations(rows.filter("turn != 7001")).first()
    assert (found.gaps, found.illegal, found.cost) == (1, 1, 2)
    assert found.audit == "K" * 7001 + "I" + "K" * (n - 7002)
    assert len(found.turns) == n
