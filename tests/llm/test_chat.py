"""Collapsing logged snapshots of conversations.  All turns are made up."""

import random

from almanac.llm.chat import format_chats

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int, part string"


def made_up_log():
    rng = random.Random(2)
    log, number = {}, 0
    for _ in range(12):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["hi", "yes", "no", f"w{rng.random():.3f}"])) for _ in range(rng.randint(1, 9))]
        for n in {rng.randint(1, len(turns)), rng.randint(1, len(turns)), len(turns)}:
            log[number] = turns[:n]
            number += 1
    log[number] = log[number - 1]
    log[number + 1] = [(None, None), ("user", "")]
    return log


def rendered(turns):
    return "".join(f"<|{role or ''}|>\n{text or ''}<|end|>\n" for role, text in turns)


def test_only_maximal_conversations_stay(spark):
    log = made_up_log()
    rows = [(c, 10 * i, role, text, 0, "x") for c, turns in log.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows += rows[:5]  # logged twice
    expected = {}
    for c, turns in log.items():
        longer = any(len(o) > len(turns) and o[: len(turns)] == turns for o in log.values())
        if not longer and c == min(k for k, o in log.items() if o == turns):
            expected[c] = (len(turns), rendered(turns))
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert {r.conv_id: (r.n_turns, r.text) for r in format_chats(frame).collect()} == expected
    parts = sorted(format_chats(frame, part_turns=2).collect(), key=lambda r: (r.conv_id, r.part))
    joined = {}
    for r in parts:
        assert r.text.count("<|end|>") <= 2
        joined[r.conv_id] = (r.n_turns, joined.get(r.conv_id, (0, ""))[1] + r.text)
    assert joined == expected


def test_odd_rows(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, None, "user", "a", 0, ""), (None, 1, "user", "b", 0, ""), (1, 1, "user", "c", 0, ""), (1, 1, "user", "d", 0, "")]
    got = format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.conv_id or 0, r.n_turns) for r in got) == [(0, 2), (1, 2)]
