"""Misspelt names against a register, compared with trying every pair."""

import random

from almanac.operators.spelling import misspelt_names, near_spellings, pieces_looked_up


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_spellings_equal_all_pairs(spark):
    draw = random.Random(5)
    names = ["", "a", "çã", "são joão"] + ["".join(draw.choices("abç ", k=draw.randint(0, 9))) for _ in range(250)]
    written, known = names[:130] + [None], names[100:] + [None, ""]
    for edits in (1, 2):
        found = near_spellings(
            spark.createDataFrame([(w,) for w in written], "written string"),
            spark.createDataFrame([(k,) for k in known], "known string"),
            edits,
        ).collect()
        pairs = {(w, k): edits_between(w, k) for w in set(written) - {None} for k in set(known) - {None}}
        assert len(found) == len({(r.written, r.known) for r in found})
        assert {(r.written, r.known): r.distance for r in found} == {p: d for p, d in pairs.items() if d <= edits}


def test_nearest_valid_name(spark):
    history = spark.createDataFrame(
        [(1, 2010, 2015, "Santa Rita", 11), (1, 2015, None, "Boa Vista", 11), (2, 2010, None, "Santa Rosa", 12),
         (3, 2010, None, "Santa Rosa ", 13), (4, 2012, None, "São José", 13)],
        "municipality_code bigint, valid_from int, valid_to int, name string, state_code int",
    )
    unmatched = spark.createDataFrame(
        [("SATA RITA", 2011), ("SATA RITA", 2016), ("SATA ROSA", 2016), ("SÃO JOSÉ\t", 2013), ("SÃO JOSÉ\t", 2011),
         ("XYZ", 2011), ("", 2011)],
        "entity string, year int",
    )
    got = {(r.entity, r.year): (r.distance, r.codes, r.match) for r in misspelt_names(unmatched, history).collect()}
    assert got == {
        ("SATA RITA", 2011): (1, [1], "unique"),
        ("SATA RITA", 2016): (None, [], "none"),  # renamed since, and the others are three edits away
        ("SATA ROSA", 2016): (1, [2, 3], "ambiguous"),
        ("SÃO JOSÉ\t", 2013): (0, [4], "unique"),
        ("SÃO JOSÉ\t", 2011): (None, [], "none"),
        ("XYZ", 2011): (None, [], "none"),
        ("", 2011): (None, [], "none"),
    }


def test_few_pieces_are_looked_up(spark):
    """Each is a row to shuffle: five places for a text of the same length, four
    or three for one that is one or two characters longer or shorter."""
    rows = pieces_looked_up(spark.createDataFrame([("santo antonio",)], "written string"), 2).collect()
    assert len(rows) == 5 + 2 * 4 + 2 * 3
