"""Distributed positions within groups against a sorted brute force.

The rows are invented: a few groups (one NULL, one holding most rows),
repeated order values and weights.
"""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from almanac.operators.ordering import prefix_within, row_number_within


def made_up_rows(n=3000, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = rnd.choice([None, 1, 2, 3, 3, 3, 3, 3])
        rows.append((group, rnd.choice([0.0, 1.0, 2.5, rnd.random()]), f"e{i:05d}", rnd.randint(1, 4)))
    return rows


def test_row_numbers_and_weighted_prefix(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "g int, v double, e string, w int")
    order = [F.col("v").desc(), F.col("e").asc()]
    numbered = row_number_within(df, ["g"], order, name="rn", total="n").collect()
    weighted = prefix_within(df, ["g"], order, weight="w", before="b", total="t", partitions=16).collect()

    by_group = defaultdict(list)
    for g, v, e, w in rows:
        by_group[g].append((v, e, w))
    want_rn, want_b = {}, {}
    for g, items in by_group.items():
        items.sort(key=lambda x: (-x[0], x[1]))
        acc = 0
        for i, (v, e, w) in enumerate(items, start=1):
            want_rn[e] = (i, len(items))
            want_b[e] = (acc, sum(x[2] for x in items))
            acc += w
    assert {r.e: (r.rn, r.n) for r in numbered} == want_rn
    assert {r.e: (r.b, r.t) for r in weighted} == want_b
    assert len(numbered) == len(rows) and set(numbered[0].asDict()) == {"g", "v", "e", "w", "rn", "n"}
