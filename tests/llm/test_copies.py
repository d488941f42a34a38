"""Exact and near copies against brute force."""

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from almanac.llm.exact_dedup import exact_copies
from almanac.llm.similarity_join import _may_be_shared, _seen, _summaries, similar_documents, without_near_copies
from tests.llm.corpus import SCHEMA, made_up_documents


def test_exact_copies(spark):
    docs = made_up_documents(spark)
    normal = {r.doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in docs.collect()}
    groups = {}
    for i, t in normal.items():
        groups.setdefault(t, []).append(i)
    got = {r.doc_id: tuple(r)[1:] for r in exact_copies(docs).collect()}
    assert got == {
        i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in normal.items()
    }


def components_by_brute_force(texts, percent=75):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in texts}
    links = [
        (a, b) for a in texts for b in texts
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i]) for i in texts}


def test_similar_documents(spark):
    docs = made_up_documents(spark)
    expected = components_by_brute_force({r.doc_id: r.text for r in docs.collect()})
    assert sum(c != i for i, (_, c) in expected.items()) > 15
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()} == expected


def test_similar_documents_in_a_chain(spark):
    """Each text shares enough with the next, and the ends share nothing."""
    words = [f"w{i}" for i in range(400)]
    docs = made_up_documents(spark, [" ".join(words[8 * i : 8 * i + 100]) for i in range(30)])
    expected = components_by_brute_force({r.doc_id: r.text for r in docs.collect()})
    assert len({c for _, c in expected.values()}) == 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()} == expected


def test_one_document_of_each_group_stays(spark):
    docs = made_up_documents(spark)
    expected = components_by_brute_force({r.doc_id: r.text for r in docs.collect()})
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in expected.items() if i == c)


def test_documents_without_an_id_have_no_group(spark):
    docs = made_up_documents(spark)
    expected = components_by_brute_force({r.doc_id: r.text for r in docs.collect()})
    big = 2**60 + 1  # beyond what a float holds exactly
    moved = docs.withColumn("doc_id", F.col("doc_id") + big)
    text = max((r.text for r in docs.collect() if r.text), key=lambda t: len(set(t.split())))
    nameless = spark.createDataFrame([(None, text), (None, text), (None, None)], "doc_id bigint, text string")
    mixed = moved.unionByName(nameless, allowMissingColumns=True).coalesce(1)
    found = similar_documents(mixed).collect()
    assert {r.doc_id - big: (r.n_shingles, r.component_id - big) for r in found if r.doc_id is not None} == expected
    n = len(text.split()) - 4
    assert sorted((r.n_shingles, r.component_id) for r in found if r.doc_id is None) == [(0, None), (n, None), (n, None)]
    kept = without_near_copies(mixed).collect()
    assert sum(r.doc_id is None for r in kept) == 3
    assert len(kept) == 3 + sum(i == c for i, (_, c) in expected.items())


def test_one_row_of_a_repeated_document_stays(spark):
    docs = made_up_documents(spark)
    expected = components_by_brute_force({r.doc_id: r.text for r in docs.collect()})
    twice = docs.union(docs)
    found = similar_documents(twice).collect()
    assert sorted(map(tuple, found)) == sorted((i, *e) for i, e in expected.items() for _ in range(2))
    kept = without_near_copies(twice)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if expected[r.doc_id][1] == r.doc_id)


def test_most_unshared_shingles_are_ruled_out_among_many_shared_ones(spark):
    shared = spark.range(4_000_000).select(F.xxhash64("id").alias("token"))
    table = _seen(shared)
    some = np.array([r.token for r in shared.limit(1000).collect()])
    assert _may_be_shared(some, table).all()
    others = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 10_000)
    assert _may_be_shared(others, table).mean() < 0.2


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies(empty).collect() == []
    assert similar_documents(empty).collect() == []


def test_many_documents_are_summarised_in_pieces():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1200), "text": [f"a b c d e{i}" for i in range(1200)]})
    *pieces, last = _summaries(iter([batch]), 5)
    assert [i for p in pieces for i in p.column(0).to_pylist()] == list(range(1200))
    assert max(p.num_rows for p in pieces) <= 500
    assert np.frombuffer(last.column("counts")[0].as_py(), np.uint32).sum() == 1200
