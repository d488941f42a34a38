"""Ordinal grades on a made-up corpus in which some words give a text away."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.llm.quality import BUCKETS, Buckets, fit, good_documents, grade, rated_documents, train
from tests.llm.corpus import SCHEMA, made_up_documents, made_up_texts

LABELS = "doc_id bigint, quality int, toxic int, text string"


def made_up_ratings(spark):
    rng, texts, kinds = random.Random(8), [], []
    words = [t for t in made_up_texts() if t]
    for i in range(600):
        own = (rng.choice(words) + " " + rng.choice(words)).split(" ")
        kinds.append(rng.choice([0, 1, 2, 2]))
        marks = [["grumble", "snarl"], ["%%%", "|"], ["plain"]][kinds[-1]]
        own[rng.randrange(len(own))] = rng.choice(marks)
        texts.append(" ".join(own))
    docs = made_up_documents(spark, texts)
    labels = [(7 * i % 1009, int(k == 2), int(k == 0), None) for i, k in enumerate(kinds)]
    return docs, labels, {7 * i % 1009: k for i, k in enumerate(kinds)}


def test_held_out_accuracy(spark):
    docs, labels, kinds = made_up_ratings(spark)
    some = spark.createDataFrame(labels[:400] + [(1, None, None, None)], LABELS)
    model = train(rated_documents(docs, some))
    assert list(model.thresholds) == sorted(model.thresholds)
    held_out = {i for i, *_ in labels[400:]}
    rows = [r for r in grade(docs, model, 2).collect() if r.doc_id in held_out]
    assert sum((r.p_wanted >= 0.5) == (kinds[r.doc_id] == 2) for r in rows) >= 0.95 * len(rows)
    means = [sum(r.expected_grade for r in rows if kinds[r.doc_id] == k) / sum(kinds[r.doc_id] == k for r in rows) for k in range(3)]
    assert means == sorted(means)
    good = good_documents(docs, some)
    assert good.columns == docs.columns
    assert 0 < good.count() < docs.count()


def test_fit_matches_a_plain_optimiser():
    """Without the first penalty the fit is the least of the negative
    log-likelihood plus a small quadratic term."""
    rng = np.random.default_rng(5)
    sets = [np.flatnonzero(rng.random(4) < 0.5).astype(np.int32) for _ in range(80)]
    grades = np.array([np.searchsorted([-0.5, 1.0], s.sum() - 2 + rng.logistic()) for s in sets])
    model = fit(sets, grades, 3, l1=0.0, steps=3000)
    held = np.array([[b in s for b in range(4)] for s in sets], float)

    def loss(at):
        below = 1 / (1 + np.exp((held @ at[:4])[:, None] - at[None, 4:]))
        below = np.hstack([np.zeros((80, 1)), below, np.ones((80, 1))])
        i = np.arange(80)
        return -np.log(below[i, grades + 1] - below[i, grades]).sum() + 0.025 * (at[:4] ** 2).sum()

    at = np.array([0.0] * 4 + [-1.0, 1.0])
    for _ in range(4000):
        slope = np.array([(loss(at + d) - loss(at - d)) / 2e-5 for d in np.eye(6) * 1e-5])
        at = at - 0.02 * slope
    assert np.abs(np.concatenate([model.weights[:4], model.thresholds]) - at).max() < 1e-3


def test_odd_rows(spark):
    docs = made_up_documents(spark)
    none = spark.createDataFrame([], LABELS)
    model = train(rated_documents(docs, none))
    assert all(r.expected_grade == pytest.approx(1.0) for r in grade(docs, model, 2).collect())
    assert grade(spark.createDataFrame([], SCHEMA), model, 2).collect() == []


def test_documents_without_an_id_are_judged_by_their_text(spark):
    docs, labels, _ = made_up_ratings(spark)
    big = 2**60 + 1  # beyond what a float holds exactly
    moved = docs.withColumn("doc_id", F.col("doc_id") + big)
    rated = spark.createDataFrame([(i + big, *rest) for i, *rest in labels], LABELS)
    nameless = moved.withColumn("doc_id", F.lit(None).cast("long"))
    texts = lambda rows: sorted(r.text for r in rows)
    good = good_documents(moved.union(nameless).coalesce(1), rated).collect()
    named = [r for r in good if r.doc_id is not None]
    assert 0 < len(named) < docs.count()
    assert texts(r for r in good if r.doc_id is None) == texts(named)


def test_few_tokens_are_remembered():
    buckets = Buckets()
    assert all(0 <= buckets[f"token{i}"] < BUCKETS for i in range(250_000))
    assert len(buckets) <= 100_000
