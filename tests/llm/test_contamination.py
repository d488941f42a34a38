"""Benchmark passages in documents against brute force."""

import random
import re

from almanac.llm.decontamination import clean_documents, contamination, passage_matches, positional_index
from tests.llm.corpus import SCHEMA, made_up_documents, made_up_texts

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_benchmark(spark):
    """Items cut out of the made-up documents, with other punctuation."""
    rng, items = random.Random(3), []
    long = [t for t in made_up_texts() if t and len(t.split()) > 60]
    for i in range(12):
        own = rng.choice(long).split()
        at = rng.randrange(len(own) - 20)
        items.append((i, ", ".join(own[at : at + rng.choice([4, 10, 15, 20])]).upper()))
    items += [(3, items[5][1]), (20, None), (21, ""), (None, items[0][1]), (22, "never seen here"), (23, "x X x")]
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_contamination(spark):
    docs, bench = made_up_documents(spark), made_up_benchmark(spark)
    windows = {}
    for r in bench.collect():
        own = words_of(r.text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(r.item_id)
    expected = {}
    for r in docs.collect():
        own, hit, items = words_of(r.text), set(), set()
        for i in range(len(own)):
            for n in {len(w) for w in windows}:
                if tuple(own[i : i + n]) in windows and i + n <= len(own):
                    hit.update(range(i, i + n))
                    items |= windows[tuple(own[i : i + n])]
        names = sorted(str(i) for i in items if i is not None)
        expected[r.doc_id] = (len(own), len(hit), len(names), names, bool(hit))
    got = {r.doc_id: tuple(r)[1:] for r in contamination(docs, bench).collect()}
    assert sum(e[4] for e in expected.values()) > 5
    assert got == expected
    clean = clean_documents(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, e in expected.items() if not e[4]}


def test_documents_without_an_id_are_judged_by_their_text(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    bench = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    rows = [(None, f"so {passage}"), (None, "nothing here"), (None, None), (42, "nor here"), (7, passage)]
    clean = clean_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), bench).collect()
    assert sorted(map(str, clean)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in rows[1:4])


def test_the_index_cuts_each_text_up_once(spark):
    wanted = spark.createDataFrame([("alpha",)], "term string")
    index = positional_index(made_up_documents(spark, ["alpha beta"]), wanted, 9)
    assert index._jdf.queryExecution().optimizedPlan().toString().count("translate(") == 1


def test_proximity_matches(spark):
    docs = made_up_documents(spark, ["alpha one two beta", "alpha one beta", "beta alpha", "alpha one two beta gamma"])
    phrases = spark.createDataFrame([(["alpha", "one", "two", "beta"],)], "phrase array<string>")
    # "two" and "alpha" or "beta" are the rarest here, whichever ties decide
    exact = passage_matches(docs, phrases, 4)
    assert {(r.doc_id, r.at, r.exact) for r in exact.collect()} == {(0, 0, True), (21, 0, True)}
    near = passage_matches(docs, phrases, 4, slop=2)
    assert {(r.doc_id, r.at) for r in near.filter("exact").collect()} == {(0, 0), (21, 0)}


def test_proximity_matches_hold_all_words(spark):
    docs = made_up_documents(spark, [
        "alpha one two beta", "alpha one x beta", "alpha x y beta", "alpha x one two beta", "two one alpha beta", "alpha x y z one two beta"])
    phrases = spark.createDataFrame([(["alpha", "one", "two", "beta"],)], "phrase array<string>")
    near = passage_matches(docs, phrases, 4, slop=1).collect()
    assert {(r.doc_id, r.exact) for r in near} == {(0, True), (21, False)}


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id bigint, text string")
    assert contamination(docs, made_up_benchmark(spark)).collect() == []
    assert not any(r.contaminated for r in contamination(made_up_documents(spark), bench).collect())
