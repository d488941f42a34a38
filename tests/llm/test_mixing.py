"""Targets, permutations and the words a mix takes."""

from collections import Counter

from pyspark.sql import functions as F

from almanac.llm.mixing import mix_plan, mixed_documents, mixed_shards, shard_counts, shuffled_index
from tests.llm.corpus import SCHEMA, made_up_documents


def targets_by_hand(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        level = rest / sum(w for s, w in weight.items() if s not in full)
        above = {s for s in sizes if s not in full and level * weight[s] > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in full else level * weight[s] for s in sizes}
        full |= above


def test_shuffled_index_is_a_permutation(spark):
    for n in (1, 2, 7, 100):
        out = spark.range(n).select(shuffled_index(F.col("id"), F.lit(n), F.lit(3)).alias("i"))
        assert sorted(r.i for r in out.collect()) == list(range(n))


def test_mix(spark):
    docs = made_up_documents(spark)
    per_document, slots = mix_plan(docs, block_words=8, shard_slots=64)
    rows = per_document.collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    assert {r.doc_id: r["size"] for r in rows} == {
        r.doc_id: len((r.text or "").replace("\xa0", "_").split()) for r in docs.collect()
    }
    wanted = targets_by_hand(sizes)
    for r in rows:
        assert abs(r.target - wanted[r.source]) < 1e-6 and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - wanted[s]) <= 16 for s in sizes), (taken, wanted)
    shards = Counter((r.shard, r.slot) for r in slots.collect())
    assert set(shards.values()) == {1} and {s for _, s in shards} == set(range(len(shards)))
    again, _ = mix_plan(docs.repartition(5), block_words=8, shard_slots=64)
    assert sorted(map(str, rows)) == sorted(map(str, again.collect()))


def test_mixed_documents_hold_the_taken_words(spark):
    docs = made_up_documents(spark)
    per_document, _ = mix_plan(docs, block_words=8)
    mixed = mixed_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    taken = {r.doc_id: r.taken for r in per_document.collect() if r.taken}
    assert {r.doc_id: len(r.text.replace("\xa0", "_").split()) for r in mixed.collect()} == taken
    whole = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    assert all(set(r.text.split()) <= set(whole[r.doc_id]) for r in mixed.collect())


def test_shards_draw_their_sources(spark):
    sources = spark.createDataFrame([(0, 40, 50), (1, 100, 30), (2, 5, 0)], "source_no int, blocks bigint, draws bigint")
    rows = shard_counts(sources, 16, 17).collect()
    per_shard, per_source = Counter(), Counter()
    for r in rows:
        per_shard[r.shard] += r["count"]
        per_source[r.source_no] += r["count"]
    assert per_shard == {shard: 16 for shard in range(5)} and per_source == {0: 50, 1: 30}
    assert len({r["count"] for r in rows if r.source_no == 0}) > 1  # drawn, not shared out evenly


def test_what_is_taken_follows_from_the_blocks_of_the_shards(spark):
    docs = made_up_documents(spark)
    split = lambda text: (text or "").replace("\xa0", "_").split()
    source_words = {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        source_words.setdefault(r.source, []).extend((r.doc_id, word) for word in split(r.text))
    rows = mixed_shards(docs, block_words=8, shard_slots=64).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(i // 64, i) for i in range(len(rows))]
    taken = Counter()
    for r in rows:
        block = source_words[r.source][8 * r.block : 8 * r.block + 8]
        assert split(r.text) == [word for _, word in block]
        taken.update(doc_id for doc_id, _ in block)
    per_document, _ = mix_plan(docs, block_words=8, shard_slots=64)
    assert {r.doc_id: r.taken for r in per_document.collect() if r.taken} == taken


def test_repeated_rows_and_rows_without_an_id(spark):
    docs = made_up_documents(spark)
    nameless = docs.limit(20).withColumn("doc_id", F.lit(None).cast("long"))
    rows = docs.union(docs).union(nameless).checkpoint()
    per_document = mix_plan(rows, block_words=8)[0].collect()
    assert len(per_document) == rows.count()
    assert all(r.taken <= 2 * r["size"] for r in per_document)
    count = lambda text: len((text or "").replace("\xa0", "_").split())
    mixed = mixed_documents(rows, block_words=8).collect()
    taken = Counter((r.doc_id, r.source, r.taken) for r in per_document if r.taken)
    assert Counter((r.doc_id, r.source, count(r.text)) for r in mixed) == taken
    assert any(r.doc_id is None for r in mixed)


def test_empty_table(spark):
    per_document, slots = mix_plan(spark.createDataFrame([], SCHEMA))
    assert per_document.collect() == [] and slots.collect() == []
    assert mixed_shards(spark.createDataFrame([], SCHEMA)).collect() == []
