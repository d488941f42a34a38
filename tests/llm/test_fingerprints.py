"""Groups of similar fingerprints against brute force."""

import re

import numpy as np
from xxhash import xxh64_intdigest

from almanac.llm.fingerprint_join import GENERATOR, fingerprint, fingerprint_groups, join_keys, near_codewords
from tests.llm.corpus import SCHEMA, made_up_documents


def fingerprint_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(fingerprints):
    label = {i: i for i in fingerprints}
    links = [(a, b) for a in label for b in label if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_every_word_finds_all_codewords_within_four_bits():
    codewords = np.zeros(4096, np.int64)  # all multiples of the generator
    for bit in range(12):
        codewords ^= np.where(np.arange(4096) >> bit & 1, GENERATOR << bit, 0)
    for word in np.random.default_rng(1).integers(0, 1 << 23, 200):
        apart = np.bitwise_count(codewords ^ word)
        found = near_codewords(np.array([word]))[0]
        assert set(found) == set(codewords[apart <= 4] >> 11)
        assert found[0] == codewords[apart.argmin()] >> 11 and apart.min() <= 3


def test_fingerprints_that_differ_in_four_bits_share_a_key_on_both_sides():
    rng = np.random.default_rng(2)
    one = rng.integers(0, 1 << 63, 3000, np.uint64) * np.uint64(2) + rng.integers(0, 2, 3000).astype(np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in one], np.uint64)
    sets = []
    for fingerprints in (one, one ^ flips):
        key, row, side = join_keys(fingerprints)
        held = [(set(), set()) for _ in one]
        for k, r, s in zip(key.tolist(), row.tolist(), side.tolist()):
            for bit in (0, 1):
                if s >> bit & 1:
                    held[r][bit].add(k)
        sets.append(held)
    for (a1, a2), (b1, b2) in zip(*sets):
        assert a1 & b2 and a2 & b1


def test_fingerprint_groups(spark):
    docs = made_up_documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    fingerprints = {i: fingerprint_by_hand(t) for i, t in texts.items()}
    expected = groups_by_brute_force(fingerprints)
    assert sum(c != i for i, c in expected.items()) >= 8
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_groups(docs).collect()}
    assert got == {i: (f"{fingerprints[i]:016x}", expected[i]) for i in texts}


def test_a_large_group_of_close_fingerprints(spark):
    """One long text with one word changed, in many ways, and a few others."""
    words = [f"w{i % 97}x{i}" for i in range(400)]
    texts = [" ".join(words[:k] + [f"new{k}"] + words[k + 1 :]) for k in range(0, 400, 3)] + ["other words here", None, "", "Other Words here"]
    docs = made_up_documents(spark, texts)
    expected = groups_by_brute_force({r.doc_id: fingerprint_by_hand(r.text) for r in docs.collect()})
    assert len(set(expected.values())) < 60
    assert {r.doc_id: r.component_id for r in fingerprint_groups(docs).collect()} == expected


def test_odd_rows(spark):
    rows = [(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (2**60 + 1, "A b  c d e"), (None, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((str(r.doc_id), r.component_id) for r in fingerprint_groups(docs).collect())
    assert found == sorted([("None", None), ("3", 3), ("3", 3), (str(2**60 + 1), 3), ("None", None), ("9", 9)])
    assert fingerprint_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_very_long_texts_are_read_whole():
    words = " ".join(str(i * i) for i in range(70_000))
    assert fingerprint(words.encode()) == fingerprint_by_hand(words)
