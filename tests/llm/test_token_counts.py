"""Counts after edits equal counts of the whole new text.  Edits are made up."""

import os
import random

import pytest
import regex

from almanac.llm.token_counts import PATTERN, CountTree, count_tokens, recount_edited, token_counter
from tests.llm.corpus import SCHEMA, made_up_documents, made_up_texts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
EDITS = "doc_id bigint, begin int, end int, new string"


@pytest.fixture(scope="module")
def count():
    return token_counter(RANKS)


@pytest.mark.parametrize("seed", range(4))
def test_many_edits_of_one_text(count, seed):
    rng = random.Random(seed)
    text = rng.choice([" ", "  \n "]).join(t for t in made_up_texts(seed) if t)
    tree = CountTree.of(text, count)
    assert tree.tokens == count(text)
    for _ in range(60):
        begin = rng.randrange(len(text) + 1)
        end = min(len(text), begin + rng.choice([0, 1, 5, 3000]))
        new = rng.choice(["", " ", "  ", "'s", "word", " a b ", "x y " * 2000])
        expected = text[:begin] + new + text[end:]
        text, _ = tree.edit(text, begin, end, new, count)
        assert text == expected and tree.tokens == count(text) and tree.sums[1, 0] == len(text)


def test_small_edit_of_a_long_text_encodes_little(count):
    text = "some words " * 20_000
    tree = CountTree.of(text, count)
    assert tree.edit(text, 100_000, 100_001, "z", count)[1] < 10_000


def test_edited_documents(spark, count):
    docs = made_up_documents(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    counted = count_tokens(docs, RANKS)
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {i: count(t) for i, t in texts.items()}
    edits = [(i, 3, 5, "ab c") for i in texts] + [(i, 0, 0, " x") for i in texts] + [(7, 9**6, 9**7, None), (10**9, 0, 1, "")]
    got = recount_edited(docs, counted, spark.createDataFrame(edits, EDITS), RANKS)
    expected = {i: " x" + t[:3] + "ab c" + t[5:] for i, t in texts.items()}
    assert {r.doc_id: (r.text, r.n_tokens) for r in got.collect()} == {i: (t, count(t)) for i, t in expected.items()}


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], SCHEMA), RANKS).collect() == []


def test_only_what_changed_is_encoded():
    """Made-up texts; the counter is the split pattern itself, so a cut inside a word would change the sum."""
    words = regex.compile(PATTERN)
    count = lambda text: len(words.findall(text))
    spaced, unspaced = "it's a b2b word, 'twas " * 9000, "你好，世界don't(a1);''s_x。" * 3000
    for text in (spaced, unspaced):
        tree = CountTree.of(text, count)
        assert tree.tokens == count(text)
        for begin, end, new in [(30_000, 30_001, "x"), (20_000, 20_000, "new 'll, " * 3000), (5, 40_000, ""), (0, 0, "'"), (9, 9, "y;" * 9000)]:
            text, encoded = tree.edit(text, begin, end, new, count)
            assert tree.tokens == count(text) and tree.sums[1, 0] == len(text)
            assert encoded <= len(new) + 3 * 2100
