"""Token-ID files: round trips of the coder and of whole corpora."""

import numpy as np
import pytest

from almanac.llm import token_files as tf
from almanac.storage import fresh_folder
from tests.llm.corpus import SCHEMA, made_up_documents, made_up_texts

ODD = ["It's THE end<|endoftext|>here. ... don't!!", "ΟΔΟΣ Σ ς x y\x1cz", "é é  ½ 12345 a1b2", "퟿😀 ﬁ İ", "\x00 \x0b\x0c a", "naïve,,naïve ÀÉÎ, Straße. SÃO!? ÿ ÷ × ª µ a\u0301 É\u0301.",
       "<|EndOfText|> is no special token, <|endoftext|> is", "We'LL 'twas x-y's 12.5 ..."]


@pytest.mark.parametrize("n", [0, 1, 5, 1023, 1024, 5000])
def test_coder_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.01, n), 60000).astype(np.uint32)
    counts = dict(zip(*(x.tolist() for x in np.unique(ids, return_counts=True)))) | {70000: 1}
    freq = tf.shared_frequencies(counts)
    assert freq.sum() == 1 << tf.BITS and all(freq[i] > 0 for i in counts)
    states, words = tf.encode_ids(ids, freq)
    slots = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)
    assert np.array_equal(tf.decode_ids(states, words, n, freq, slots), ids)


def test_word_by_word_equals_whole_text():
    own = tf.WordTokenizer(tf.default_tokenizer())
    for text in [t or "" for t in made_up_texts()] + ODD:
        assert own.encode(text).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_files_round_trip(spark):
    docs = made_up_documents(spark, made_up_texts() + ODD)
    folder = fresh_folder(spark, "token_test")
    tf.write_token_files(docs, folder, tf.default_tokenizer())
    plain, at, expected = tf.WordTokenizer(tf.default_tokenizer()).tokenizer, 0, []
    for r in docs.orderBy("doc_id").collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids + [2]
        expected.append((r.doc_id, at, len(ids), np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in tf.read_token_files(spark, folder).orderBy("doc_id").collect()] == expected


def test_damaged_block_is_noticed(spark):
    folder = fresh_folder(spark, "token_test")
    tf.write_token_files(made_up_documents(spark), folder, tf.default_tokenizer())
    blocks = spark.read.parquet(f"{folder}/blocks")
    blocks.withColumn("crc32", blocks.crc32 + 1).write.parquet(f"{folder}/damaged/blocks")
    spark.read.parquet(f"{folder}/model").write.parquet(f"{folder}/damaged/model")
    with pytest.raises(Exception, match="is damaged"):
        tf.read_token_files(spark, f"{folder}/damaged").collect()


def test_empty_table(spark):
    folder = fresh_folder(spark, "token_test")
    tf.write_token_files(spark.createDataFrame([], SCHEMA), folder, tf.default_tokenizer())
    assert tf.read_token_files(spark, folder).collect() == []


def test_documents_without_an_id_are_written_too(spark):
    docs = spark.createDataFrame([(None, "a b"), (2**60 + 1, "c"), (None, None)], "doc_id bigint, text string").coalesce(1)
    folder = fresh_folder(spark, "tokens")
    tf.write_token_files(docs, folder, tf.default_tokenizer())
    found = tf.read_token_files(spark, folder).collect()
    assert sorted(str(r.doc_id) for r in found) == [str(2**60 + 1), "None", "None"]
