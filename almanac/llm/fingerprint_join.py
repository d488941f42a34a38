"""Near copies by 64-bit similarity fingerprints.

A fingerprint bit is the majority vote of that bit over the hashes of all word
shingles, so similar texts get fingerprints that differ in few bits.  Documents
whose fingerprints differ in at most four bits are linked.

To find such pairs without comparing all, a fingerprint is cut into three
segments.  Each segment is decoded with the binary Golay code, in which every
23-bit word lies within three bits of exactly one codeword, and within four bits
of six at most.  Two words that differ in one bit always share a codeword: the
nearest one of either is among the near ones of the other.  Four different bits
leave either two segments with at most one each, or one segment with none, so
two kinds of keys find every pair: codewords of two segments, and one segment as
it is.

A large group of fingerprints that are all close to each other would give pairs
without end.  So each fingerprint is first compared with two others of every key,
and only fingerprints that this leaves in different components are paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.common import with_group_facts
from almanac.operators.components import connected_components
from almanac.storage import reliable_checkpoint

MOST_BITS = 4
SHINGLE_WORDS = 4
HASH_SEED = 42
#: Bits per segment, from the lowest on; each fits a 23-bit word.
SEGMENTS = 22, 21, 21
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code.
GENERATOR = 0b101011100011
#: Codewords within four bits of a word.
NEAR = 6


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text, as an unsigned number.  A-Z count as
    a-z and words are parted by ASCII white space; a text of fewer words than a
    shingle is one shingle, one without words has fingerprint 0."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    last = max(len(words) - width, 0) + 1
    begins, ends = starts[:last].tolist(), (starts[min(width, len(words)) :] - 1).tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        some = zip(begins[at : at + (1 << 16)], ends[at : at + (1 << 16)])
        hashes = np.array([xxh64_intdigest(joined[b:e], HASH_SEED) for b, e in some], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > last, bitorder="little").view("<u8")[0])


@lru_cache(1)
def _code() -> tuple[np.ndarray, np.ndarray]:
    """The check bits of all 4,096 codewords, and for each of the 2,048
    syndromes the differences to the codewords within four bits, nearest first;
    the first one fills the places that are left."""
    checks = np.zeros(4096, np.int64)
    for data in range(1, 4096):
        rest = data << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GENERATOR << (bit - 11)
        checks[data] = rest
    near = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            near[checks[word >> 11] ^ (word & 2047)].append(word)
    return checks, np.array([(found + found[:1] * NEAR)[:NEAR] for found in near])


def near_codewords(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word the numbers (below 4,096) of all codewords within
    four bits, the nearest first; repeated where there are fewer than six."""
    checks, near = _code()
    return (words[:, None] ^ near[checks[words >> 11] ^ (words & 2047)]) >> 11


def join_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``key, row, side`` such that any two fingerprints that differ in at most
    four bits have a key in common, one of them on side 1 and the other on side
    2, and also the other way round.  Side 3 stands for both."""
    parts, shift = [], 0
    for bits in SEGMENTS:
        parts.append((fingerprints >> np.uint64(shift)).astype(np.int64) & ((1 << bits) - 1))
        shift += bits
    codes = [near_codewords(part) for part in parts]
    new = [np.ones(c.shape, bool) for c in codes]
    for c, fresh in zip(codes, new):
        fresh[:, 1:] = c[:, 1:] != c[:, :1]
    keys, rows, sides = [], [], []
    every = np.arange(len(fingerprints))
    for kind, (i, j) in enumerate(combinations(range(3), 2)):
        for side, (wide, narrow) in enumerate(((i, j), (j, i)), start=1):
            high, low = (codes[i], codes[j][:, :1]) if side == 1 else (codes[i][:, :1], codes[j])
            both = np.broadcast_to((kind << 24) + (high << 12) + low, (len(every), NEAR))
            keys.append(both[new[wide]])
            rows.append(np.repeat(every, new[wide].sum(axis=1)))
            sides.append(np.full(len(rows[-1]), side, np.int8))
    for kind, part in enumerate(parts, start=3):
        keys.append((kind << 24) + part)
        rows.append(every)
        sides.append(np.full(len(every), 3, np.int8))
    return np.concatenate(keys), np.concatenate(rows), np.concatenate(sides)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_py()) for t in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, rows, sides = join_keys(batch.column(0).to_numpy().view(np.uint64))
        own = [column.take(pa.array(rows)) for column in batch.columns]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sides), *own], ["key", "side", "bits", "component"])


def _close(a: str, b: str) -> F.Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MOST_BITS


def _links(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` between fingerprints (column ``bits``) that differ in at
    most four bits: enough of them to connect all that are connected.  The
    joins themselves compare, so pairs that only share a key are never listed."""
    columns = "key bigint, side tinyint, bits bigint, component bigint"
    keyed = distinct.select("bits", F.lit(None).cast("long").alias("component")).mapInArrow(_keyed, columns).select("key", "bits")
    ends = keyed.groupBy("key").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).filter("low < high")
    linked = {end: (F.col("bits") != F.col(end)) & _close("bits", end) for end in ("low", "high")}
    near = keyed.join(ends.withColumnRenamed("key", "_key"), (F.col("key") == F.col("_key")) & (linked["low"] | linked["high"]))
    partners = F.array_compact(F.array(*[F.when(is_near, F.col(end)) for end, is_near in linked.items()]))
    first = reliable_checkpoint(near.select(F.col("bits").alias("a"), F.explode(partners).alias("b")).distinct())

    found = connected_components(first).select(F.col("node").alias("bits"), "component")
    placed = distinct.join(found, "bits", "left").select("bits", F.coalesce("component", "bits").alias("component"))
    again = placed.mapInArrow(_keyed, columns)
    one = again.filter("side != 2").select("key", F.col("bits").alias("a"), F.col("component").alias("c_a"))
    two = again.filter("side != 1").select(F.col("key").alias("_key"), F.col("bits").alias("b"), F.col("component").alias("c_b"))
    apart = (F.col("key") == F.col("_key")) & (F.col("a") < F.col("b")) & (F.col("c_a") != F.col("c_b")) & _close("a", "b")
    return first.union(one.join(two, apart).select("a", "b").distinct())


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``: the
    fingerprint in hex, and the smallest doc_id that links lead to.

    NULL texts and texts without words have fingerprint 0, which is linked like
    any other.  Documents without a doc_id count for no group and have a NULL
    component_id.  Repeated rows are all listed.  Other columns are ignored; an
    empty table gives an empty result.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    marked = reliable_checkpoint(texts.mapInArrow(_fingerprints, "doc_id bigint, bits bigint"))
    distinct = reliable_checkpoint(
        marked.filter("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    )
    found = connected_components(_links(distinct.select("bits"))).select(F.col("node").alias("bits"), "component")
    placed = reliable_checkpoint(distinct.join(found, "bits", "left").withColumn("component", F.coalesce("component", "bits")))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    spelled = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    groups = placed.join(smallest, "component").select(spelled.alias("fingerprint"), "copies", "component_id")
    rows = marked.select("doc_id", spelled.alias("fingerprint"))
    named = with_group_facts(rows.filter("doc_id is not null"), reliable_checkpoint(groups), "fingerprint", "copies", ["component_id"])
    return named.unionByName(rows.filter("doc_id is null"), allowMissingColumns=True)
