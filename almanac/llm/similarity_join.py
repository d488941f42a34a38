"""Joining documents whose sets of word shingles are similar (Jaccard).

Two sets with similarity t or more must share a shingle among the first
n - ceil(t n) + 1 of each, under any order of all shingles.  Here several
orders apply at once, and a pair counts as a candidate only if it passes every
one of them.

The place of the first common shingle also bounds how much two sets can have
in common, so each of the first places has a reach: the largest set that may
still be similar enough if nothing before that place is shared.

In each order rare shingles come first, so that a passage which many documents
quote brings no two of them together.  How common a shingle is comes from counts
over the whole corpus in a table of fixed size, in which shingles share places; a
wrong guess there changes the order, and so the work, but never the result.  Ties
are broken by hash, differently in each order, but only within the same part of
all hashes, so that the first places under all orders overlap.

A large group of near copies would give pairs without end.  So sets that are
equal count as one, and every document is first compared with a few others that
share the smallest hashes of some parts of all hashes.  Only shingles that still
occur in different components after that are dealt out with their documents, to
pair these with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.common import broadcast_if_small, in_pieces, whole_text, with_group_facts
from almanac.llm.shingles import Shingler, mixed
from almanac.operators.components import connected_components
from almanac.storage import fresh_folder, reliable_checkpoint

ORDERS = 3
REACHES = [f"reach_{i}" for i in range(ORDERS)]
#: Places of the table of counts, four bytes each.
PLACES = 1 << 20
#: The least and most places of the table that tells which shingles may occur in several components, a bit each.
SEEN = 1 << 23, 1 << 28
#: The part of all hashes among which the orders differ.
POOL = 0.28
#: Parts of all hashes whose smallest hash in a set is looked up in other sets, and how many sets each is then compared with.
PARTS, PARTNERS = 8, 3


def _summaries(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per document its set size, a digest of the set and the smallest hashes of
    its parts; in the last row, how many shingles of the task's documents fall on
    each place of the table."""
    from hashlib import blake2b

    shingler, counts = Shingler(width), np.zeros(PLACES, np.uint32)
    names, parts = ["doc_id", "n", "digest", "least", "counts"], np.arange(PARTS, dtype=np.uint64) * np.uint64(2**64 // PARTS)
    for batch in in_pieces(batches):
        sizes, digests, least, all_found = [], [], [], []
        for text in batch.column(1):
            found = shingler.hashes(text.as_py())
            all_found.append(found)
            sizes.append(len(found))
            digests.append(blake2b(found.tobytes(), digest_size=16).hexdigest())
            begin = np.unique(np.searchsorted(found, parts))
            least.append(found[begin[begin < len(found)]].view(np.int64))
        counts += np.bincount(_place(np.concatenate(all_found)), minlength=PLACES).astype(np.uint32)
        columns = [
            batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
            pa.array(least, pa.list_(pa.int64())), pa.nulls(len(sizes), pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names)
    last = [
        pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()),
        pa.nulls(1, pa.list_(pa.int64())), pa.array([counts.tobytes()], pa.binary()),
    ]
    yield pa.RecordBatch.from_arrays(last, names)


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(PLACES - 1)).astype(np.int64)


def _bit(hashes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte of the table and the bit in it that stand for each hash."""
    place = (hashes.view(np.uint64) >> np.uint64(32)).astype(np.int64) & (8 * len(table) - 1)
    return place >> 3, np.left_shift(1, place & 7).astype(np.uint8)


def _may_be_shared(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    byte, bit = _bit(hashes, table)
    return (table[byte] & bit) != 0


def _seen(tokens: DataFrame) -> np.ndarray:
    """A table of bits, set at the places of the given shingles.  It saves
    shuffling most of the others.  It has at least eight places for each given
    shingle, up to 32 MB in all; in a corpus so large that such a table fills up,
    the others are left to the join that follows."""
    least, most = SEEN
    size = min(max(least, 1 << (8 * tokens.count() - 1).bit_length()), most) // 8

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.uint8)
        for batch in batches:
            np.bitwise_or.at(table, *_bit(batch.column(0).to_numpy(), table))
        yield pa.RecordBatch.from_pydict({"bits": [table.tobytes()]})

    packed = tokens.mapInArrow(marked, "bits binary").rdd.map(lambda row: np.frombuffer(row[0], np.uint8))
    return packed.treeAggregate(np.zeros(size, np.uint8), np.bitwise_or, np.bitwise_or, depth=4)


def _levels(summaries: DataFrame) -> np.ndarray:
    """For each place of the table, how common its shingles are: 0 for as many
    as chance puts there, then one more for every doubling."""
    counts = (
        summaries.filter("counts is not null").select("counts").rdd
        .map(lambda row: np.frombuffer(row[0], np.uint32))
        .treeAggregate(np.zeros(PLACES, np.uint32), np.add, np.add, depth=4)
    )
    mean = counts.mean()
    return np.log2(1 + np.maximum(counts - mean, 0) / (4 * np.sqrt(mean) + 1)).astype(np.uint8)


def _first_places(batches: Iterator[pa.RecordBatch], width: int, percent: int, levels: Broadcast, seen: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """The shingles among the first places of each set under any order.
    ``reach_i`` is the shingle's reach under order i, in thousandths of the set's
    size and rounded up, or 0 if it isn't among the first places there.  With
    ``seen``, shingles that it rules out are left out; without it, only the
    shingles and components are returned."""
    shingler, pool = Shingler(width), np.uint64(int(POOL * 2**64))
    for batch in in_pieces(batches):
        lengths, sizes, tokens, reaches = [], [], [np.zeros(0, np.uint64)], [np.zeros((ORDERS, 0), np.int16)]
        for text in batch.column("text"):
            found = shingler.hashes(text.as_py())
            n = len(found)
            reach = np.zeros((ORDERS, n), np.int16)
            if n:
                first = n - -(-percent * n // 100) + 1
                left = n - np.arange(first)
                by_place = -(-1000 * (left * (100 + percent) // percent - n) // n)
                outside = found >= pool
                start = (levels.value[_place(found)].astype(np.uint64) << np.uint64(59)) | (outside.astype(np.uint64) << np.uint64(58))
                for i in range(ORDERS):
                    tie = np.where(outside, found, mixed(found + np.uint64(i)))
                    rank = start | (tie >> np.uint64(6))
                    ahead = np.argpartition(rank, first - 1)[:first]
                    reach[i, ahead[np.argsort(rank[ahead])]] = by_place
            used = reach.any(axis=0)
            if seen is not None:
                used &= _may_be_shared(found, seen.value)
            tokens.append(found[used])
            reaches.append(reach[:, used])
            sizes.append(n)
            lengths.append(len(tokens[-1]))
        row = pa.array(np.repeat(np.arange(len(lengths)), lengths))
        found = pa.array(np.concatenate(tokens).view(np.int64))
        component = batch.column("component").take(row)
        if seen is None:
            yield pa.RecordBatch.from_arrays([found, component], ["token", "component"])
        else:
            yield pa.RecordBatch.from_arrays(
                [found, component, batch.column("doc_id").take(row),
                 pa.array(np.repeat(np.array(sizes, np.int64), lengths)), *map(pa.array, np.concatenate(reaches, axis=1))],
                ["token", "component", "doc_id", "n", *REACHES],
            )


def _alike(batches: Iterator[pa.RecordBatch], percent: int, width: int) -> Iterator[pa.RecordBatch]:
    """The pairs of texts whose whole sets are similar enough."""
    shingler, last, other = Shingler(width), None, None
    for batch in batches:
        alike = []
        for text_a, text_b in zip(batch.column("text_a"), batch.column("text_b")):
            own, text = shingler.hashes(text_a.as_py()), text_b.as_py()
            if text != last:
                last, other = text, shingler.hashes(text)
            common = len(np.intersect1d(own, other, assume_unique=True))
            alike.append(100 * common >= percent * (len(own) + len(other) - common))
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _similar(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose whole sets are similar enough.  Texts
    are dealt out rather than sets, as hashes don't compress."""
    others = reliable_checkpoint(pairs.select("b").distinct())
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")).join(broadcast_if_small(pairs), "a")
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).join(broadcast_if_small(others), "b", "left_semi")
    return left.join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        lambda batches: _alike(batches, percent, width), "a bigint, b bigint"
    )


def _partners(groups: DataFrame) -> DataFrame:
    """A few pairs ``(a, b)`` for each document ``a``: the first documents with
    the same smallest hashes, those with most of them in common first.  One hash
    in common is mostly that of a quoted passage, so two are asked for."""
    least = reliable_checkpoint(groups.select("doc_id", F.explode(F.col("least").cast("array<string>")).alias("token")))
    firsts = reliable_checkpoint(
        least.groupBy("token").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("df")).filter("df > 1")
    )
    votes = (
        with_group_facts(least, firsts, "token", "df", ["b"]).filter("doc_id > b")
        .groupBy(F.col("doc_id").alias("a"), "b").agg(F.count(F.lit(1)).alias("votes")).filter("votes > 1")
    )
    best = F.sort_array(F.collect_list(F.struct("votes", (-F.col("b")).alias("minus_b"))), asc=False)
    return votes.groupBy("a").agg(F.slice(best, 1, PARTNERS).alias("best")).select("a", F.explode("best").alias("one")).select(
        "a", (-F.col("one.minus_b")).alias("b")
    )


def _passed(a: str, b: str) -> F.Column:
    """The orders under which two sets with a common shingle can be similar
    enough, as bits.  ``a`` and ``b`` name structs of size and reaches."""
    bits = F.lit(0)
    for i, reach in enumerate(REACHES):
        within = (1000 * F.col(f"{b}.n") <= F.col(f"{a}.n") * F.col(f"{a}.{reach}")) & (
            1000 * F.col(f"{a}.n") <= F.col(f"{b}.n") * F.col(f"{b}.{reach}")
        )
        bits = bits + within.cast("int") * (1 << i)
    return bits


def similar_documents(documents: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest doc_id that links of ``percent`` similarity or more lead to.

    NULL and empty texts have no shingles and no links.  Documents without a
    doc_id have no links either, and a NULL component_id.  Rows with
    the same doc_id are one document, repeated.  Other columns are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "similarity_join")
    texts = documents.select("doc_id", whole_text().alias("text"))
    texts.mapInArrow(lambda b: _summaries(b, width), "doc_id bigint, n bigint, digest string, least array<bigint>, counts binary").write.parquet(
        f"{folder}/documents"
    )
    summaries = spark.read.parquet(f"{folder}/documents")
    every = summaries.filter("counts is null").drop("counts")
    listed, nameless = every.filter("doc_id is not null"), every.filter("doc_id is null")
    texts = texts.filter("doc_id is not null")

    # equal sets count as one document, the one with the smallest doc_id
    groups = reliable_checkpoint(
        listed.filter("n > 0").groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("least").alias("least"))
    )
    partners = reliable_checkpoint(_partners(groups))
    links = reliable_checkpoint(_similar(partners, texts, percent, width))

    # documents that need a look-up: those in a component, and those whose set another one stands for
    copies = listed.filter("n > 0").select("doc_id").join(groups.select("doc_id"), "doc_id", "left_anti").distinct()
    placed = connected_components(links).select(F.col("node").alias("doc_id"), "component", F.lit(False).alias("copy"))
    known = reliable_checkpoint(placed.unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True))
    single = (
        texts.join(broadcast_if_small(known), "doc_id", "left").filter("copy is null or not copy")
        .select("doc_id", F.coalesce("component", "doc_id").alias("component"), "text")
    )

    # shingles among the first places in different components, then the documents that hold them
    levels = spark.sparkContext.broadcast(_levels(summaries))
    held = single.mapInArrow(lambda b: _first_places(b, width, percent, levels), "token bigint, component bigint")
    parted = reliable_checkpoint(
        held.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y").select("token")
    )
    seen = spark.sparkContext.broadcast(_seen(parted))
    # hashing a text again takes less than storing its hashes, which don't compress
    columns = "token bigint, component bigint, doc_id bigint, n bigint, " + ", ".join(f"{r} smallint" for r in REACHES)
    places = reliable_checkpoint(
        single.mapInArrow(lambda b: _first_places(b, width, percent, levels, seen), columns)
        .join(broadcast_if_small(parted), "token", "left_semi")
    )

    # all pairs that are still in different components and pass every order
    at = F.struct("n", *REACHES)
    one = places.select("token", F.col("doc_id").alias("a"), F.col("component").alias("c_a"), at.alias("at_a"))
    two = places.select("token", F.col("doc_id").alias("b"), F.col("component").alias("c_b"), at.alias("at_b"))
    candidates = (
        one.join(two, "token")
        .filter((F.col("a") > F.col("b")) & (F.col("c_a") != F.col("c_b")) & (_passed("at_a", "at_b") > 0))
        .groupBy("a", "b").agg(F.bit_or(_passed("at_a", "at_b")).alias("passed"))
        .filter(F.col("passed") == (1 << ORDERS) - 1)
        .select("a", "b")
        .join(partners, ["a", "b"], "left_anti")
    )
    links = links.union(_similar(reliable_checkpoint(candidates), texts, percent, width))
    final = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    classes = groups.join(final, "doc_id", "left").select(
        "digest", "copies", F.coalesce("component", "doc_id").alias("component_id")
    )
    out = with_group_facts(listed.select("doc_id", "n", "digest"), classes, "digest", "copies", ["component_id"])
    out = out.unionByName(nameless.select("doc_id", "n", "digest"), allowMissingColumns=True)
    return out.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(documents: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """The documents with one left of each group of similar ones, the one with
    the smallest doc_id, with all their columns.  Texts without words and
    documents without a doc_id are all kept.  Of a document that is repeated
    one row is left."""
    found = similar_documents(documents, percent, width).filter("doc_id is not null")
    changed = reliable_checkpoint(
        found.groupBy("doc_id").agg(F.min(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count(F.lit(1)).alias("rows"))
        .filter("rows > 1 or not stays")
    )
    repeated = broadcast_if_small(changed.filter("stays").select("doc_id"))
    row = F.struct(*documents.columns)
    one_each = (
        documents.join(repeated, "doc_id", "left_semi")
        .groupBy("doc_id").agg(F.min_by(row, F.xxhash64(row)).alias("_row")).select("_row.*")
    )
    return documents.join(changed, "doc_id", "left_anti").select(*documents.columns).union(one_each)
