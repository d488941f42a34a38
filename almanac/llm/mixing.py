"""Mixing sources to target weights, in blocks of a fixed number of words.

The words of each source, in doc_id order, are packed into blocks.  A source's
target says how many of its blocks the mix takes.  Every output shard draws how
many of its slots each source fills: a multinomial draw, given that each
source's total over all shards is exact.  A source's slots, shard after shard,
then go through a pseudorandom permutation of its block numbers, one per pass
over the source, which says which block fills which slot.  The permutations are
computed, not stored or sorted, and depend on the seed only, so a rerun gives
the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.common import SPACE, WORD, broadcast_if_small, whole_text
from almanac.operators.ordering import prefix_within
from almanac.storage import reliable_checkpoint


def shuffled_index(x: Column, n: Column, *key: Column, rounds: int = 16) -> Column:
    """The place of ``x`` in a pseudorandom permutation of 0..n-1 (the
    swap-or-not shuffle of Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(at: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, i), n) - at, n)
        coin = F.xxhash64(*key, i, F.greatest(at, partner)) % 2
        return F.when(coin == 0, at).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), x.cast("long"), swap_or_not)


def _digest() -> Column:
    """A hash of what tells documents apart, even those with equal or no doc_ids."""
    return F.xxhash64("doc_id", F.col("source").isNull(), "source", "text")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source: ``source_size``, and ``target``, its part by weight of
    ``share`` times all words.  Sources take the weights in code-point order,
    NULL last, repeating.  No target exceeds ``most`` times its source; what is
    above goes to the others by weight.

    Taken by size per weight, the sources at their limit come first, and the
    level at the first one below its limit holds for all that follow.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    numbered = per_source.withColumn("source_no", number).withColumn(
        "weight", F.get(listed, F.col("source_no") % len(weights))
    )
    limit = F.lit(float(most)) * F.col("source_size")
    by_fill = Window.orderBy(limit / F.col("weight"), "source_no")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levelled = numbered.withColumn(
        "level",
        (F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        / F.sum("weight").over(after),
    ).withColumn("full", limit / F.col("weight") <= F.col("level"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), limit).otherwise(level * F.col("weight"))
    return levelled.select("source_no", "source", "source_size", target.alias("target"))


def shard_counts(sources: DataFrame, shard_slots: int, seed: int) -> DataFrame:
    """``shard, source_no, blocks, slots, count``: how many slots of each output
    shard a source fills.  The tickets of all sources are dealt to the
    ``slots`` slots of the mix at random."""
    chunk, parts = 1 << 16, int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    totals = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    drawn = sources.filter("draws > 0").select(
        "source_no", "blocks", "draws",
        F.coalesce(F.sum("draws").over(totals), F.lit(0)).alias("first_ticket"),
        F.sum("draws").over(Window.partitionBy()).alias("slots"),
    )
    # a large source is spread over tasks before its tickets are listed
    chunks = drawn.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(draws - 1) div {chunk}")))
    ).repartition(parts, "source_no", "chunk")
    last = F.least(F.col("draws"), (F.col("chunk") + 1) * chunk) - 1
    tickets = chunks.withColumn("draw", F.explode(F.sequence(F.col("chunk") * chunk, last)))
    slot = shuffled_index(F.col("first_ticket") + F.col("draw"), F.col("slots"), F.lit(seed))
    return (
        tickets.withColumn("slot", slot).withColumn("shard", F.expr(f"slot div {shard_slots}"))
        .groupBy("shard", "source_no", "blocks", "slots").agg(F.count(F.lit(1)).alias("count"))
    )


def _slots(sources: DataFrame, shard_slots: int, seed: int) -> DataFrame:
    """One row per slot of the mix: its shard and the block that fills it."""
    counts = prefix_within(
        shard_counts(sources, shard_slots, seed), ["source_no"], [F.col("shard")], weight="count", before="first_draw"
    )
    # counts are few bytes but stand for many slots, so the number of tasks is set by hand
    counts = counts.repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard")
    # a shard has no more sources than slots
    earlier = Window.partitionBy("shard").orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    filled = counts.withColumn("first_place", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    one = filled.withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)))
    one = one.withColumn("draw", F.col("first_draw") + F.col("i"))
    a_pass = F.expr("draw div blocks")
    block = shuffled_index(F.col("draw") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), a_pass)
    begin = F.col("shard") * shard_slots
    in_shard = F.least(F.lit(shard_slots), F.col("slots") - begin)
    slot = begin + shuffled_index(F.col("first_place") + F.col("i"), in_shard, F.lit(seed), F.col("shard"))
    return one.select("source_no", block.alias("block"), slot.alias("slot"), "shard")


def mix_plan(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 128,
    shard_slots: int = 8192,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """``(per_document, slots)``.

    ``per_document`` has one row per row of ``documents``: ``doc_id``,
    ``source``, ``digest`` (a hash of the two and the text), ``copy`` (numbers
    rows that are equal in these, from 1), ``size`` (words), ``source_size``, ``target``, ``taken`` (words the mix
    takes, repeats counted) and ``parts`` (ranges of its words, each with how
    often it is taken, and the place in a block that it fills).  ``slots``
    lists, per output shard and slot, the source number and block that fill it.

    A document without words (NULL, empty, only white space) takes no part.
    A NULL source is a source of its own.  Other columns are ignored, and an
    empty table gives empty results.
    """
    size = F.regexp_count(whole_text(), F.lit(WORD)).cast("long")
    sizes = documents.select("doc_id", "source", _digest().alias("digest"), size.alias("size"))
    copy = F.row_number().over(Window.partitionBy("digest", "doc_id").orderBy("size"))
    sizes = reliable_checkpoint(sizes.withColumn("copy", copy))
    targets = source_targets(sizes, weights, share, most)
    blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.floor(F.col("target") / F.col("source_size"))
    part = F.round((F.col("target") / F.col("source_size") - passes) * blocks)
    sources = reliable_checkpoint(
        targets.withColumn("blocks", blocks).withColumn(
            "draws", F.when(F.col("source_size") > 0, (passes * blocks + part).cast("long")).otherwise(0)
        )
    )
    slots = reliable_checkpoint(_slots(sources, shard_slots, seed))
    uses = slots.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times"))

    facts = sources.select(F.struct("source").alias("_source"), "source_no", "source_size", "target")
    placed = prefix_within(sizes, ["source"], [F.col("doc_id"), F.col("digest"), F.col("copy")], weight="size", before="start")
    placed = placed.withColumn("_source", F.struct("source")).join(broadcast_if_small(facts), "_source").drop("_source")
    first = F.expr(f"start div {block_words}")
    final = F.expr(f"(start + size - 1) div {block_words}")
    covered = placed.withColumn(
        "block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, final)))
    )
    begin = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))
    place = F.col("start") + begin - F.col("block") * block_words
    pieces = covered.join(uses, ["source_no", "block"], "left").select(
        "doc_id", "source", "digest", "copy", "size", "source_size", "target",
        F.when(F.col("times") > 0, F.struct(begin.alias("begin"), end.alias("end"), "times", "source_no", "block", place.alias("place"))).alias("part"),
    )
    per_document = pieces.groupBy("doc_id", "source", "digest", "copy", "size", "source_size", "target").agg(
        F.coalesce(F.sum(F.expr("(part.end - part.begin) * part.times")), F.lit(0)).alias("taken"),
        F.array_sort(F.collect_list("part")).alias("parts"),
    )
    return per_document, slots


def _with_parts(documents: DataFrame, per_document: DataFrame) -> DataFrame:
    """The documents of which words are taken, with ``_parts`` and ``_words``
    (each word with the white space after it)."""
    taken = reliable_checkpoint(per_document.select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.col("copy").alias("_copy"), F.col("parts").alias("_parts")
    ))
    parts = taken.filter(F.size("_parts") > 0)
    # only repeated rows have to be numbered again
    repeated = broadcast_if_small(taken.filter("_copy = 2").select("_id", "_digest"))
    keyed = documents.withColumn("_key", _digest())
    same = (F.col("_key") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    number = F.row_number().over(Window.partitionBy("_key", "doc_id").orderBy(F.xxhash64(*documents.columns)))
    again = keyed.join(repeated, same, "left_semi").withColumn("_number", number)
    rows = keyed.join(repeated, same, "left_anti").withColumn("_number", F.lit(1)).union(again)
    words = F.regexp_extract_all(whole_text(), F.lit(f"{WORD}{SPACE}*"), F.lit(0))
    return rows.join(parts, same & (F.col("_number") == F.col("_copy"))).withColumn("_words", words)


def _cut(part: Column) -> Column:
    return F.array_join(F.slice("_words", (part["begin"] + 1).cast("int"), (part["end"] - part["begin"]).cast("int")), "")


def mixed_shards(documents: DataFrame, **settings) -> DataFrame:
    """The mix as it is read in training: ``shard, slot, source, block, text``,
    one row per slot of every output shard, with the words of its block.

    A block may hold the end of one document and the start of the next, parted
    by a line break.  An empty table gives an empty result."""
    per_document, slots = mix_plan(documents, **settings)
    parts = _with_parts(documents, per_document).select("source", "_words", F.explode("_parts").alias("part"))
    pieces = parts.select("source", "part.source_no", "part.block", F.struct("part.place", _cut(F.col("part")).alias("text")).alias("piece"))
    # every piece has a word at least, so a block has few
    blocks = pieces.groupBy("source_no", "source", "block").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    text = F.array_join(F.col("pieces.text"), "\n")
    return slots.join(blocks, ["source_no", "block"]).select("shard", "slot", "source", "block", text.alias("text"))


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The documents with the words that the mix takes of them, in the columns
    of ``documents``.

    A document taken in part keeps those words; one taken twice holds them
    twice, one copy after the other.  Documents of which nothing is taken are
    left out.  White space between words stays as it was.  Each row of a
    repeated document holds what the mix takes of that row.
    """
    per_document, _ = mix_plan(documents, **settings)
    joined = _with_parts(documents, per_document)

    def copy(number: Column) -> Column:
        wanted = F.filter("_parts", lambda p: p["times"] >= number)
        return F.array_join(F.transform(wanted, _cut), "")

    times = F.array_max(F.transform("_parts", lambda p: p["times"]))
    text = F.array_join(F.transform(F.sequence(F.lit(1).cast("long"), times), copy), "\n")
    changed = {"text": text}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.length("text").cast("long")
    out = joined.withColumn("text", changed.pop("text"))
    return out.withColumns(changed).select(*documents.columns)
