"""Chat formatting of logged conversations.

Logs often hold a conversation many times, each time a turn longer.  Every
turn gets a hash of all turns up to it.  A conversation whose last hash is
found inside a longer one is a snapshot of it and is left out; the rest is
rendered.

The hash of a prefix combines one hash per turn and place, so it can be built
up over a conversation that is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.common import whole_text
from almanac.storage import reliable_checkpoint


def _running(rows: DataFrame, values: dict[str, Column], combine) -> DataFrame:
    """Add, per conversation, each value combined over all rows up to the
    current one.  Rows are in slices that follow the order of turns."""
    order = Window.partitionBy("slice", "key").orderBy("turn", "role", "digest")
    rows = rows.withColumns({f"own_{k}": v for k, v in values.items()})
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("slice", "key").agg(*[combine(f"own_{k}").alias(f"all_{k}") for k in values])
    totals = totals.select("slice", "key", *[combine(f"all_{k}").over(earlier).alias(f"until_{k}") for k in values])
    local = rows.withColumns({f"here_{k}": combine(f"own_{k}").over(order) for k in values})
    joined = local.join(totals, ["slice", "key"])
    zero = F.lit(0).cast("long")
    pair = {k: (F.coalesce(f"until_{k}", zero), F.col(f"here_{k}")) for k in values}
    total = {k: a + b if combine is F.sum else a.bitwiseXOR(b) for k, (a, b) in pair.items()}
    kept = [c for c in rows.columns if not c.startswith("own_")]
    return joined.select(*kept, *[total[k].alias(k) for k in values])


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """Each turn with its ``place`` (from 1) and the hash ``h1, h2`` of all
    turns up to it."""
    digest = F.sha2(F.to_json(F.struct(F.coalesce("role", F.lit("")).alias("r"), whole_text().alias("t"))), 256)
    turns = conversations.select(
        F.struct("conv_id").alias("key"), "turn", F.coalesce("role", F.lit("")).alias("role"), digest.alias("digest")
    ).distinct()
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = reliable_checkpoint(
        turns.repartitionByRange(parts, "key", "turn", "role", "digest").withColumn("slice", F.spark_partition_id())
    )
    placed = reliable_checkpoint(_running(sliced, {"place": F.lit(1).cast("long")}, F.sum))
    bound = F.md5(F.concat_ws(" ", "place", "digest"))
    halves = {f"h{i + 1}": F.conv(F.substring(bound, 1 + 15 * i, 15), 16, 10).cast("long") for i in range(2)}
    return _running(placed, halves, F.bit_xor)


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv_id, n_turns`` of the conversations that no longer one begins
    with.  Of equal ones the smallest conv_id stays."""
    ends = prefixes.groupBy("key").agg(F.max(F.struct("place", "h1", "h2")).alias("end")).select("key", "end.*")
    whole = ends.groupBy("place", "h1", "h2").agg(F.min("key").alias("key"))
    inner = (
        prefixes.join(ends.select("key", F.col("place").alias("n")), "key")
        .filter("place < n").select("place", "h1", "h2").distinct()
    )
    return whole.join(inner, ["place", "h1", "h2"], "left_anti").select("key", F.col("place").alias("n_turns"))


def format_chats(conversations: DataFrame, part_turns: int = 1000) -> DataFrame:
    """``conv_id, part, n_turns, text``: every maximal conversation rendered
    as ``<|role|>``, a line break, the turn's text and ``<|end|>`` per turn.

    A conversation of more than ``part_turns`` turns comes in several parts,
    numbered from 0, so that no row grows without bound; ``n_turns`` counts the
    turns of the whole conversation.  Rows that repeat a turn word by word
    count once.  Several different rows for one turn follow each other by role
    and digest; a NULL turn comes first.  A NULL role or text is empty.
    """
    prefixes = reliable_checkpoint(turn_prefixes(conversations))
    kept = maximal_conversations(prefixes)
    digest = F.sha2(F.to_json(F.struct(F.coalesce("role", F.lit("")).alias("r"), whole_text().alias("t"))), 256)
    texts = conversations.select(
        F.struct("conv_id").alias("key"), digest.alias("digest"), F.struct("turn").alias("at"),
        F.concat(F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"), whole_text(), F.lit("<|end|>\n")).alias("turn_text"),
    )
    places = prefixes.join(kept, "key").select(
        "key", "digest", F.struct("turn").alias("at"), "place", "n_turns",
        F.expr(f"(place - 1) div {part_turns}").alias("part"),
    )
    turns = texts.join(places, ["key", "at", "digest"]).groupBy("key", "part", "n_turns", "place").agg(F.first("turn_text").alias("turn_text"))
    parts = turns.groupBy("key", "part", "n_turns").agg(F.array_sort(F.collect_list(F.struct("place", "turn_text"))).alias("turns"))
    return parts.select("key.conv_id", "part", "n_turns", F.array_join("turns.turn_text", "").alias("text"))
