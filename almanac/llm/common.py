"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space is the six ASCII characters only; everything else is part of a word.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

#: Tables of up to this many rows (a key and a few numbers each) are broadcast.
BROADCAST_ROWS = 200_000


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def known_id() -> Column:
    """The doc_id, or for a document without one a number made from its text,
    by which a join finds it again."""
    return F.coalesce(F.col("doc_id"), F.xxhash64(F.lit("no doc_id"), F.col("text")))


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if a count shows that it has at most
    ``rows`` rows; otherwise as it is, for a shuffled join.  ``df`` should be
    cheap to read, as it is counted first."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def in_pieces(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, so that what a task
    works out for one takes little memory even where texts are long."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_group_facts(rows: DataFrame, groups: DataFrame, key: str, size: str, facts: list[str]) -> DataFrame:
    """Add ``facts`` from ``groups`` (one row per ``key``, a string) to every
    one of ``rows``, when one group may hold a large share of them.

    Groups holding more than a thousandth of all rows number a thousand at
    most, so they are broadcast; the rest are joined by a shuffle, in which no
    key then holds more than a thousandth.  Rows served by the broadcast get
    keys of their own, so that they spread over the tasks too.  ``rows`` must
    have a ``doc_id``.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > total / 1000
    value = F.struct(*facts)
    hot = groups.filter(large).select(F.col(key).alias("_hot_key"), value.alias("_hot"))
    cold = groups.filter(~large).select(F.col(key).alias("_cold_key"), value.alias("_cold"))
    served = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    spread = F.when(F.col("_hot_key").isNull(), F.col(key)).otherwise(F.concat(F.lit("doc "), F.col("doc_id")))
    joined = served.withColumn("_key", spread).join(cold, F.col("_key") == F.col("_cold_key"), "left")
    found = F.coalesce("_hot", "_cold")
    return joined.select(*rows.columns, *[found[f].alias(f) for f in facts])
