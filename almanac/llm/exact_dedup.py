"""Exact de-duplication that stays even when one text makes up much of the corpus.

Copies are combined three times: within each input task, among the tasks that
share a salt, and over all salts.  Every step groups by digest *and* whole
normalised text, so equal digests never merge different texts.  A text with a
billion copies sends one row per task into the second step and one per salt
into the third.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.common import SPACE, whole_text, with_group_facts
from almanac.storage import reliable_checkpoint


def normalised_text(column: str = "text") -> Column:
    """The text with every run of white space replaced by one space.  Single
    spaces, by far the most common, are left alone."""
    return F.regexp_replace(whole_text(column), rf"{SPACE}{{2,}}|[\x09-\x0D]", " ")


def exact_copies(documents: DataFrame, salts: int = 32) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the smallest doc_id
    with an equal text), ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they differ in runs of white space only; NULL counts
    as the empty text.  Repeated doc_ids give repeated rows.  Other columns
    are ignored; an empty table gives an empty result.
    """
    texts = documents.select("doc_id", normalised_text().alias("content"))
    texts = texts.withColumn("text_sha256", F.sha2("content", 256))
    by_salt = (
        texts.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    )
    groups = reliable_checkpoint(
        by_salt.groupBy("text_sha256", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .drop("content")
    )
    found = with_group_facts(
        texts.drop("content"), groups, "text_sha256", "group_size", ["keep_id", "group_size"]
    )
    return found.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
