"""The corpus operators over the tables of a data folder, with production
settings; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import (
    chat,
    decontamination,
    exact_dedup,
    fingerprint_join,
    mixing,
    quality,
    secrets,
    similarity_join,
    token_files,
    whitening,
)
from almanac.sources.tables import read_table
from almanac.storage import fresh_folder


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix at the target weights takes of every document."""
    per_document, _ = mixing.mix_plan(read_table(spark, data_dir, "documents"))
    return per_document.select("doc_id", "size", "source_size", "target", "taken", "source")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_dedup.exact_copies(read_table(spark, data_dir, "documents"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-ID files and list what the files hold."""
    folder = fresh_folder(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, token_files.default_tokenizer())
    held = token_files.read_token_files(spark, folder)
    return held.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of similar documents it belongs to."""
    return similarity_join.similar_documents(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark passages found in it."""
    found = decontamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged conversations that aren't snapshots of longer ones, rendered."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of secrets in every document."""
    documents = read_table(spark, data_dir, "documents")
    found = secrets.find_secrets(documents, secrets.fit_markov(secrets.label_strings(documents)))
    fixed = F.filter("spans", lambda s: s["kind"] != "random")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[number(kind) for kind in secrets.FORMATS],
        F.sha2(secrets.listed_spans(fixed), 256).alias("base_sha256"),
        secrets.listed_spans(F.col("spans")).alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, and whether it is likely a good one."""
    documents = read_table(spark, data_dir, "documents")
    rated = quality.rated_documents(documents, read_table(spark, data_dir, "labels"))
    graded = quality.grade(documents, quality.train(rated), 2)
    return graded.withColumn("keep", F.col("p_wanted") >= quality.LEAST_GOOD)


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of similar ones."""
    return fingerprint_join.fingerprint_groups(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on each of the main components of all vectors, with how
    much a component explains and how exact the whitening is."""
    rows = whitening.usable(read_table(spark, data_dir, "embeddings"))
    fitted = whitening.fit_whitening(rows)
    if fitted is None:
        return spark.createDataFrame(
            [], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        )
    explained = F.array(*[F.lit(e).cast("double") for e in fitted.explained])
    return whitening.whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(rows, fitted)).cast("double").alias("identity_error"),
    )
