"""Finding benchmark passages in a corpus with a positional inverted index.

A passage is looked up by its two rarest words.  The index holds, for every
occurrence of such a word in the corpus, its document, its position and the
words around it.  The lists of the two words, each shifted by the word's place
in the passage, are intersected; what is left is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.common import broadcast_if_small, known_id, whole_text
from almanac.storage import fresh_folder

#: What separates words: ASCII but for letters, which are in lower case here, and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def terms(column: str = "text") -> Column:
    """The words of a text, A-Z in lower case."""
    return F.array_remove(F.split(F.translate(whole_text(column), _UPPER, _LOWER), BETWEEN), "")


def passages(benchmark: DataFrame, words: int) -> DataFrame:
    """``(phrase, item_id)``: every run of ``words`` words of every item; a
    shorter item is one passage."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("_terms") - words, F.lit(0)))
    return (
        benchmark.select("item_id", terms().alias("_terms"))
        .filter(F.size("_terms") > 0)
        .withColumn("_start", F.explode(starts))
        .select(F.slice("_terms", F.col("_start") + 1, F.lit(words)).alias("phrase"), "item_id")
        .distinct()
    )


def rarest_terms(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per phrase that can occur at all, its rarest and second rarest word in
    the corpus with their places: ``phrase, term, place, term2, place2``."""
    placed = phrases.select("phrase", F.posexplode("phrase").alias("place", "term"))
    wanted = placed.select("term").distinct()
    counts = (
        documents.select(F.explode(terms()).alias("term"))
        .join(broadcast_if_small(wanted), "term", "left_semi")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = placed.join(counts, "term", "left").groupBy("phrase").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "place"))).alias("by_n")
    )
    return ranked.filter(F.col("by_n")[0]["n"] > 0).select(
        "phrase",
        F.col("by_n")[0]["term"].alias("term"),
        F.col("by_n")[0]["place"].alias("place"),
        F.coalesce(F.get("by_n", F.lit(1))["term"], F.col("by_n")[0]["term"]).alias("term2"),
        F.coalesce(F.get("by_n", F.lit(1))["place"], F.col("by_n")[0]["place"]).alias("place2"),
    )


def positional_index(documents: DataFrame, wanted: DataFrame, reach: int, stretch: int = 256) -> DataFrame:
    """Occurrences of the ``wanted`` terms: ``term, doc_id, at, around,
    lead``, where ``around`` holds the words up to ``reach`` places away and
    ``lead`` of them stand before the term.

    Documents are read in stretches of ``stretch`` words, which overlap by
    ``reach`` on both sides, so a long document is never copied per word.
    Those without words have one empty stretch: a filter on the words would
    make Spark cut every text up twice.
    """
    begin = F.greatest(F.col("_from") - reach, F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_terms") - 1, F.lit(0)), F.lit(stretch))
    stretches = (
        documents.select("doc_id", terms().alias("_terms"))
        .select("doc_id", "_terms", F.explode(starts).alias("_from"))
        .select("doc_id", "_from", begin.alias("_begin"), F.slice("_terms", begin + 1, F.lit(stretch + 2 * reach)).alias("_part"))
    )
    own = (F.col("at") >= F.col("_from")) & (F.col("at") < F.col("_from") + stretch)
    lead = F.least(F.col("_place"), F.lit(reach))
    return (
        stretches.select("*", F.posexplode("_part").alias("_place", "term"))
        .withColumn("at", F.col("_begin") + F.col("_place"))
        .filter(own)
        .join(broadcast_if_small(wanted), "term", "left_semi")
        .select(
            "term", "doc_id", "at", lead.alias("lead"),
            F.slice("_part", F.col("_place") - lead + 1, lead + reach + 1).alias("around"),
        )
    )


def passage_matches(documents: DataFrame, phrases: DataFrame, words: int, slop: int = 0) -> DataFrame:
    """``(phrase, doc_id, at, length, exact)``: where phrases occur in the
    documents.  ``at`` counts words from 0.

    With ``slop`` every word of the phrase may stand up to that many places
    further from its rarest word, or closer to it, than in the phrase; such
    proximity matches that aren't the exact phrase have ``exact`` false.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "passage_index")
    rarest_terms(documents, phrases).write.parquet(f"{folder}/rarest")
    rarest = spark.read.parquet(f"{folder}/rarest")
    wanted = rarest.select("term").union(rarest.select("term2")).distinct()
    positional_index(documents, wanted, words - 1 + slop).write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")

    first = postings.join(broadcast_if_small(rarest), "term").withColumn("start", F.col("at") - F.col("place"))
    second = postings.select(F.col("term").alias("term2"), "doc_id", F.col("at").alias("at2"))
    expected = F.col("start") + F.col("place2")
    if slop:
        first = first.withColumn("at2", F.explode(F.sequence(expected - slop, expected + slop)))
    else:
        first = first.withColumn("at2", expected)
    both = first.join(second, ["doc_id", "term2", "at2"], "left_semi")
    found = F.slice("around", F.greatest(F.col("lead") - F.col("place"), F.lit(0)) + 1, F.size("phrase"))
    if slop:
        def is_near(i: Column) -> Column:
            begin = F.col("lead") - F.col("place") + i - slop
            inside = F.greatest(begin, F.lit(0))
            nearby = F.slice("around", inside + 1, F.greatest(begin + 2 * slop + 1 - inside, F.lit(0)))
            return F.array_contains(nearby, F.get("phrase", i))

        both = both.filter(F.forall(F.sequence(F.lit(0), F.size("phrase") - 1), is_near))
    exact = (F.col("lead") >= F.col("place")) & (found == F.col("phrase"))
    matches = both.select("phrase", "doc_id", F.col("start").alias("at"), F.size("phrase").alias("length"), exact.alias("exact"))
    return matches.distinct() if slop else matches.filter("exact")


def contamination(documents: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside an
    occurrence of any ``words`` consecutive benchmark words), ``n_items``,
    ``item_ids`` (sorted as strings) and ``contaminated``.

    NULL and empty texts have no words: such documents are clean and such
    items never occur.  Items that share a passage are all reported; repeated
    item_ids count once and NULL ones aren't listed, though their passages
    count as hits.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "contamination")
    passages(benchmark, words).write.parquet(f"{folder}/passages")
    listed = spark.read.parquet(f"{folder}/passages")
    passage_matches(documents, listed.select("phrase").distinct(), words).write.parquet(f"{folder}/matches")
    matches = spark.read.parquet(f"{folder}/matches")

    hits = (
        matches.select("doc_id", F.explode(F.expr("sequence(at, at + length - 1)")).alias("place"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("n_hit"))
    )
    items = (
        matches.select("doc_id", "phrase").distinct().join(listed, "phrase")
        .select("doc_id", F.col("item_id").cast("string").alias("item_id"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    )
    counted = documents.select("doc_id", F.size(terms()).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return (
        counted.join(hits, "doc_id", "left").join(items, "doc_id", "left")
        .select(
            "doc_id", "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(F.coalesce("item_ids", none)).cast("long").alias("n_items"),
            F.coalesce("item_ids", none).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def clean_documents(documents: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.
    Those without a doc_id are searched too."""
    named = documents.select(known_id().alias("doc_id"), "text")
    dirty = contamination(named, benchmark, words).filter("contaminated").select(F.col("doc_id").alias("_id"))
    return documents.withColumn("_id", known_id()).join(dirty, "_id", "left_anti").select(*documents.columns)
