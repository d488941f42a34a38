"""Finding secrets in texts: three fixed formats, and any other long string
that looks random rather than like a word or an identifier.

Two first-order Markov models of characters, one of random strings and one of
ordinary ones, are counted from labelled samples.  A string is reported if the
logarithm of the ratio of its likelihoods under the two exceeds a threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.common import WORD, whole_text

#: Fixed formats, in the order in which their spans are listed.
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMATS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
SHORTEST_ASSIGNED = 12
SHORTEST_RANDOM = 16
CANDIDATE = rf"[A-Za-z0-9+/_-]{{{SHORTEST_RANDOM},}}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
BACKOFF = 10  # pairs' worth of weight for a character's overall frequency
STATES = len(ALPHABET) + 1  # 0 stands for every other character


def _steps(text: Column) -> Column:
    """The pairs of neighbouring characters of a string, as numbers."""
    codes = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    pairs = F.zip_with(codes, F.slice(codes, 2, F.greatest(F.size(codes), F.lit(1))), lambda a, b: a * STATES + b)
    return F.filter(pairs, lambda p: p.isNotNull())


def label_strings(documents: DataFrame, most_documents: int = 5000) -> DataFrame:
    """``(text, is_random)``: labelled samples out of the documents themselves.

    Strings that a fixed format marks as a key are random; all documents are
    searched for them, as few may hold any.  The words of a sample of documents are
    ordinary, apart from those holding such a string.  Words long enough to be
    judged are left out, as a secret among them would teach the model itself.
    Each kind comes from ``most_documents`` documents at most, picked by hash.
    """
    text = whole_text()
    keys = F.flatten(F.array(
        F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(1)),
        *[F.regexp_extract_all(text, F.lit(FORMATS[k]), F.lit(0)) for k in ("access", "hex")],
    ))
    long_keys = F.filter(keys, lambda k: F.length(k) >= SHORTEST_ASSIGNED)
    holders = documents.select("doc_id", long_keys.alias("keys")).filter(F.size("keys") > 0)
    random = holders.orderBy(F.xxhash64("doc_id", "keys"), "doc_id").limit(most_documents).select(F.explode("keys").alias("text"))
    some = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    sample = documents.join(F.broadcast(some), "doc_id", "left_semi")
    marked = "|".join([ASSIGNMENT, FORMATS["access"], FORMATS["hex"]])
    words = F.regexp_extract_all(F.regexp_replace(text, marked, " "), F.lit(WORD), F.lit(0))
    ordinary = sample.select(F.explode(words).alias("text")).filter(F.length("text").between(4, SHORTEST_RANDOM - 1))
    return random.withColumn("is_random", F.lit(True)).union(ordinary.withColumn("is_random", F.lit(False)))


def fit_markov(samples: DataFrame) -> list[float]:
    """For each pair of characters the logarithm of how much likelier a random
    string is to continue so than an ordinary one.  Where few pairs were seen
    after a character, the next one's overall frequency counts.  Without samples of both kinds all are 0 and nothing is found."""
    counts = (
        samples.select("is_random", F.explode(_steps(F.col("text"))).alias("step"))
        .groupBy("step").agg(F.count_if("is_random").alias("r"), F.count_if(~F.col("is_random")).alias("o"))
    )
    seen = {row.step: (row.r, row.o) for row in counts.collect()}  # at most STATES ** 2 rows
    chances = []
    for kind in (0, 1):
        table = [[seen.get(a * STATES + b, (0, 0))[kind] for b in range(STATES)] for a in range(STATES)]
        total = sum(map(sum, table))
        if not total:
            return [0.0] * STATES**2
        alone = [(1 + sum(row[b] for row in table)) / (STATES + total) for b in range(STATES)]
        chances.append([(n + BACKOFF * p) / (sum(row) + BACKOFF) for row in table for n, p in zip(row, alone)])
    return [math.log(r) - math.log(o) for r, o in zip(*chances)]


def log_ratio(text: Column, model: list[float]) -> Column:
    """The log-likelihood ratio of random to ordinary for a string."""
    numbers = ",".join(f"{x:.4f}" for x in model)
    table = F.split(F.lit(numbers), ",").cast("array<double>")
    return F.aggregate(_steps(text), F.lit(0.0), lambda total, step: total + F.get(table, step))


def find_secrets(documents: DataFrame, model: list[float], threshold: float = 12.0) -> DataFrame:
    """One row per row of ``documents``: ``doc_id`` and ``spans``, an array of ``(start,
    kind_no, kind, end)`` in that order; places count code points, the end is
    exclusive.

    Kinds are assign, access, hex and random.  Matches of one format don't
    overlap each other; those of different formats may.  Random strings that
    overlap a match of a fixed format aren't reported again, and digits alone
    pass as a number.  NULL counts as the
    empty text.  Rows with equal or NULL doc_ids are searched each on its own;
    other columns are ignored.
    """
    text = whole_text()

    def matches(number: int, kind: str, pattern: str) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        # the gap after the last match has no match of its own
        listed = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda hit, gap: F.struct(
            F.lit(number).alias("kind_no"), F.lit(kind).alias("kind"), gap.alias("gap"), hit.alias("hit")))
        return F.when(F.regexp_like(text, F.lit(pattern)), F.transform(listed, lambda x, i: F.struct(i.alias("i"), x.alias("x"))))

    kinds = [*FORMATS.items(), ("random", CANDIDATE)]
    lists = [F.coalesce(matches(i, k, p), F.array()) for i, (k, p) in enumerate(kinds)]
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = numbered.select("row", "doc_id", F.explode_outer(F.concat(*lists)).alias("m")).select(
        "row", "doc_id", "m.i", "m.x.kind_no", "m.x.kind", "m.x.gap", F.col("m.x.hit").alias("hit")
    )
    value = F.regexp_extract("hit", ASSIGNMENT, 1)
    counts = (
        F.when(F.col("kind") == "assign", F.length(value) >= SHORTEST_ASSIGNED)
        .when(F.col("kind") == "random", (log_ratio(F.col("hit"), model) >= threshold) & F.col("hit").rlike("[A-Za-z]"))
        .otherwise(F.col("kind").isNotNull())
    )
    slim = rows.select("row", "doc_id", "i", "kind_no", "kind", "gap", F.length("hit").alias("n"), counts.alias("counts"))

    so_far = Window.partitionBy("row", "kind_no").orderBy("i")
    end = F.sum(F.col("gap") + F.col("n")).over(so_far)
    placed = slim.repartition("row").withColumn("end", end).withColumn("start", F.col("end") - F.col("n"))
    # a dropped match becomes an empty row, which keeps its document in the result
    fixed = F.col("counts") & (F.col("kind") != "random")
    by_start = Window.partitionBy("row").orderBy("start", "kind_no")
    before = F.max(F.when(fixed, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(fixed, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    again = (F.coalesce(before, F.lit(0)) > F.col("start")) | (F.coalesce(after, F.col("end")) < F.col("end"))
    wanted = fixed | (F.col("counts") & ~F.col("again"))
    span = F.when(wanted, F.struct("start", "kind_no", "kind", "end"))
    return (
        placed.withColumn("again", again)
        .groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(span)).alias("spans"))
        .drop("row")
    )


def listed_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
