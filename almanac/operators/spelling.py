"""Register entries that misspelt names most likely mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions import fold_name
from almanac.storage import reliable_checkpoint


def _piece(text: str, length: Column, number: Column, edits: int, shift: Column | None = None) -> Column:
    """Piece ``number`` of ``edits + 1`` nearly equal ones of a text of
    ``length`` characters, cut from ``text`` at its place moved by ``shift``."""
    begin = F.floor(length * number / (edits + 1)).cast("int")
    size = F.floor(length * (number + 1) / (edits + 1)).cast("int") - begin
    at = begin if shift is None else begin + shift
    inside = (at >= 0) & (at + size <= F.char_length(text))
    return F.when(inside, F.substr(F.col(text), at + 1, size))


def pieces_looked_up(written: DataFrame, edits: int) -> DataFrame:
    """``written, length, number, piece``: the parts of each written text that
    may be piece ``number`` of a known text of ``length`` characters.

    Of two texts close enough, some piece stays whole with at most as many edits
    before it as there are pieces before it, and likewise after it.  So only
    places about as far from the start and from the end are looked at."""
    numbers = F.sequence(F.lit(0), F.lit(edits))
    n = F.char_length("written")
    before, after, longer = F.col("number"), edits - F.col("number"), n - F.col("length")
    lowest, highest = F.greatest(-before, longer - after), F.least(before, longer + after)
    return (
        written.where(F.col("written").isNotNull()).distinct()
        .select("written", F.explode(F.sequence(F.greatest(n - edits, F.lit(0)), n + edits)).alias("length"))
        .select("*", F.explode(numbers).alias("number"))
        .where(lowest <= highest)
        .select("*", F.explode(F.sequence(lowest, highest)).alias("shift"))
        .select("written", "length", "number", _piece("written", F.col("length"), F.col("number"), edits, F.col("shift")).alias("piece"))
        .where(F.col("piece").isNotNull())
    )


def near_spellings(written: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """``written, known, distance`` for all pairs of texts that at most
    ``edits`` inserted, deleted or replaced characters turn into each other.

    ``written`` and ``known`` have one column each, of those names.  A known
    text is cut into one piece more than there may be edits.  Some piece then
    stays whole and is found in the written text near its place, so only pairs
    with such a common piece are compared.  NULLs match nothing."""
    numbers = F.sequence(F.lit(0), F.lit(edits))
    cut = (
        known.where(F.col("known").isNotNull()).distinct()
        .select("known", F.char_length("known").alias("length"), F.explode(numbers).alias("number"))
        .withColumn("piece", _piece("known", F.col("length"), F.col("number"), edits))
    )
    looked_up = pieces_looked_up(written, edits)
    distance = F.levenshtein("written", "known", edits)
    pairs = looked_up.join(cut, ["length", "number", "piece"]).select("written", "known", distance.alias("distance"))
    return pairs.where(F.col("distance") >= 0).distinct()


def misspelt_names(unmatched: DataFrame, history: DataFrame, edits: int = 2) -> DataFrame:
    """``entity, year, distance, codes, match``: the places whose register name
    valid in that year comes nearest to a written name.

    Names are compared without outer white space and case.  ``codes`` lists all
    places at the smallest distance, if that is at most ``edits``; ``match`` is
    'unique', 'ambiguous' or 'none'.  Each spelling is compared once, however
    many years it occurs in."""
    spellings = reliable_checkpoint(unmatched.select("entity").distinct().withColumn("written", fold_name("entity")))
    register = reliable_checkpoint(history.select(
        fold_name("name").alias("known"), "municipality_code", "valid_from", "valid_to"
    ))
    near = near_spellings(spellings.select("written"), register.select("known"), edits)
    candidates = spellings.join(near, "written").join(register, "known").drop("written", "known")
    rows = unmatched.select("entity", "year").distinct()
    valid = (F.col("valid_from") <= F.col("year")) & (F.col("valid_to").isNull() | (F.col("year") < F.col("valid_to")))
    nearest = (
        rows.join(candidates, "entity").where(valid)
        .groupBy("entity", "year", "distance").agg(F.sort_array(F.collect_set("municipality_code")).alias("codes"))
        .groupBy("entity", "year").agg(F.min(F.struct("distance", "codes")).alias("best"))
    )
    codes = F.coalesce("best.codes", F.array().cast("array<bigint>"))
    match = F.when(F.size(codes) == 1, "unique").when(F.size(codes) > 1, "ambiguous").otherwise("none")
    return rows.join(nearest, ["entity", "year"], "left").select(
        "entity", "year", F.col("best.distance").alias("distance"), codes.alias("codes"), match.alias("match")
    )
