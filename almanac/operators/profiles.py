"""One complete profile per place, as public fact pages show it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.ordering import prefix_within
from almanac.operators.place_metrics import per_capita
from almanac.storage import reliable_checkpoint


def register_entries(history: DataFrame) -> DataFrame:
    """Each place's current name and state, and the names it had before, in
    order of first use.  A place has only a few validity intervals."""
    spells = history.groupBy("municipality_code").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "name", "state_code", "valid_to"))).alias("spells")
    )
    current = F.get(F.filter("spells", lambda s: s["valid_to"].isNull()), F.lit(0))
    named = spells.withColumn("now", current)
    former = F.filter("spells", lambda s: s["valid_to"].isNotNull() & (s["name"] != F.col("now.name")))
    return named.select(
        "municipality_code", F.col("now.name").alias("name"), F.col("now.state_code").alias("state_code"),
        F.array_distinct(F.transform(former, lambda s: s["name"])).alias("former_names"),
    )


def place_profiles(
    places: DataFrame, history: DataFrame, panel: DataFrame, population: DataFrame, states: DataFrame
) -> DataFrame:
    """Names, state, yearly series and latest figures of every place.

    ``state_rank`` compares GDP with the places that are in the same state now,
    in the place's own latest year; equal figures share a rank.  The ranking is
    spread over tasks by figure, so a large state is no harder than others.  A
    place without accounts has an empty series, and figures of codes that are
    not in ``places`` are left out."""
    codes = places.select("municipality_code")
    entries = reliable_checkpoint(register_entries(history))
    figures = reliable_checkpoint(
        per_capita(panel.join(codes, "municipality_code", "left_semi"), population)
        .join(entries.select("municipality_code", "state_code"), "municipality_code", "left")
    )
    per_figure = figures.where(F.col("gdp").isNotNull() & F.col("state_code").isNotNull()).groupBy("state_code", "year", "gdp").agg(
        F.count(F.lit(1)).alias("n")
    )
    ranks = prefix_within(per_figure, ["state_code", "year"], [F.col("gdp").desc()], weight="n", before="larger").select(
        "state_code", F.col("year").alias("latest_year"), "gdp", "larger"
    )
    point = F.struct("year", "gdp", F.col("population").cast("long").alias("population"), "gdp_per_capita")
    series = figures.groupBy("municipality_code").agg(F.sort_array(F.collect_list(point)).alias("series"))
    latest = F.get(F.reverse(F.filter("series", lambda p: p["gdp"].isNotNull())), F.lit(0))
    shown = series.withColumn("latest", latest).select(
        "municipality_code", "series", F.col("latest.year").alias("latest_year"), F.col("latest.gdp").alias("gdp"),
        F.col("latest.gdp_per_capita").alias("gdp_per_capita"),
    )
    named_states = F.broadcast(states.select("state_code", "state_abbr", "region_name"))  # a few dozen rows
    joined = (
        codes.join(entries, "municipality_code", "left").join(named_states, "state_code", "left")
        .join(shown, "municipality_code", "left").join(ranks, ["state_code", "latest_year", "gdp"], "left")
    )
    rank = F.when(F.col("gdp").isNotNull(), F.coalesce("larger", F.lit(0)) + 1).cast("int")
    nothing = F.array().cast(figures.select(F.array(point).alias("s")).schema["s"].dataType)
    return joined.select(
        "municipality_code", "name", "former_names", "state_abbr", "region_name", "latest_year", "gdp", "gdp_per_capita",
        rank.alias("state_rank"), F.coalesce("series", nothing).alias("series"),
    )
