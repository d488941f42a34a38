"""Inequality of GDP per inhabitant, split over regions, states and places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.panel import with_state


def inequality_decomposition(panel: DataFrame, population: DataFrame, states: DataFrame) -> DataFrame:
    """Theil's index per year and its parts: between regions, between the
    states of a region, and within states.

    Only places with a positive GDP and population in a known state count.
    One aggregate per state holds the GDP G, the population P and the sum of
    g ln(g / p) over its places; every index follows from these sums, so
    places are read once however many levels there are."""
    people = population.where(F.col("population") > 0).select("municipality_code", "year", "population")
    rows = (
        with_state(panel.where(F.col("gdp_value") > 0), states).where(F.col("state_code").isNotNull())
        .join(people, ["municipality_code", "year"])
        .select("year", "region_code", "state_code", F.col("gdp_value").alias("g"), F.col("population").cast("double").alias("p"))
    )

    def spread(g: str, p: str) -> F.Column:
        return F.sum(F.col(g) * F.ln(F.col(g) / F.col(p)))

    by_state = rows.groupBy("year", "region_code", "state_code").agg(
        F.count(F.lit(1)).alias("places"), F.sum("g").alias("g"), F.sum("p").alias("p"), spread("g", "p").alias("of_places")
    )
    by_region = by_state.groupBy("year", "region_code").agg(
        F.sum("places").alias("places"), F.sum("of_places").alias("of_places"), spread("g", "p").alias("of_states"),
        F.sum("g").alias("g"), F.sum("p").alias("p"),
    )
    by_year = by_region.groupBy("year").agg(
        F.sum("places").alias("places"), F.sum("of_places").alias("of_places"), F.sum("of_states").alias("of_states"),
        spread("g", "p").alias("of_regions"), F.sum("g").alias("g"), F.sum("p").alias("p"),
    )
    index = {name: F.col(name) / F.col("g") + F.ln(F.col("p") / F.col("g")) for name in ("of_places", "of_states", "of_regions")}
    return by_year.select(
        "year", "places", index["of_places"].alias("theil"), index["of_regions"].alias("between_regions"),
        (index["of_states"] - index["of_regions"]).alias("between_states"),
        (index["of_places"] - index["of_states"]).alias("within_states"),
    )
