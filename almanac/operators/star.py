"""Place accounts as a star schema: facts that refer to dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.sources.tables import RAW_FIGURES

#: The columns by which a fact finds its row in each dimension.
REFERENCES = {
    "place": {"municipality_code": "municipality_code", "place_valid_from": "valid_from"},
    "state": {"state_code": "state_code"},
    "year": {"year": "year"},
}
FACT_COLUMNS = ["municipality_code", "year", "place_valid_from", "state_code", "population", *RAW_FIGURES]


def account_facts(panel: DataFrame, population: DataFrame, history: DataFrame, states: DataFrame) -> DataFrame:
    """One fact per row of the current panel.  The place's name and state are
    those of the register in that year, found by its validity interval, whatever
    the delivered row says.  References that lead nowhere are NULL."""
    interval = history.select(
        F.col("municipality_code").alias("_code"), F.col("valid_from").alias("place_valid_from"), "valid_to",
        F.col("state_code").alias("_state"),
    )
    within = (F.col("place_valid_from") <= F.col("year")) & (F.col("valid_to").isNull() | (F.col("year") < F.col("valid_to")))
    people = population.select("municipality_code", "year", "population")
    known = F.broadcast(states.select("state_code"))  # a fixed register of a few dozen rows
    facts = panel.join(people, ["municipality_code", "year"], "left").join(
        interval, (F.col("municipality_code") == F.col("_code")) & within, "left"
    )
    return facts.join(known, F.col("_state") == F.col("state_code"), "left").select(*FACT_COLUMNS)


def years(facts: DataFrame, deflators: DataFrame) -> DataFrame:
    """Every year with figures or a price index."""
    listed = facts.select("year").union(deflators.select("year")).where(F.col("year").isNotNull()).distinct()
    return listed.join(F.broadcast(deflators.select("year", "price_index")), "year", "left")


def broken_references(facts: DataFrame, dimensions: dict[str, DataFrame]) -> dict[str, int]:
    """Per dimension, how many distinct references of facts don't find exactly one row."""
    broken = {}
    for name, columns in REFERENCES.items():
        keys = list(columns.values())
        used = facts.select(*[F.col(c).alias(k) for c, k in columns.items()]).dropna().distinct()
        held = dimensions[name].groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        broken[name] = used.join(held, keys, "left").where(F.coalesce("_rows", F.lit(0)) != 1).count()
    return broken
