"""Tables for dashboards: facts and the dimensions they refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import star
from almanac.operators.place_metrics import population_latest
from almanac.plans.medallion import Lake, StepFailed, default_lake
from almanac.plans.panel_reports import panel
from almanac.plans.register_reports import history
from almanac.sources import read_table, write_lake_table


def build_dashboard(spark: SparkSession, data_dir: str, lake: Lake) -> None:
    """Write the place, state and year dimensions and the facts, replacing
    earlier ones, and check that every reference finds its row.  Later steps
    read the tables as written."""

    def write(name: str, table: DataFrame) -> DataFrame:
        path = lake.path(f"dashboard/{name}")
        write_lake_table(table, path, lake.fmt)
        return lake.read(spark, path)

    dimensions = {
        "place": write("place", history(spark, data_dir)),
        "state": write("state", read_table(spark, data_dir, "states")),
    }
    population = population_latest(read_table(spark, data_dir, "population_estimates"))
    facts = write("accounts", star.account_facts(panel(spark, data_dir), population, dimensions["place"], dimensions["state"]))
    dimensions["year"] = write("year", star.years(facts, read_table(spark, data_dir, "deflators")))
    broken = {name: n for name, n in star.broken_references(facts, dimensions).items() if n}
    if broken:
        raise StepFailed(f"dashboard facts refer to missing or repeated dimension rows: {broken}")


def dashboard_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard tables and return the facts as written."""
    lake = default_lake(spark, data_dir)
    build_dashboard(spark, data_dir, lake)
    return lake.read(spark, lake.path("dashboard/accounts")).select(*star.FACT_COLUMNS)
