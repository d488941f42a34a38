"""Register history and entity resolution reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import profiles, register
from almanac.operators.place_metrics import population_latest
from almanac.operators.silver import to_silver
from almanac.plans.panel_reports import panel
from almanac.sources import read_raw, read_table, write_lake_table
from almanac.storage import run_folder


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.register_history(
        read_table(spark, data_dir, "places"), read_table(spark, data_dir, "place_changes")
    )


def register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the slowly changing name and state history of every place,
    replacing the earlier table, and return it as read back."""
    path = run_folder(spark, "register/history", data_dir)
    write_lake_table(history(spark, data_dir), path)
    return spark.read.parquet(path).select(
        "municipality_code", "valid_from", "valid_to", "name", "state_code"
    )


def name_as_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place-year's written name against the register name of that year."""
    return register.name_as_of_year(panel(spark, data_dir, ["municipality_name"]), history(spark, data_dir))


def homonym_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register names shared by several places in a year."""
    return register.homonyms(history(spark, data_dir))


def name_to_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register codes matching each silver entity-year by valid name."""
    return register.name_to_code(to_silver(read_raw(spark, data_dir)), history(spark, data_dir))


def name_code_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of codes and name spellings linked through raw rows."""
    return register.code_name_components(read_raw(spark, data_dir))


def place_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything a public fact page shows of a place, one row per place."""
    return profiles.place_profiles(
        read_table(spark, data_dir, "places"),
        history(spark, data_dir),
        panel(spark, data_dir, ["gdp_value"]),
        population_latest(read_table(spark, data_dir, "population_estimates")),
        read_table(spark, data_dir, "states"),
    )
