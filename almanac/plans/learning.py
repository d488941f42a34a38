"""Learned reports over the current panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import learning
from almanac.plans.panel_reports import SECTOR_COLUMNS, panel


def sector_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places clustered into eight economic profiles by sector shares."""
    return learning.profile_clusters(panel(spark, data_dir, SECTOR_COLUMNS), k=8)


def activity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted top activity for every place-year with readable shares."""
    return learning.activity_classifier(panel(spark, data_dir, ["state", *SECTOR_COLUMNS, "top_activity"]))
