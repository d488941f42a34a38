"""How well simple forecasts would have predicted figures that are known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecasts(panel: DataFrame, value: str = "gdp_value", least_years: int = 3) -> DataFrame:
    """Each known figure with what a linear ``trend`` over all earlier years
    of the place, and its ``last_value``, would have predicted.

    A place-year needs ``least_years`` earlier ones.  All sums run over one window
    per place, which ends before the row, so no later figure has a part in a
    forecast."""
    known = panel.where(F.col(value).isNotNull())
    place = Window.partitionBy("municipality_code").orderBy("year")
    earlier = place.rowsBetween(Window.unboundedPreceding, -1)
    trend = F.avg(value).over(earlier) + F.regr_slope(F.col(value), F.col("year").cast("double")).over(earlier) * (
        F.col("year") - F.avg("year").over(earlier)
    )
    return known.select(
        "municipality_code", "year", F.col(value).alias("known"), F.count(value).over(earlier).alias("_n"),
        trend.alias("trend"), F.lag(value).over(place).alias("last_value"),
    ).where(F.col("_n") >= least_years).drop("_n")


def forecast_errors(made: DataFrame) -> DataFrame:
    """Mean absolute error per year and method, and all errors in percent of
    all known figures (NULL if these add to zero)."""
    methods = F.array(*[F.struct(F.lit(m).alias("method"), F.abs(F.col(m) - F.col("known")).alias("off")) for m in ("trend", "last_value")])
    return (
        made.select("year", "known", F.explode(methods).alias("_m")).select("year", "known", "_m.*")
        .groupBy("year", "method")
        .agg(
            F.count(F.lit(1)).alias("forecasts"),
            F.avg("off").alias("mean_abs_error"),
            (F.try_divide(F.sum("off"), F.sum("known")) * 100).alias("abs_error_pct"),
        )
    )
