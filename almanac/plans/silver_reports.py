"""Reports over silver: the per-name, per-year agriculture value table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import distribution as dist
from almanac.operators import entity_metrics as em
from almanac.operators import gold
from almanac.operators.silver import to_silver
from almanac.plans.reference_sql import GROWTH_CTE, SILVER_CTE
from almanac.sources import read_raw


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_silver(read_raw(spark, data_dir))


def _growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.growth(gold.entity_year(silver(spark, data_dir)))


def entity_year_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value per cleaned municipality name and year (the first gold table)."""
    return gold.entity_year(silver(spark, data_dir))


ENTITY_YEAR_VALUES_SQL = "WITH" + SILVER_CTE + "\nSELECT entity, year, value FROM silver"


def year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of all silver values per year, ordered by year, NULL first."""
    return gold.year_total(silver(spark, data_dir))


YEAR_TOTALS_SQL = (
    "WITH" + SILVER_CTE + "\nSELECT year, sum(value) AS total_value FROM silver "
    "GROUP BY year ORDER BY year ASC NULLS FIRST"
)


def top_entities_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest entities of each year with their rank."""
    return gold.top_entities(gold.entity_year(silver(spark, data_dir)), n=10)


TOP_ENTITIES_PER_YEAR_SQL = "WITH" + SILVER_CTE + """
SELECT entity, year, value, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY value DESC, entity ASC NULLS FIRST) AS INTEGER) AS rank
  FROM silver) WHERE rank <= 10"""


def growth_over_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent growth over each entity's previous observation."""
    return _growth(spark, data_dir)


GROWTH_OVER_PREVIOUS_SQL = "WITH" + GROWTH_CTE + "\nSELECT * FROM growth"


def national_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's percent share of its year's total value."""
    return em.national_share(silver(spark, data_dir))


NATIONAL_SHARE_SQL = "WITH" + SILVER_CTE + """
SELECT s.entity, s.year, s.value, t.total_value, s.value / NULLIF(t.total_value, 0) * 100 AS share_pct
FROM silver s JOIN (SELECT year, sum(value) AS total_value FROM silver GROUP BY year) t
  ON s.year IS NOT DISTINCT FROM t.year"""


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative value of each entity over its years."""
    return em.running_total(silver(spark, data_dir))


RUNNING_TOTAL_SQL = "WITH" + SILVER_CTE + """
SELECT entity, year, value, sum(value) OVER (PARTITION BY entity ORDER BY year ASC NULLS FIRST
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_value FROM silver"""


def moving_average_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-observation moving average per entity."""
    return em.moving_average(silver(spark, data_dir), 3)


MOVING_AVERAGE_3_SQL = "WITH" + SILVER_CTE + """
SELECT entity, year, value,
  avg(value) OVER w AS moving_avg, CAST(count(value) OVER w AS INTEGER) AS n_obs
FROM silver WINDOW w AS (PARTITION BY entity ORDER BY year ASC NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""


def cagr_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound annual growth rate between first and last observed years."""
    return em.cagr(silver(spark, data_dir))


CAGR_PER_ENTITY_SQL = "WITH" + SILVER_CTE + """,
agg AS (
  SELECT entity, min(year) AS first_year, max(year) AS last_year,
         arg_min(value, year) AS first_value, arg_max(value, year) AS last_value,
         count(*) AS years_observed
  FROM silver WHERE year IS NOT NULL GROUP BY entity)
SELECT *, CASE WHEN years_observed >= 2 AND first_value <> 0
  THEN pow(last_value / first_value, 1.0 / (last_year - first_year)) - 1 END AS cagr FROM agg"""


def pivot_years_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entity with its value in each year 2010-2021."""
    return em.pivot_years(silver(spark, data_dir))


PIVOT_YEARS_WIDE_SQL = "WITH" + SILVER_CTE + "\nSELECT entity, " + ", ".join(
    f"max(CASE WHEN year = {y} THEN value END) AS value_{y}" for y in em.YEARS
) + "\nFROM silver WHERE year BETWEEN 2010 AND 2021 GROUP BY entity"


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement of each entity's within-year rank since its previous year."""
    return em.rank_changes(silver(spark, data_dir))


RANK_CHANGES_SQL = "WITH" + SILVER_CTE + """,
ranked AS (SELECT entity, year,
  CAST(row_number() OVER (PARTITION BY year ORDER BY value DESC, entity ASC NULLS FIRST) AS INTEGER) AS rank
  FROM silver),
lagged AS (SELECT *, lag(rank) OVER (PARTITION BY entity ORDER BY year ASC NULLS FIRST) AS prev_rank FROM ranked)
SELECT entity, year, rank, prev_rank, CAST(prev_rank - rank AS INTEGER) AS rank_change
FROM lagged WHERE prev_rank IS NOT NULL"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fastest-growing entities of each year."""
    return em.top_movers(_growth(spark, data_dir), 10)


TOP_MOVERS_SQL = "WITH" + GROWTH_CTE + """
SELECT entity, year, growth_pct, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY growth_pct DESC, entity ASC NULLS FIRST) AS INTEGER) AS rank
  FROM growth WHERE growth_pct IS NOT NULL) WHERE rank <= 10"""


def growth_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each entity's growth."""
    return em.growth_volatility(_growth(spark, data_dir))


GROWTH_VOLATILITY_SQL = "WITH" + GROWTH_CTE + """
SELECT entity, count(growth_pct) AS n, avg(growth_pct) AS mean_growth, stddev_samp(growth_pct) AS std_growth
FROM growth GROUP BY entity"""


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next value of each entity from its least-squares linear trend."""
    return em.trend_forecast(silver(spark, data_dir))


TREND_FORECAST_SQL = "WITH" + SILVER_CTE + """,
agg AS (SELECT entity, count(*) AS n, regr_slope(value, year) AS slope,
  regr_intercept(value, year) AS intercept, max(year) + 1 AS forecast_year
  FROM silver WHERE year IS NOT NULL GROUP BY entity HAVING count(*) >= 3)
SELECT entity, n, slope, CAST(forecast_year AS INTEGER) AS forecast_year,
  intercept + slope * forecast_year AS forecast FROM agg"""


def beta_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do entities that start lower grow faster?  OLS of CAGR on ln(start)."""
    return em.beta_convergence(em.cagr(silver(spark, data_dir)))


def national_total_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of the yearly total over the previous listed year."""
    return em.total_growth(gold.year_total(silver(spark, data_dir)))


NATIONAL_TOTAL_GROWTH_SQL = "WITH" + SILVER_CTE + """,
totals AS (SELECT year, sum(value) AS total_value FROM silver WHERE year IS NOT NULL GROUP BY year),
lagged AS (SELECT *, lag(total_value) OVER (ORDER BY year) AS prev_total FROM totals)
SELECT year, total_value, prev_total, (total_value - prev_total) / NULLIF(prev_total, 0) * 100 AS growth_pct
FROM lagged WHERE prev_total IS NOT NULL"""


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities per year in powers-of-ten value bins."""
    return dist.value_histogram(silver(spark, data_dir))


VALUE_HISTOGRAM_SQL = "WITH" + SILVER_CTE + """
SELECT year, CASE WHEN value > 0 THEN CAST(floor(log10(value)) AS INTEGER) END AS bin, count(*) AS entities
FROM silver GROUP BY ALL"""


def distinct_entities_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct cleaned entities per year."""
    return dist.distinct_entities(silver(spark, data_dir))


DISTINCT_ENTITIES_PER_YEAR_SQL = (
    "WITH" + SILVER_CTE + "\nSELECT year, count(*) AS entities FROM silver GROUP BY year"
)


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cleaned entities per year (HyperLogLog++)."""
    return dist.approx_distinct_entities(read_raw(spark, data_dir))


def approx_year_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of entity values per year."""
    return dist.approx_quartiles(silver(spark, data_dir))


def year_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minimum, quartiles, median and maximum per year."""
    return dist.exact_quartiles(silver(spark, data_dir))


YEAR_QUARTILES_SQL = "WITH" + SILVER_CTE + """
SELECT year, count(*) AS n, min(value) AS min, quantile_cont(value, 0.25) AS q1,
  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM silver GROUP BY year"""


def concentration_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten share, Herfindahl index and Gini coefficient per year."""
    return dist.concentration(silver(spark, data_dir))


CONCENTRATION_PER_YEAR_SQL = "WITH" + SILVER_CTE + """,
ordered AS (SELECT year, value,
  row_number() OVER (PARTITION BY year ORDER BY value) AS i,
  row_number() OVER (PARTITION BY year ORDER BY value DESC, entity ASC NULLS FIRST) AS r,
  count(*) OVER (PARTITION BY year) AS n FROM silver)
SELECT year, count(*) AS entities, sum(value) AS total_value,
  CASE WHEN sum(value) <> 0 THEN sum(CASE WHEN r <= 10 THEN value END) / sum(value) END AS top10_share,
  CASE WHEN sum(value) <> 0 THEN sum(value * value) / (sum(value) * sum(value)) END AS hhi,
  CASE WHEN sum(value) <> 0 THEN sum((2 * i - n - 1) * value) / (count(*) * sum(value)) END AS gini
FROM ordered GROUP BY year"""


def percentile_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile position of each entity's value within its year."""
    return dist.percentile_in_year(silver(spark, data_dir))


PERCENTILE_IN_YEAR_SQL = "WITH" + SILVER_CTE + """
SELECT entity, year, value,
  CASE WHEN count(*) OVER (PARTITION BY year) = 1 THEN 0.0
       ELSE (rank() OVER (PARTITION BY year ORDER BY value) - 1) / (count(*) OVER (PARTITION BY year) - 1) END AS pct_rank
FROM silver"""


def growth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth figures far from their year's median by a robust z-score."""
    return dist.growth_outliers(_growth(spark, data_dir))


GROWTH_OUTLIERS_SQL = "WITH" + GROWTH_CTE + """,
g AS (SELECT entity, year, growth_pct FROM growth WHERE growth_pct IS NOT NULL),
m AS (SELECT year, median(growth_pct) AS med FROM g GROUP BY year),
d AS (SELECT g.*, m.med, abs(g.growth_pct - m.med) AS dev FROM g JOIN m ON g.year IS NOT DISTINCT FROM m.year),
mad AS (SELECT year, median(dev) AS mad FROM d GROUP BY year),
z AS (SELECT d.entity, d.year, d.growth_pct, d.med,
  CASE WHEN mad.mad <> 0 THEN (d.growth_pct - d.med) / (1.4826 * mad.mad) END AS robust_z
  FROM d JOIN mad ON d.year IS NOT DISTINCT FROM mad.year)
SELECT * FROM z WHERE abs(robust_z) > 5"""
