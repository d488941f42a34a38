"""Analyses of places: forecasts, inequality, repaired figures and peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import forecasts, inequality, neighbours, repairs
from almanac.operators.panel import current_panel
from almanac.operators.place_metrics import SECTORS, sector_mix
from almanac.plans.panel_reports import POPULATION_LATEST_SQL, panel, population_latest
from almanac.plans.reference_sql import FIGURES, TIE_BREAK_SQL, figure_sql, panel_cte, year_sql
from almanac.sources import read_raw, read_table
from almanac.sources.tables import RAW_FIGURES


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far linear trends and last values would have been off, per year."""
    return forecasts.forecast_errors(forecasts.forecasts(panel(spark, data_dir, ["gdp_value"])))


FORECAST_BACKTEST_SQL = "WITH" + panel_cte(["gdp_value"]) + """,
known AS (SELECT municipality_code, year, gdp_value FROM panel WHERE gdp_value IS NOT NULL),
made AS (
  SELECT a.municipality_code, a.year, any_value(a.gdp_value) AS known,
    avg(b.gdp_value) + regr_slope(b.gdp_value, b.year) * (a.year - avg(b.year)) AS trend,
    arg_max(b.gdp_value, b.year) AS last_value
  FROM known a JOIN known b ON a.municipality_code = b.municipality_code AND b.year < a.year
  GROUP BY a.municipality_code, a.year HAVING count(*) >= 3),
errors AS (SELECT year, 'trend' AS method, known, abs(trend - known) AS off FROM made
  UNION ALL SELECT year, 'last_value', known, abs(last_value - known) FROM made)
SELECT year, method, count(*) AS forecasts, avg(off) AS mean_abs_error,
  sum(off) / NULLIF(sum(known), 0) * 100 AS abs_error_pct
FROM errors GROUP BY year, method"""


def inequality_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unequal GDP per inhabitant is each year, and between which groups."""
    return inequality.inequality_decomposition(
        panel(spark, data_dir, ["gdp_value", "state"]),
        population_latest(spark, data_dir),
        read_table(spark, data_dir, "states"),
    )


INEQUALITY_DECOMPOSITION_SQL = "WITH" + panel_cte(["gdp_value", "state"]) + ",\npop AS (" + POPULATION_LATEST_SQL + """),
used AS (SELECT p.year, s.region_code, s.state_code, p.municipality_code,
    p.gdp_value / sum(p.gdp_value) OVER (PARTITION BY p.year) AS g,
    pop.population / sum(pop.population) OVER (PARTITION BY p.year) AS p
  FROM panel p JOIN states s ON upper(trim(p.state, ' ')) = s.state_abbr
  JOIN pop ON pop.municipality_code = p.municipality_code AND pop.year = p.year
  WHERE p.gdp_value > 0 AND pop.population > 0),
s AS (SELECT year, state_code, sum(g) AS g, sum(p) AS p FROM used GROUP BY year, state_code),
r AS (SELECT year, region_code, sum(g) AS g, sum(p) AS p FROM used GROUP BY year, region_code),
t AS (SELECT year, count(*) AS places, sum(g * ln(g / p)) AS t FROM used GROUP BY year),
ts AS (SELECT year, sum(g * ln(g / p)) AS t FROM s GROUP BY year),
tr AS (SELECT year, sum(g * ln(g / p)) AS t FROM r GROUP BY year)
SELECT year, places, t.t AS theil, tr.t AS between_regions, ts.t - tr.t AS between_states, t.t - ts.t AS within_states
FROM t JOIN ts USING (year) JOIN tr USING (year)"""


def repaired_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current figures, with those recovered that plain reading loses."""
    as_text = current_panel(read_raw(spark, data_dir), read_table(spark, data_dir, "source_files"), RAW_FIGURES, figures_as_double=False)
    return repairs.repaired_accounts(as_text)


def _written_sql(c: str) -> str:
    text = f"trim({c}, ' ')"
    return f"""coalesce({figure_sql(c)},
    CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+,000') THEN CAST(replace({text}, ',000', '') AS DOUBLE) / 1000
         WHEN regexp_full_match({text}, '[+-]?[0-9]+,[0-9]+') THEN CAST(replace({text}, ',', '.') AS DOUBLE) END)"""


_PARTS = [c for c in FIGURES if c != "gdp_value"]


def _solved_sql(c: str) -> str:
    others = [p for p in _PARTS if p != c]
    total = " + ".join(f"coalesce({p}, 0)" for p in others)
    return f"round({total if c == 'gdp_value' else f'gdp_value - ({total})'}, 3)"


REPAIRED_ACCOUNTS_SQL = f"""WITH keyed AS (
  SELECT r.*, {year_sql('r.year')} AS year_int, f.arrived_at FROM accounts_raw r LEFT JOIN source_files f USING (file_id)),
latest AS (SELECT *, row_number() OVER (PARTITION BY municipality_code, year_int
    ORDER BY arrived_at DESC NULLS LAST, file_id DESC{TIE_BREAK_SQL}) AS rn
  FROM keyed WHERE municipality_code IS NOT NULL AND year_int IS NOT NULL),
texts AS (SELECT municipality_code, year_int AS year,
  {", ".join(f"{figure_sql(c)} AS plain_{c}, {_written_sql(c)} AS {c}" for c in FIGURES)} FROM latest WHERE rn = 1),
counted AS (SELECT *, {" + ".join(f"({c} IS NULL)::INT" for c in FIGURES)} AS missing FROM texts),
solved AS (SELECT municipality_code, year, {", ".join(f"plain_{c}" for c in FIGURES)},
  {", ".join(f"coalesce({c}, CASE WHEN missing = 1 THEN {_solved_sql(c)} END) AS {c}" for c in FIGURES)} FROM counted)
SELECT municipality_code, year, {", ".join(FIGURES)},
  list_filter([{", ".join(f"CASE WHEN plain_{c} IS NULL AND {c} IS NOT NULL THEN '{c}' END" for c in sorted(FIGURES))}],
    lambda x: x IS NOT NULL) AS repaired
FROM solved"""


def peer_municipalities(spark: SparkSession, data_dir: str, year: int = 2021, k: int = 5) -> DataFrame:
    """The places with the most similar sector shares, for each place."""
    shares = [f"{s}_share" for s in SECTORS]
    mix = sector_mix(panel(spark, data_dir, [f"{s}_value" for s in SECTORS]).where(F.col("year") == year))
    return neighbours.nearest_places(mix.where(F.col(shares[0]).isNotNull()), shares, k)
