"""Reports over the current panel (latest revision per place and year)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import place_metrics as pm
from almanac.operators.panel import current_panel
from almanac.plans.reference_sql import PANEL_CTE, TIE_BREAK_SQL, figure_sql, panel_cte, year_sql
from almanac.sources import read_raw, read_table

STATE_JOIN = """
stated AS (SELECT p.*, s.state_code, s.region_code FROM panel p
  LEFT JOIN states s ON upper(trim(p.state, ' ')) = s.state_abbr)"""


SECTOR_COLUMNS = ["agro_value", "industry_value", "services_value", "public_admin_value"]


def panel(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The current panel with only the value columns a report uses."""
    return current_panel(read_raw(spark, data_dir), read_table(spark, data_dir, "source_files"), columns)


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "states")


def latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per municipality code and year across vintages and
    re-sent files."""
    return panel(spark, data_dir)


LATEST_REVISION_SQL = "WITH" + PANEL_CTE + "\nSELECT * FROM panel"


def sector_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each producing sector in each place's value added."""
    return pm.sector_mix(panel(spark, data_dir, ["agro_value", "industry_value", "services_value", "public_admin_value"]))


SECTOR_MIX_SQL = "WITH" + panel_cte(["agro_value", "industry_value", "services_value", "public_admin_value"]) + """,
m AS (SELECT *, agro_value + industry_value + services_value + public_admin_value AS va_total,
  (agro_value >= 0 AND industry_value >= 0 AND services_value >= 0 AND public_admin_value >= 0
   AND agro_value + industry_value + services_value + public_admin_value <> 0) AS ok FROM panel)
SELECT municipality_code, year, va_total,
  CASE WHEN ok THEN agro_value / va_total END AS agro_share,
  CASE WHEN ok THEN industry_value / va_total END AS industry_share,
  CASE WHEN ok THEN services_value / va_total END AS services_share,
  CASE WHEN ok THEN public_admin_value / va_total END AS public_admin_share
FROM m"""


def calendar_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP growth of each place against exactly the previous calendar year."""
    return pm.calendar_yoy(panel(spark, data_dir, ["gdp_value"]))


CALENDAR_YOY_GROWTH_SQL = "WITH" + panel_cte(["gdp_value"]) + """
SELECT a.municipality_code, a.year, a.gdp_value AS gdp, b.gdp_value AS prev_gdp,
  (a.gdp_value - b.gdp_value) / NULLIF(b.gdp_value, 0) * 100 AS growth_pct
FROM panel a JOIN panel b ON a.municipality_code = b.municipality_code AND b.year = a.year - 1
WHERE a.gdp_value IS NOT NULL AND b.gdp_value IS NOT NULL"""


def state_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP and agriculture totals per state and year."""
    return pm.state_year_totals(panel(spark, data_dir, ["state", "gdp_value", "agro_value"]), _states(spark, data_dir))


STATE_YEAR_TOTALS_SQL = "WITH" + panel_cte(["state", "gdp_value", "agro_value"]) + "," + STATE_JOIN + """
SELECT state_code, year, count(*) AS places, sum(gdp_value) AS gdp_total, sum(agro_value) AS agro_total
FROM stated GROUP BY state_code, year"""


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP per year at national, region and state level."""
    return pm.region_rollup(panel(spark, data_dir, ["state", "gdp_value"]), _states(spark, data_dir))


REGION_ROLLUP_SQL = "WITH" + panel_cte(["state", "gdp_value"]) + "," + STATE_JOIN + """
SELECT 'nation' AS level, CAST(NULL AS INTEGER) AS region_code, CAST(NULL AS INTEGER) AS state_code, year,
  count(*) AS places, sum(gdp_value) AS gdp_total FROM stated GROUP BY year
UNION ALL
SELECT 'region', region_code, CAST(NULL AS INTEGER), year, count(*), sum(gdp_value)
FROM stated WHERE state_code IS NOT NULL GROUP BY region_code, year
UNION ALL
SELECT 'state', region_code, state_code, year, count(*), sum(gdp_value)
FROM stated WHERE state_code IS NOT NULL GROUP BY region_code, state_code, year"""


def state_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place with the largest GDP in each state and year."""
    return pm.state_leader(panel(spark, data_dir, ["state", "gdp_value"]), _states(spark, data_dir))


STATE_LEADER_SQL = "WITH" + panel_cte(["state", "gdp_value"]) + "," + STATE_JOIN + """,
r AS (SELECT state_code, year, municipality_code, gdp_value,
  row_number() OVER (PARTITION BY state_code, year ORDER BY gdp_value DESC, municipality_code) AS rn,
  sum(gdp_value) OVER (PARTITION BY state_code, year) AS t
  FROM stated WHERE gdp_value IS NOT NULL)
SELECT state_code, year, municipality_code, gdp_value AS gdp, gdp_value / NULLIF(t, 0) AS share
FROM r WHERE rn = 1"""


def growth_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's contribution in points to national GDP growth."""
    return pm.growth_contribution(panel(spark, data_dir, ["gdp_value"]))


GROWTH_CONTRIBUTION_SQL = "WITH" + panel_cte(["gdp_value"]) + """,
nat AS (SELECT year, sum(gdp_value) AS national FROM panel GROUP BY year)
SELECT a.municipality_code, a.year, (a.gdp_value - b.gdp_value) / NULLIF(n.national, 0) * 100 AS contribution_pp
FROM panel a JOIN panel b ON a.municipality_code = b.municipality_code AND b.year = a.year - 1
LEFT JOIN nat n ON n.year = a.year - 1
WHERE a.gdp_value IS NOT NULL AND b.gdp_value IS NOT NULL"""


def sector_growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contribution of each sector and of taxes to national GDP growth."""
    return pm.sector_growth_decomposition(panel(spark, data_dir, [*SECTOR_COLUMNS, "taxes_value", "gdp_value"]))


SECTOR_GROWTH_DECOMPOSITION_SQL = "WITH" + panel_cte([*SECTOR_COLUMNS, "taxes_value", "gdp_value"]) + """,
s AS (SELECT year, sum(agro_value) AS agro, sum(industry_value) AS industry, sum(services_value) AS services,
  sum(public_admin_value) AS public_admin, sum(taxes_value) AS taxes, sum(gdp_value) AS t FROM panel GROUP BY year),
l AS (SELECT c.year, k.component, k.cur, k.prev, p.t AS pt FROM s c JOIN s p ON p.year = c.year - 1,
  LATERAL (VALUES ('agro', c.agro, p.agro), ('industry', c.industry, p.industry), ('services', c.services, p.services),
    ('public_admin', c.public_admin, p.public_admin), ('taxes', c.taxes, p.taxes)) k(component, cur, prev))
SELECT year, component, (cur - prev) / NULLIF(pt, 0) * 100 AS contribution_pp FROM l"""


def location_quotient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local sector share over national sector share."""
    return pm.location_quotient(panel(spark, data_dir, SECTOR_COLUMNS))


LOCATION_QUOTIENT_SQL = "WITH" + panel_cte(SECTOR_COLUMNS) + """,
v AS (SELECT municipality_code, year, agro_value AS agro, industry_value AS industry, services_value AS services,
  public_admin_value AS public_admin, agro_value + industry_value + services_value + public_admin_value AS tot
  FROM panel WHERE agro_value >= 0 AND industry_value >= 0 AND services_value >= 0 AND public_admin_value >= 0),
n AS (SELECT year, sum(agro) AS agro, sum(industry) AS industry, sum(services) AS services,
  sum(public_admin) AS public_admin, sum(tot) AS tot FROM v GROUP BY year),
l AS (SELECT v.municipality_code, v.year, k.sector, k.s, v.tot, k.ns, n.tot AS ntot FROM v JOIN n USING (year),
  LATERAL (VALUES ('agro', v.agro, n.agro), ('industry', v.industry, n.industry), ('services', v.services, n.services),
    ('public_admin', v.public_admin, n.public_admin)) k(sector, s, ns))
SELECT municipality_code, year, sector, (s / NULLIF(tot, 0)) / NULLIF(ns / NULLIF(ntot, 0), 0) AS lq FROM l"""


def shift_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift-share decomposition of state sector change 2010 -> 2021."""
    return pm.shift_share(panel(spark, data_dir, ["state", *SECTOR_COLUMNS]), _states(spark, data_dir))


SHIFT_SHARE_SQL = "WITH" + panel_cte(["state", *SECTOR_COLUMNS]) + """,
m AS (SELECT p.*, s.state_code FROM panel p JOIN states s ON upper(trim(p.state, ' ')) = s.state_abbr
  WHERE p.year IN (2010, 2021)),
l AS (SELECT state_code, year, k.sector, k.v FROM m,
  LATERAL (VALUES ('agro', agro_value), ('industry', industry_value), ('services', services_value),
    ('public_admin', public_admin_value)) k(sector, v) WHERE k.v >= 0),
e AS (SELECT state_code, sector, coalesce(sum(CASE WHEN year = 2010 THEN v END), 0) AS base_value,
  coalesce(sum(CASE WHEN year = 2021 THEN v END), 0) AS end_value FROM l GROUP BY state_code, sector),
si AS (SELECT sector, sum(base_value) AS sb, sum(end_value) AS se FROM e GROUP BY sector),
t AS (SELECT sum(base_value) AS tb, sum(end_value) AS te FROM e),
r AS (SELECT e.*, CASE WHEN t.tb <> 0 THEN t.te / t.tb - 1 END AS g,
  CASE WHEN si.sb <> 0 THEN si.se / si.sb - 1 END AS gi,
  CASE WHEN e.base_value <> 0 THEN e.end_value / e.base_value - 1 END AS gsi
  FROM e JOIN si USING (sector), t)
SELECT state_code, sector, base_value, end_value,
  CASE WHEN base_value = 0 THEN 0 ELSE base_value * g END AS national,
  CASE WHEN base_value = 0 THEN 0 ELSE base_value * (gi - g) END AS mix,
  CASE WHEN base_value = 0 THEN end_value ELSE base_value * (gsi - gi) END AS competitive FROM r"""


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A complete place-by-year grid 2010-2021 with reported GDP."""
    return pm.dense_panel(read_table(spark, data_dir, "places"), panel(spark, data_dir, ["gdp_value"]))


DENSE_PANEL_SQL = "WITH" + panel_cte(["gdp_value"]) + """
SELECT p.municipality_code, CAST(y.year AS INTEGER) AS year, pn.gdp_value AS gdp, pn.year IS NOT NULL AS reported,
  (p.created_year IS NULL OR y.year >= p.created_year) AS "exists"
FROM places p CROSS JOIN range(2010, 2022) y(year)
LEFT JOIN panel pn ON pn.municipality_code = p.municipality_code AND pn.year = y.year"""


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place-years the register expects but no delivered file reports."""
    return pm.panel_gaps(read_table(spark, data_dir, "places"), panel(spark, data_dir, []))


PANEL_GAPS_SQL = "WITH" + panel_cte([]) + """
SELECT p.municipality_code, CAST(y.year AS INTEGER) AS year
FROM places p CROSS JOIN range(2010, 2022) y(year)
WHERE y.year >= greatest(2010, coalesce(p.created_year, 2010))
  AND NOT EXISTS (SELECT 1 FROM panel pn WHERE pn.municipality_code = p.municipality_code AND pn.year = y.year)"""


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear interpolation of GDP for years missing inside a place's span."""
    return pm.gap_interpolation(panel(spark, data_dir, ["gdp_value"]))


GAP_INTERPOLATION_SQL = "WITH" + panel_cte(["gdp_value"]) + """,
r AS (SELECT municipality_code, year, gdp_value AS gdp FROM panel WHERE gdp_value IS NOT NULL),
n AS (SELECT *, lead(year) OVER w AS ny, lead(gdp) OVER w AS ng FROM r
  WINDOW w AS (PARTITION BY municipality_code ORDER BY year))
SELECT municipality_code, year, gdp, false AS imputed FROM n
UNION ALL
SELECT municipality_code, CAST(k.year AS INTEGER), gdp + (ng - gdp) * (k.year - n.year) / (ny - n.year), true
FROM n, range(n.year + 1, n.ny) k(year) WHERE ny - n.year > 1"""


def population_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current population estimate per municipality and year."""
    return pm.population_latest(read_table(spark, data_dir, "population_estimates"))


POPULATION_LATEST_SQL = """
SELECT municipality_code, year, population, vintage, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY municipality_code, year ORDER BY vintage DESC, published_at DESC) AS rn
  FROM population_estimates) WHERE rn = 1"""


def per_capita_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP per inhabitant using the latest population estimate."""
    pop = pm.population_latest(read_table(spark, data_dir, "population_estimates"))
    return pm.per_capita(panel(spark, data_dir, ["gdp_value"]), pop)


PER_CAPITA_VALUES_SQL = "WITH" + panel_cte(["gdp_value"]) + ",\npop AS (" + POPULATION_LATEST_SQL + """)
SELECT p.municipality_code, p.year, p.gdp_value AS gdp, pop.population,
  p.gdp_value * 1000 / NULLIF(pop.population, 0) AS gdp_per_capita
FROM panel p LEFT JOIN pop USING (municipality_code, year)"""


def real_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP at constant prices and real growth against the previous year."""
    return pm.real_growth(panel(spark, data_dir, ["gdp_value"]), read_table(spark, data_dir, "deflators"))


REAL_GROWTH_SQL = "WITH" + panel_cte(["gdp_value"]) + """,
r AS (SELECT p.municipality_code, p.year, p.gdp_value AS gdp, p.gdp_value * 100 / NULLIF(d.price_index, 0) AS gdp_real
  FROM panel p LEFT JOIN deflators d USING (year))
SELECT a.municipality_code, a.year, a.gdp, a.gdp_real,
  CASE WHEN b.gdp_real IS NOT NULL AND b.gdp_real <> 0 THEN (a.gdp_real - b.gdp_real) / b.gdp_real * 100 END AS real_growth_pct
FROM r a LEFT JOIN r b ON a.municipality_code = b.municipality_code AND b.year = a.year - 1"""


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of the current panel."""
    return pm.stratified_sample(panel(spark, data_dir, ["state", "gdp_value"]), 0.01)


def silver_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agriculture value per municipality code and year (homonyms apart)."""
    return pm.silver_by_code(panel(spark, data_dir, ["municipality_name", "agro_value"]))


SILVER_BY_CODE_SQL = "WITH" + panel_cte(["municipality_name", "agro_value"]) + """
SELECT municipality_code, year, upper(trim(municipality_name, ' ')) AS entity, agro_value AS value
FROM panel WHERE agro_value >= 0"""


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How revisions and re-sent files moved each year's GDP total."""
    raw, files = read_raw(spark, data_dir), read_table(spark, data_dir, "source_files")
    return pm.revision_impact(pm.first_releases(raw, files), current_panel(raw, files, ["gdp_value"]))


REVISION_IMPACT_SQL = "WITH" + panel_cte(["gdp_value"]) + f""",
k AS (
  SELECT r.*, {year_sql('r.year')} AS year_int, f.arrived_at
  FROM accounts_raw r LEFT JOIN source_files f USING (file_id)),
o AS (SELECT municipality_code, year_int AS year, {figure_sql('gdp_value')} AS gdp,
  row_number() OVER (PARTITION BY municipality_code, year_int
    ORDER BY arrived_at ASC NULLS FIRST, file_id ASC{TIE_BREAK_SQL}) AS rn
  FROM k WHERE municipality_code IS NOT NULL AND year_int IS NOT NULL),
p AS (SELECT o.municipality_code, o.year, o.gdp AS f, panel.gdp_value AS c
  FROM o JOIN panel ON panel.municipality_code = o.municipality_code AND panel.year = o.year WHERE o.rn = 1)
SELECT year, count(*) AS place_years, count(*) FILTER (WHERE f IS DISTINCT FROM c) AS revised,
  sum(f) AS first_total, sum(c) AS current_total, (sum(c) - sum(f)) / NULLIF(sum(f), 0) * 100 AS revision_pct
FROM p GROUP BY year"""


def state_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP growth of each state against the previous calendar year."""
    totals = pm.state_year_totals(panel(spark, data_dir, ["state", "gdp_value", "agro_value"]), _states(spark, data_dir))
    return pm.state_year_growth(totals)


STATE_YEAR_GROWTH_SQL = "WITH" + panel_cte(["state", "gdp_value", "agro_value"]) + "," + STATE_JOIN + """,
t AS (SELECT state_code, year, sum(gdp_value) AS gdp FROM stated GROUP BY state_code, year)
SELECT a.state_code, a.year, a.gdp, b.gdp AS prev_gdp, (a.gdp - b.gdp) / NULLIF(b.gdp, 0) * 100 AS growth_pct
FROM t a JOIN t b ON a.state_code IS NOT DISTINCT FROM b.state_code AND b.year = a.year - 1
WHERE a.gdp IS NOT NULL AND b.gdp IS NOT NULL"""
