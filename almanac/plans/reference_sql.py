"""Shared pieces of the DuckDB statements that restate the jobs' results.

Each job module keeps, next to its job, a ``*_SQL`` constant: a statement over
views named like the landing tables that returns what the job returns.  The
test-suite runs both and compares.  The pieces below spell the cleaning rules
once: DuckDB's ``trim(x, ' ')`` removes only U+0020, like Spark's ``trim``.
"""

YEAR_SQL = r"""CASE WHEN regexp_full_match(regexp_replace(trim({c}, ' '), '\.[0-9]*$', ''), '[+-]?[0-9]+')
  THEN try_cast(regexp_replace(trim({c}, ' '), '\.[0-9]*$', '') AS INTEGER) END"""

FIGURE_SQL = r"""CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  THEN try_cast(trim({c}, ' ') AS DOUBLE) END"""


def year_sql(c: str) -> str:
    return YEAR_SQL.format(c=c)


def figure_sql(c: str) -> str:
    return FIGURE_SQL.format(c=c)


SILVER_CTE = f"""
cleaned AS (
  SELECT upper(trim(municipality_name, ' ')) AS entity,
         {year_sql('year')} AS year,
         {figure_sql('agro_value')} AS value
  FROM accounts_raw
),
silver AS (
  SELECT entity, year, sum(value) AS value FROM cleaned WHERE value >= 0 GROUP BY entity, year
)"""

GROWTH_CTE = SILVER_CTE + """,
lagged AS (
  SELECT entity, year, value,
         lag(value) OVER (PARTITION BY entity ORDER BY year ASC NULLS FIRST) AS prev_value
  FROM silver
),
growth AS (
  SELECT entity, year, value, prev_value,
         (value - prev_value) / NULLIF(prev_value, 0) * 100 AS growth_pct
  FROM lagged WHERE prev_value IS NOT NULL
)"""

VALUE_COLUMNS = [
    "state", "municipality_name", "agro_value", "industry_value", "services_value",
    "public_admin_value", "taxes_value", "gdp_value", "top_activity",
]
FIGURES = VALUE_COLUMNS[2:8]


TIE_BREAK = [
    "gdp_value", "agro_value", "state", "industry_value", "services_value", "public_admin_value", "taxes_value",
    "municipality_name", "top_activity",
]
TIE_BREAK_SQL = "".join(f", {c} ASC NULLS FIRST" for c in TIE_BREAK)


def panel_cte(columns: list[str] | None = None) -> str:
    """The current panel restricted to ``columns``, ties broken on all values."""
    used = VALUE_COLUMNS if columns is None else [c for c in VALUE_COLUMNS if c in columns]
    values = ",\n         ".join(f"{figure_sql(c)} AS {c}" if c in FIGURES else c for c in used)
    values = (",\n         " + values) if values else ""
    return f"""
keyed AS (
  SELECT r.*, {year_sql('r.year')} AS year_int, f.arrived_at, f.vintage
  FROM accounts_raw r LEFT JOIN source_files f USING (file_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY municipality_code, year_int
                               ORDER BY arrived_at DESC NULLS LAST, file_id DESC{TIE_BREAK_SQL}) AS rn
  FROM keyed WHERE municipality_code IS NOT NULL AND year_int IS NOT NULL
),
panel AS (
  SELECT municipality_code, year_int AS year, file_id, vintage{values}
  FROM ranked WHERE rn = 1
)"""


PANEL_CTE = panel_cte()
