"""Quality reports on raw rows and delivered files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import headers, profile, quality
from almanac.plans.reference_sql import figure_sql
from almanac.sources import read_raw, read_table, write_lake_table
from almanac.storage import run_folder

LOG = logging.getLogger("almanac.quality")

RAW_COLS = (
    "file_id, year, state, municipality_code, municipality_name, agro_value, industry_value, "
    "services_value, public_admin_value, taxes_value, gdp_value, top_activity"
)
FIGURES = ["agro_value", "industry_value", "services_value", "public_admin_value", "taxes_value", "gdp_value"]


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_files")


def figure_parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw figure column's texts read as numbers."""
    return quality.figure_parse_summary(read_raw(spark, data_dir))


FIGURE_PARSE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CASE WHEN {c} IS NULL THEN 'null'
  WHEN {figure_sql(c)} IS NULL THEN 'unreadable' WHEN {figure_sql(c)} < 0 THEN 'negative'
  WHEN {figure_sql(c)} = 0 THEN 'zero' ELSE 'positive' END AS outcome, count(*) AS rows
FROM accounts_raw GROUP BY ALL"""
    for c in FIGURES
)


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows the silver step drops, with the reason.

    The rejected rows are written to the run's quarantine table (replacing
    earlier content), the rows per reason are logged, and the table is
    returned as read back."""
    rejected = quality.rejected_rows(read_raw(spark, data_dir))
    path = run_folder(spark, "quarantine/accounts_raw", data_dir)
    write_lake_table(rejected, path)
    stored = spark.read.parquet(path)
    for r in quality.reason_counts(stored).collect():
        LOG.info("quarantined %d rows: %s", r.rows, r.reason)
    return stored.select(*rejected.columns)


REJECT_REASONS_SQL = f"""
SELECT {RAW_COLS}, CASE WHEN agro_value IS NULL THEN 'value_null'
  WHEN {figure_sql('agro_value')} IS NULL THEN 'value_unreadable' ELSE 'value_negative' END AS reason
FROM accounts_raw WHERE agro_value IS NULL OR {figure_sql('agro_value')} IS NULL OR {figure_sql('agro_value')} < 0"""


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines written more than once within the same file."""
    return quality.exact_duplicate_lines(read_raw(spark, data_dir))


EXACT_DUPLICATE_LINES_SQL = f"""
SELECT {RAW_COLS}, count(*) AS copies FROM accounts_raw GROUP BY ALL HAVING count(*) >= 2"""


def file_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared record counts against arrived lines."""
    return quality.file_row_count_check(read_raw(spark, data_dir), _files(spark, data_dir))


FILE_ROW_COUNT_CHECK_SQL = f"""
WITH l AS (SELECT {RAW_COLS}, count(*) AS c FROM accounts_raw GROUP BY ALL),
p AS (SELECT file_id, sum(c) AS actual_rows, count(*) AS distinct_rows FROM l GROUP BY file_id),
j AS (SELECT f.file_id, f.declared_rows, CAST(coalesce(p.actual_rows, 0) AS BIGINT) AS actual_rows,
  CAST(coalesce(p.distinct_rows, 0) AS BIGINT) AS distinct_rows FROM source_files f LEFT JOIN p USING (file_id))
SELECT *, CASE WHEN declared_rows IS NULL THEN 'undeclared' WHEN declared_rows = actual_rows THEN 'ok'
  WHEN declared_rows = distinct_rows THEN 'repeated_lines' ELSE 'mismatch' END AS status FROM j"""


def duplicate_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files whose contents repeat an earlier file exactly."""
    return quality.duplicate_files(read_raw(spark, data_dir), _files(spark, data_dir))


def gdp_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose GDP is not the sectors plus taxes."""
    return quality.gdp_identity_check(read_raw(spark, data_dir))


GDP_IDENTITY_CHECK_SQL = f"""
WITH v AS (SELECT file_id, municipality_code, year, {figure_sql('gdp_value')} AS gdp,
  {figure_sql('agro_value')} + {figure_sql('industry_value')} + {figure_sql('services_value')}
  + {figure_sql('public_admin_value')} + {figure_sql('taxes_value')} AS sum_parts FROM accounts_raw)
SELECT *, gdp - sum_parts AS difference FROM v
WHERE gdp IS NOT NULL AND sum_parts IS NOT NULL AND abs(gdp - sum_parts) > greatest(0.01, 0.001 * abs(gdp))"""


def benford_first_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading-digit distribution of each raw figure column."""
    return quality.benford(read_raw(spark, data_dir))


BENFORD_FIRST_DIGIT_SQL = "WITH " + ",\n".join(
    f"""d_{c} AS (SELECT '{c}' AS column_name,
  CASE WHEN {figure_sql(c)} > 0 THEN CAST(regexp_extract(regexp_replace(trim({c}, ' '), '[eE].*$', ''), '[1-9]') AS INTEGER) END AS digit
  FROM accounts_raw)"""
    for c in FIGURES
) + """,
d AS (""" + " UNION ALL ".join(f"SELECT * FROM d_{c}" for c in FIGURES) + """),
pos AS (SELECT column_name, count(digit) AS n FROM d GROUP BY column_name),
grid AS (SELECT column_name, CAST(g.digit AS INTEGER) AS digit FROM pos, range(1, 10) g(digit))
SELECT grid.column_name, grid.digit, count(d.digit) AS rows,
  CAST(count(d.digit) AS DOUBLE) / NULLIF(max(pos.n), 0) AS share, log10(1 + 1.0 / grid.digit) AS expected
FROM grid JOIN pos USING (column_name) LEFT JOIN d ON d.column_name = grid.column_name AND d.digit = grid.digit
GROUP BY grid.column_name, grid.digit"""


def clean_entity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw name spelling with its cleaned entity and row count."""
    return quality.clean_entity_names(read_raw(spark, data_dir))


CLEAN_ENTITY_NAMES_SQL = """
SELECT municipality_name AS raw_name, upper(trim(municipality_name, ' ')) AS entity, count(*) AS rows
FROM accounts_raw GROUP BY municipality_name"""


def approx_heavy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned names carried by more than 0.1% of raw rows."""
    return quality.heavy_names(read_raw(spark, data_dir), 0.001)


def header_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file's header cells as column names, with collisions."""
    return headers.header_cells(_files(spark, data_dir))


HEADER_NORMALISATION_SQL = """
WITH c AS (SELECT file_id, CAST(generate_subscripts(raw_headers, 1) AS INTEGER) AS position,
  unnest(raw_headers) AS raw_header FROM source_files),
n AS (SELECT *, replace(replace(lower(trim(raw_header)), ' ', '_'), ',', '') AS normalised_name FROM c)
SELECT file_id, position, raw_header, normalised_name,
  count(*) OVER (PARTITION BY file_id, normalised_name) > 1 AS collides FROM n"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unexpected columns per delivered file."""
    return headers.schema_drift(_files(spark, data_dir))


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table's first five rows, unchanged, in its own column order;
    the column names are logged in that order."""
    names, rows = profile.preview(read_raw(spark, data_dir), 5)
    LOG.info("columns: %s", ", ".join(names))
    return rows


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, minimum and maximum of every raw column."""
    return profile.profile(read_raw(spark, data_dir))


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {i + 1} AS position, count(*) AS row_count, count(*) - count({c}) AS null_count,
  CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value FROM accounts_raw"""
    for i, c in enumerate(RAW_COLS.split(", "))
)
