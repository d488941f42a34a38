"""Taking deliveries that were sent twice back out of silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from almanac.operators.quality import duplicate_files
from almanac.operators.silver import SILVER_COLUMNS, cleaned_rows, kept_by_value
from almanac.plans.incremental import among
from almanac.plans.medallion import Lake, build_silver
from almanac.plans.reference_sql import figure_sql, year_sql
from almanac.sources import read_raw, read_table, write_lake_table
from almanac.sources.tables import RAW_COLUMNS
from almanac.storage import fresh_folder, small_side, stored

WITHDRAWN_FILES = "silver/withdrawn_files"


def withdrawn_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """``file_id, original_file_id`` of every file taken out of silver so far."""
    try:
        return lake.read(spark, lake.path(WITHDRAWN_FILES))
    except AnalysisException:
        return spark.createDataFrame([], "file_id bigint, original_file_id bigint")


def withdraw_resent(spark: SparkSession, raw: DataFrame, files: DataFrame, lake: Lake) -> DataFrame:
    """Take the rows of files that repeat an earlier one out of the lake's
    silver table, and return the figures that they had inflated.

    Only entities and years in those files are summed again; all other silver
    rows are carried over.  The files are recorded with their originals once
    silver is replaced, and a recorded file is not withdrawn again, so a second
    run changes nothing and a run that broke can be repeated."""
    known = withdrawn_files(spark, lake)
    new = small_side(duplicate_files(raw, files).join(known, "file_id", "left_anti").select("file_id", "original_file_id"))
    out = small_side(known.select("file_id").union(new.select("file_id")))
    rows = kept_by_value(cleaned_rows(raw.where(F.col("agro_value").isNotNull()), extra_keys=["file_id"]))
    touched = small_side(
        rows.join(new, "file_id", "left_semi").groupBy("entity", "year").agg(F.count(F.lit(1)).alias("withdrawn_rows"))
    )
    keys = touched.select("entity", "year")
    # rows without a file_id belong to no withdrawn file
    summed = stored(
        among(rows.join(out, "file_id", "left_anti"), keys, "left_semi").groupBy("entity", "year").agg(F.sum("value").alias("value"))
    )
    silver = lake.read(spark, lake.silver()).select(*SILVER_COLUMNS)
    before = among(silver, keys, "left_semi").withColumnRenamed("value", "value_before")
    sides = before.unionByName(summed.withColumnRenamed("value", "value_after"), allowMissingColumns=True)
    sides = sides.unionByName(touched, allowMissingColumns=True)
    report = stored(sides.groupBy("entity", "year").agg(
        *[F.max(c).alias(c) for c in ("withdrawn_rows", "value_before", "value_after")]
    ))
    # silver is read here, so its next state is complete before it is replaced
    corrected = stored(among(silver, keys, "left_anti").unionByName(summed))
    write_lake_table(corrected, lake.silver(), lake.fmt)
    new.coalesce(1).write.format(lake.fmt).mode("append").save(lake.path(WITHDRAWN_FILES))
    return report


def withdraw_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from all deliveries, withdraw those sent twice, and list
    the figures that they had inflated."""
    raw, files = read_raw(spark, data_dir), read_table(spark, data_dir, "source_files")
    lake = Lake(fresh_folder(spark, "lake_with_withdrawals"))
    build_silver(spark, raw, lake)
    return withdraw_resent(spark, raw, files, lake)


WITHDRAW_RESENT_FILES_SQL = f"""
WITH lines AS (SELECT file_id, to_json([{", ".join(f"CAST({c} AS VARCHAR)" for c in RAW_COLUMNS if c != "file_id")}]) AS line
  FROM accounts_raw),
contents AS (SELECT file_id, string_agg(CAST(line AS VARCHAR), ' ' ORDER BY line) AS content FROM lines GROUP BY file_id),
resent AS (SELECT file_id FROM contents JOIN source_files USING (file_id)
  QUALIFY row_number() OVER (PARTITION BY content ORDER BY arrived_at, file_id) > 1),
kept AS (SELECT upper(trim(municipality_name, ' ')) AS entity, {year_sql("year")} AS year, {figure_sql("agro_value")} AS value,
  coalesce(file_id IN (SELECT file_id FROM resent), false) AS again FROM accounts_raw WHERE {figure_sql("agro_value")} >= 0)
SELECT entity, year, count(*) FILTER (again) AS withdrawn_rows, sum(value) AS value_before,
  sum(value) FILTER (NOT again) AS value_after
FROM kept GROUP BY entity, year HAVING count(*) FILTER (again) > 0"""
