"""Silver and gold brought up to date delivery day by delivery day.

A day's rows are summed into a change set.  Only the entities and years in it
are computed anew; all other rows are carried over.  Each refresh writes new
table folders and then its line in the log, which also tells which days are
done: a refresh that breaks leaves the tables before it current, and a restart
goes on with the first day that is missing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from almanac.operators import gold
from almanac.operators.silver import SILVER_COLUMNS, to_silver
from almanac.plans.medallion import GOLD_COLUMNS
from almanac.sources import read_raw, read_table
from almanac.storage import run_folder, stored

LOG_SCHEMA = "refresh_date date, version int, table_name string, inserted bigint, updated bigint, deleted bigint, row_count bigint"
#: What identifies a gold row, what decides that it changed, and by which part of the changed keys it is computed anew.
KEYS = {"year_total": ["year"]}
COMPARED = {
    "entity_year": ["value"], "year_total": ["total_value"], "top_entities": ["value", "rank"], "growth": ["value", "prev_value"],
}
TOUCHED_BY = {"entity_year": ["entity", "year"], "year_total": ["year"], "top_entities": ["year"], "growth": ["entity"]}
BUILDERS = {"entity_year": gold.entity_year, "year_total": gold.year_total, "top_entities": gold.top_entities, "growth": gold.growth}


def among(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``rows`` with (left_semi) or without (left_anti) those in ``keys``; NULL is a key like any other."""
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(keys[c]) for c in keys.columns])
    return rows.join(keys, same, how)


def count_changes(before: DataFrame, after: DataFrame, keys: list[str], compared: list[str]) -> tuple[int, int, int]:
    """Rows inserted, updated and deleted between two states of a table;
    figures count as equal if they agree to three decimals."""
    state = F.struct(*[F.round(F.col(c).cast("double"), 3).alias(c) for c in compared])
    sides = before.select(*keys, state.alias("old"), F.lit(None).cast(before.select(state.alias("s")).schema["s"].dataType).alias("new"))
    sides = sides.unionByName(after.select(*keys, state.alias("new")), allowMissingColumns=True)
    rows = sides.groupBy(*keys).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    return tuple(rows.agg(
        F.count_if(F.col("old").isNull()), F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new"))),
        F.count_if(F.col("new").isNull()),
    ).first())


class IncrementalGold:
    """Silver and the four gold tables under ``root``, in numbered versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_refreshes")
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def read(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/version={version:06d}/{name}")

    def _write(self, name: str, version: int, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{self.root}/version={version:06d}/{name}")
        return self.read(name, version)

    def _commit(self, lines: list[tuple]) -> None:
        self.spark.createDataFrame(lines, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_refreshes")

    def start(self, silver: DataFrame) -> None:
        """Version 0: built as a whole."""
        silver = self._write("silver", 0, silver.select(*SILVER_COLUMNS))
        counts = {name: self._write(name, 0, build(silver).select(*GOLD_COLUMNS[name])).count() for name, build in BUILDERS.items()}
        self._commit([(None, 0, name, n, 0, 0, n) for name, n in counts.items()])

    def apply(self, day: dt.date, changes: DataFrame) -> None:
        """Add the silver rows of ``changes``; a day that was applied before
        changes nothing."""
        done = self.log().collect()
        if day in {r.refresh_date for r in done}:
            return
        last = max(r.version for r in done)
        counts = {r.table_name: r.row_count for r in done if r.version == last}
        changes, silver = stored(changes.select(*SILVER_COLUMNS)), self.read("silver", last)
        few = changes.count() <= 100_000

        def keys_in(columns: list[str]) -> DataFrame:
            keys = changes.select(*columns).distinct()
            return F.broadcast(keys) if few else keys

        touched = keys_in(["entity", "year"])
        summed = among(silver, touched, "left_semi").unionByName(changes).groupBy("entity", "year").agg(F.sum("value").alias("value"))
        silver = self._write("silver", last + 1, among(silver, touched, "left_anti").unionByName(summed))
        lines = []
        for name, build in BUILDERS.items():
            keys, old = keys_in(TOUCHED_BY[name]), self.read(name, last)
            fresh = stored(build(among(silver, keys, "left_semi")).select(*GOLD_COLUMNS[name]))
            self._write(name, last + 1, among(old, keys, "left_anti").unionByName(fresh))
            row_keys = KEYS.get(name, ["entity", "year"])
            inserted, updated, deleted = count_changes(among(old, keys, "left_semi"), fresh, row_keys, COMPARED[name])
            lines.append((day, last + 1, name, inserted, updated, deleted, counts[name] + inserted - deleted))
        self._commit(lines)


def refresh_by_day(target: IncrementalGold, raw: DataFrame, files: DataFrame) -> DataFrame:
    """Apply every day (UTC) on which files arrived and that isn't done yet;
    returns what each refresh changed.  Rows whose file isn't in the manifest
    are there from the start."""
    since = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / (24 * 60 * 60 * 1_000_000)).cast("int"))
    days = files.select("file_id", since.alias("day"))
    shares = stored(to_silver(raw.join(days, "file_id", "left"), extra_keys=["day"]))
    if target.log().isEmpty():
        target.start(shares.where(F.col("day").isNull()))
    for row in days.select("day").where(F.col("day").isNotNull()).distinct().orderBy("day").collect():
        target.apply(row.day, shares.where(F.col("day") == row.day))
    return target.log().where(F.col("refresh_date").isNotNull()).drop("version")


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivery day changed in the four gold tables."""
    target = IncrementalGold(spark, run_folder(spark, "lake/incremental", data_dir))
    return refresh_by_day(target, read_raw(spark, data_dir), read_table(spark, data_dir, "source_files"))
