"""Gold tables as earlier refreshes left them."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.silver import to_silver
from almanac.sources import read_raw, read_table
from almanac.sources.versions import VersionedTable
from almanac.storage import run_folder, stored

FIRST_REFRESH = datetime(2024, 1, 1, tzinfo=timezone.utc)
DAY = 24 * 60 * 60


def refresh_daily(table: VersionedTable, raw: DataFrame, files: DataFrame, first: datetime, last: datetime) -> None:
    """Bring the value per entity and year up to date for every midnight (UTC)
    from ``first`` to ``last`` that has no refresh yet.

    A refresh counts the rows of all files that had arrived before it, and rows
    whose file isn't in the manifest.  Days without new files share the version
    of the day before.  The raw rows are read once: each day's share is summed up first,
    and the versions add these up."""
    begin, end = int(first.timestamp()) // DAY, int(last.timestamp()) // DAY
    day = F.greatest(F.lit(begin), F.floor(F.unix_micros("arrived_at") / (DAY * 1_000_000)).cast("int") + 1)
    dated = raw.join(files.select("file_id", day.alias("day")), "file_id", "left").fillna(begin, ["day"])
    done = table.last_refresh()
    start = begin if done is None else int(done.timestamp()) // DAY + 1
    if start > end:
        return
    shares = stored(to_silver(dated.where(F.col("day") <= end), extra_keys=["day"]))
    new_days = {r.day for r in shares.select("day").distinct().collect() if r.day > start} | {start}
    bounds = [*sorted(new_days), end + 1]
    for since, until in zip(bounds, bounds[1:]):
        version = shares.where(F.col("day") <= since).groupBy("entity", "year").agg(F.sum("value").alias("value"))
        table.write(version, [datetime.fromtimestamp(d * DAY, timezone.utc) for d in range(since, until)])


def gold_table_versions(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 11, 5, 12, tzinfo=timezone.utc)
) -> DataFrame:
    """The value per entity and year as it was published at ``moment``, when
    gold was refreshed at midnight from 2024 on."""
    files = read_table(spark, data_dir, "source_files")
    table = VersionedTable(spark, run_folder(spark, "lake/gold_versions/entity_year", data_dir))
    arrived = files.agg(F.unix_seconds(F.max("arrived_at"))).first()[0]
    after_last = FIRST_REFRESH if arrived is None else datetime.fromtimestamp(arrived, timezone.utc) + timedelta(days=1)
    refresh_daily(table, read_raw(spark, data_dir), files, FIRST_REFRESH, max(after_last, moment))
    return table.as_of(moment).select("entity", "year", "value", "refreshed_at")
