"""Streaming jobs over a landing folder of raw account files.

Files are read with the declared raw schema, at most ``max_files`` per
micro-batch, oldest first.  Stateful results (silver, yearly totals, daily
arrivals) are kept in Spark's state store and emitted in update mode; each
micro-batch's changed rows are written to a folder named by its batch id,
replacing that folder if the batch is replayed after a failure, so output is
exactly-once.  The current table is the latest version of each key over
those change sets.  Checkpoints live where the caller says; restarting a
query with the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from almanac.functions import read_figure
from almanac.operators.panel import keyed_rows
from almanac.operators.quality import CONTENT_COLUMNS, rejected_rows
from almanac.operators.silver import to_silver
from almanac.sources.tables import RAW_COLUMNS, RAW_SCHEMA

SILVER_CHANGES = "entity string, year int, value double, batch_id bigint"
TOTAL_CHANGES = "year int, total_value double, batch_id bigint"
ARRIVAL_CHANGES = "arrival_date date, vintage int, files bigint, rows bigint, batch_id bigint"
REVISIONS = "municipality_code bigint, year int, file_id bigint, old_value double, new_value double"

#: Millions of keys don't fit the executors' memory, where Spark keeps state by default,
#: and there each micro-batch copies all of them.  On disk, it costs what it changes.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: Parts of a state with a row per year or day, which each task sums up before it is shuffled.
FEW_KEYS = 1


def raw_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    """Raw rows of files as they land, oldest file first.

    Files may carry old timestamps, as late or copied ones do: none is
    skipped for its age, which Spark would do after a week by default."""
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _change_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{path}/batch={batch_id:09d}"
        )

    return write


def _start(spark: SparkSession, writer: DataStreamWriter, partitions: int | None = None) -> StreamingQuery:
    """Start a query whose state lies on disk, in ``partitions`` parts or one per
    core.  Every micro-batch opens and commits each part, however small the file
    it reads, so their number must not grow with the tables as that of a batch
    job's partitions does.

    A query takes its settings over when it starts, so the session's own are put
    back at once."""
    settings = STATE_ON_DISK | {"spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism)}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _start_changes(
    df: DataFrame, name: str, changes: str, checkpoint: str, partitions: int | None = None
) -> StreamingQuery:
    writer = (
        df.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_change_log_writer(changes))
    )
    return _start(df.sparkSession, writer, partitions)


def current_version(spark: SparkSession, changes: str, schema: str, keys: list[str]) -> DataFrame:
    """The latest emitted row of every key across all change sets."""
    log = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(changes)
    values = [c.split()[0] for c in schema.split(",")]
    values = [c for c in values if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(
        *[F.max_by(c, "batch_id").alias(c) for c in values]
    )
    return latest.select(*keys, *values)


def start_silver_ingest(
    stream: DataFrame, changes: str, quarantine: str, checkpoint: str
) -> list[StreamingQuery]:
    """Maintain silver from a raw stream and quarantine rejected rows.

    Silver sums live in the state store keyed by (entity, year); rows that
    the value rule drops go to an exactly-once parquet quarantine sink."""
    silver = _start_changes(to_silver(stream), "silver_ingest", changes, f"{checkpoint}/silver")
    rejected = (
        rejected_rows(stream)
        .writeStream.queryName("silver_quarantine")
        .format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
        .start()
    )
    return [silver, rejected]


def current_silver(spark: SparkSession, changes: str) -> DataFrame:
    return current_version(spark, changes, SILVER_CHANGES, ["entity", "year"])


def year_totals(stream: DataFrame) -> DataFrame:
    from almanac.functions import read_year

    rows = stream.select(read_year("year").alias("year"), read_figure("agro_value").alias("v"))
    return rows.where(F.col("v") >= 0).groupBy("year").agg(F.sum("v").alias("total_value"))


def start_year_totals(stream: DataFrame, changes: str, checkpoint: str) -> StreamingQuery:
    """Keep yearly agriculture totals up to date as files land."""
    return _start_changes(year_totals(stream), "year_totals", changes, checkpoint, FEW_KEYS)


def current_year_totals(spark: SparkSession, changes: str) -> DataFrame:
    return current_version(spark, changes, TOTAL_CHANGES, ["year"]).orderBy(
        F.col("year").asc_nulls_first()
    )


def arrivals_per_day(stream: DataFrame, files: DataFrame) -> DataFrame:
    """Files and rows per UTC arrival day and vintage; a stream-static join
    with the manifest (rows of unknown files are left out)."""
    manifest = files.select("file_id", "vintage", "arrived_at")
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("int"))
    joined = stream.join(manifest, "file_id").withColumn("arrival_date", day)
    return joined.groupBy("arrival_date", "vintage").agg(
        F.size(F.collect_set("file_id")).cast("long").alias("files"),
        F.count(F.lit(1)).alias("rows"),
    )


def start_arrivals(stream: DataFrame, files: DataFrame, changes: str, checkpoint: str) -> StreamingQuery:
    return _start_changes(arrivals_per_day(stream, files), "arrivals_per_day", changes, checkpoint, FEW_KEYS)


def current_arrivals(spark: SparkSession, changes: str) -> DataFrame:
    return current_version(spark, changes, ARRIVAL_CHANGES, ["arrival_date", "vintage"])


def start_dedupe(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Drop repeated lines (all columns but file_id), keeping the first copy
    seen.  Seen lines stay in the state store across files and restarts; with
    one file per micro-batch, the first copy seen is the earliest arrival."""
    writer = (
        stream.dropDuplicates(CONTENT_COLUMNS)
        .writeStream.queryName("dedupe_lines")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(stream.sparkSession, writer)


def read_deduped(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(sink).select(*RAW_COLUMNS)


def keyed_values(stream: DataFrame, files: DataFrame) -> DataFrame:
    """(code, year, file_id, value) of each streamed row with its arrival."""
    manifest = files.select("file_id", F.unix_micros("arrived_at").alias("arrived_us"))
    rows = keyed_rows(stream).select(
        "municipality_code",
        "year",
        "file_id",
        F.col("agro_value").alias("agro_text"),
        read_figure("agro_value").alias("value"),
    )
    return rows.join(manifest, "file_id", "left")


def late_revisions(stream: DataFrame, files: DataFrame) -> DataFrame:
    """Revisions that each micro-batch brings, to be written in update mode.

    The state keeps, per place-year, the values that files brought so far, with
    the time of their micro-batch.  Each one that differs from the one before it
    is a revision, and it is new if the current micro-batch brought it."""
    rows = keyed_values(stream, files).withColumn("seen_at", F.current_timestamp())
    values = rows.groupBy("municipality_code", "year").agg(
        F.sort_array(F.collect_set(F.struct("seen_at", "arrived_us", "file_id", "agro_text", "value"))).alias("rows")
    )
    one_per_file = F.filter("rows", lambda r, i: ~F.get("rows", i - 1)["file_id"].eqNullSafe(r["file_id"]))
    values = values.select("municipality_code", "year", one_per_file.alias("values"))
    steps = F.transform(
        "values", lambda v, i: F.struct(i.alias("place"), F.get("values", i - 1)["value"].alias("old_value"), v.alias("new"))
    )
    changed = F.filter(
        steps,
        lambda s: (s["place"] > 0)
        & (s["new"]["seen_at"] == F.current_timestamp())
        & ~s["old_value"].eqNullSafe(s["new"]["value"]),
    )
    return values.select("municipality_code", "year", F.explode(changed).alias("s")).select(
        "municipality_code", "year", "s.new.file_id", "s.old_value", F.col("s.new.value").alias("new_value")
    )


def start_late_revisions(stream: DataFrame, files: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Emit a revision whenever a file brings a place-year value different
    from the last one seen.  A file gives at most one record per key: when it
    holds different values for the key, the row whose raw text sorts first
    counts."""
    return _start_changes(late_revisions(stream, files), "late_revisions", sink, checkpoint)


def read_revisions(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(REVISIONS).option("recursiveFileLookup", "true").parquet(sink)
