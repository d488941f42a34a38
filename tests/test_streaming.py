"""Streaming jobs on a made-up landing folder, restarted between files."""

import glob
import os
import time
from datetime import datetime, timezone
from urllib.parse import urlparse

from pyspark.sql.types import StringType, StructField, StructType

from almanac.operators.silver import to_silver
from almanac.sources.tables import RAW_SCHEMA
from almanac.storage import fresh_folder
from almanac.streaming import ingest


def made_up_files():
    def line(fid, year, name, agro):
        return (fid, year, "AA", 10 + fid, name, agro, None, None, None, None, None, None)

    return [
        [line(1, "2015", "Zebu", "1.5"), line(1, "2015", "Zebu", "1.5"), line(1, "x", "Óleo", "n/d")],
        [line(2, " 2016 ", "zebu ", "2"), line(2, "2016", None, "-1"), line(2, "2016", "ÓLEO", "0")],
        [line(3, "2015.0", "ZEBU", "4"), line(3, "2017", "Óleo", "7")],
    ]


def land(spark, rows, path, days_old):
    """Write a file elsewhere, give it its age, and move it to the landing zone."""
    aside = f"{path}-aside".replace("/landing/", "/aside/")
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(aside)
    when = time.time() - days_old * 86400
    aside, path = urlparse(aside).path, urlparse(path).path
    for name in glob.glob(f"{aside}/*.parquet"):
        os.utime(name, (when, when))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    os.rename(aside, path)


def test_silver_ingest_survives_restart(spark):
    run = fresh_folder(spark, "stream-test")
    landing, changes, quarantine, cp = (f"{run}/{p}" for p in ("landing", "changes", "quarantine", "_cp"))
    files = made_up_files()
    queries = []
    for i, rows in enumerate(files):
        land(spark, rows, f"{landing}/seq={i:03d}", days_old=30 if i == 1 else 0)
        if not queries:
            queries = ingest.start_silver_ingest(ingest.raw_stream(spark, landing), changes, quarantine, cp)
        for q in queries:
            q.processAllAvailable()
        if i == 0:
            for q in queries:
                q.stop()
            queries = []
    for q in queries:
        q.stop()

    everything = spark.createDataFrame([r for rows in files for r in rows], RAW_SCHEMA)
    got = {(r.entity, r.year): r.value for r in ingest.current_silver(spark, changes).collect()}
    want = {(r.entity, r.year): r.value for r in to_silver(everything).collect()}
    assert got == want == {("ZEBU", 2015): 7.0, ("ZEBU", 2016): 2.0, ("ÓLEO", 2016): 0.0, ("ÓLEO", 2017): 7.0}
    quarantine_schema = StructType([*RAW_SCHEMA.fields, StructField("reason", StringType())])
    rejected = spark.read.schema(quarantine_schema).parquet(quarantine)
    assert sorted(r.reason for r in rejected.collect()) == ["value_negative", "value_unreadable"]


def test_revisions_come_with_the_file_that_brings_them(spark):
    """The state of earlier files lies on disk and survives a restart."""

    def lines(fid, *figures):
        return [(fid, "2015", "AA", 7, "Zebu", agro, None, None, None, None, None, None) for agro in figures]

    run = fresh_folder(spark, "revisions-test")
    files = spark.createDataFrame(
        [(i, datetime(2024, 1, i, tzinfo=timezone.utc)) for i in (1, 2, 3, 4)], "file_id bigint, arrived_at timestamp"
    )
    found = []
    for i, figures in enumerate([("1",), ("1.0", "2"), ("3", "3"), (None,)], start=1):
        land(spark, lines(i, *figures), f"{run}/landing/seq={i:03d}", days_old=0)
        query = ingest.start_late_revisions(ingest.raw_stream(spark, f"{run}/landing"), files, f"{run}/out", f"{run}/_cp")
        query.processAllAvailable()
        state = [p["stateOperators"][0]["customMetrics"] for p in query.recentProgress if p["stateOperators"]]
        query.stop()
        assert any(name.startswith("rocksdb") for name in state[-1])
        found.append(sorted(tuple(r) for r in ingest.read_revisions(spark, f"{run}/out").collect()))
    assert found == [[], [], [(7, 2015, 3, 1.0, 3.0)], [(7, 2015, 3, 1.0, 3.0), (7, 2015, 4, 3.0, None)]]


def test_state_has_as_many_parts_whatever_the_tables_need(spark):
    """Each micro-batch opens all of them, so more parts make every file slower."""
    run = fresh_folder(spark, "parts-test")
    land(spark, made_up_files()[0], f"{run}/landing/seq=000", days_old=0)
    stream = ingest.raw_stream(spark, f"{run}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        totals = ingest.start_year_totals(stream, f"{run}/totals", f"{run}/_cp_totals")
        silver, rejected = ingest.start_silver_ingest(stream, f"{run}/silver", f"{run}/rejected", f"{run}/_cp")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = []
    for query in (totals, silver, rejected):
        query.processAllAvailable()
        parts += [p["stateOperators"][0]["numShufflePartitions"] for p in query.recentProgress[:1] if p["stateOperators"]]
        query.stop()
    assert parts == [1, spark.sparkContext.defaultParallelism]
