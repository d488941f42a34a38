"""Refreshes by day against full rebuilds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from almanac.plans.incremental import COMPARED, KEYS, IncrementalGold, incremental_gold_refresh
from almanac.storage import fresh_folder


def table(df, name):
    keys = KEYS.get(name, ["entity", "year"])
    return {tuple(r[k] for k in keys): tuple(None if r[c] is None else round(r[c], 3) for c in COMPARED[name]) for r in df.collect()}


def test_a_broken_refresh_leaves_the_tables_before_it(spark):
    target = IncrementalGold(spark, fresh_folder(spark, "incremental"))
    rows = spark.createDataFrame([("a", 2010, 1.0)], "entity string, year int, value double")
    target.start(rows)
    with pytest.raises(Exception):
        target.apply(dt.date(2024, 1, 1), rows.withColumn("value", F.raise_error(F.lit("made-up failure")).cast("double")))
    assert target.log().agg(F.max("version")).first()[0] == 0
    target.apply(dt.date(2024, 1, 1), rows)
    assert target.read("silver", 1).first().value == 2.0
