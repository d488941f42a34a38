"""Earlier versions of gold tables, and the star schema's references."""

from datetime import datetime, timedelta, timezone

import pytest

from almanac.operators import star
from almanac.operators.silver import to_silver
from almanac.plans import dashboard, history, panel_reports, register_reports, silver_reports
from almanac.sources import read_raw, read_table
from almanac.sources.versions import VersionedTable
from almanac.storage import fresh_folder


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def values(df):
    return {(r.entity, r.year): round(r.value, 3) for r in df.collect()}


def test_versions_are_chosen_by_moment(spark):
    table = VersionedTable(spark, fresh_folder(spark, "versions"))
    with pytest.raises(LookupError):
        table.as_of()
    table.write(spark.createDataFrame([(1,)], "n int"), [utc(2024, 1, 1), utc(2024, 1, 2)])
    table.write(spark.createDataFrame([(2,)], "n int"), [utc(2024, 1, 3)])
    failing = spark.range(3).selectExpr("raise_error('made-up failure') AS n")
    with pytest.raises(Exception):
        table.write(failing, [utc(2024, 1, 4)])
    assert table.as_of().first().n == 2
    assert table.as_of(utc(2024, 1, 2, 23)).first().n == 1
    assert table.as_of(utc(2024, 1, 3)).first().n == 2
    with pytest.raises(LookupError):
        table.as_of(utc(2023, 12, 31))
    moment = table.as_of(utc(2024, 1, 2, 5)).selectExpr("unix_seconds(refreshed_at) AS s").first().s
    assert moment == utc(2024, 1, 2).timestamp()


@pytest.mark.parametrize("moment", [utc(2024, 1, 1), utc(2024, 3, 20, 5), utc(2024, 11, 5, 12)])
def test_gold_table_versions(spark, small_dir, moment):
    files = read_table(spark, small_dir, "source_files").selectExpr("file_id", "unix_micros(arrived_at) AS at").collect()
    refresh = moment.replace(hour=0)
    later = [f.file_id for f in files if f.at >= refresh.timestamp() * 1e6]
    expected = to_silver(read_raw(spark, small_dir).where(~panel_file(later)))
    assert values(history.gold_table_versions(spark, small_dir, moment)) == values(expected)


def panel_file(ids):
    from pyspark.sql import functions as F

    return F.coalesce(F.col("file_id").isin(ids), F.lit(False)) if ids else F.lit(False)


def test_the_last_version_holds_everything_and_reruns_change_nothing(spark, small_dir):
    whole = values(silver_reports.entity_year_values(spark, small_dir))
    late = utc(2030, 1, 1)
    assert values(history.gold_table_versions(spark, small_dir, late)) == whole
    early = values(history.gold_table_versions(spark, small_dir, utc(2024, 1, 1)))
    assert early != whole
    assert values(history.gold_table_versions(spark, small_dir, late + timedelta(days=1))) == whole


@pytest.mark.parametrize("kind", ["small_dir", "odd_dir"])
def test_dashboard_star_schema(spark, request, kind):
    data_dir = request.getfixturevalue(kind)
    intervals = {}
    for r in register_reports.history(spark, data_dir).collect():
        intervals.setdefault(r.municipality_code, []).append(r)
    people = {(r.municipality_code, r.year): r.population for r in panel_reports.population_latest(spark, data_dir).collect()}
    states = {r.state_code for r in read_table(spark, data_dir, "states").collect()}
    expected = []
    for r in panel_reports.latest_revision(spark, data_dir).collect():
        at = [i for i in intervals.get(r.municipality_code, []) if i.valid_from <= r.year and (i.valid_to is None or r.year < i.valid_to)]
        assert len(at) <= 1
        since, state = (at[0].valid_from, at[0].state_code if at[0].state_code in states else None) if at else (None, None)
        figures = [r[c] for c in star.FACT_COLUMNS[5:]]
        expected.append((r.municipality_code, r.year, since, state, people.get((r.municipality_code, r.year)), *figures))
    for _ in range(2):  # a rerun replaces all tables
        found = [tuple(r) for r in dashboard.dashboard_star_schema(spark, data_dir).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_broken_references_are_counted(spark):
    facts = spark.createDataFrame([(1, 2010, 2010, 5), (1, 2011, 2010, 6), (2, 2010, None, None)], "municipality_code bigint, year int, place_valid_from int, state_code int")
    place = spark.createDataFrame([(1, 2010), (1, 2010)], "municipality_code bigint, valid_from int")
    state = spark.createDataFrame([(5,)], "state_code int")
    year = spark.createDataFrame([(2010,), (2011,)], "year int")
    assert star.broken_references(facts, {"place": place, "state": state, "year": year}) == {"place": 1, "state": 1, "year": 0}
