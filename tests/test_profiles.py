"""Place profiles, worked out by hand and from the separate reports."""

from collections import defaultdict

from almanac.operators.profiles import place_profiles
from almanac.plans import panel_reports, register_reports


def test_profiles_by_hand(spark):
    frame = spark.createDataFrame
    places = frame([(1,), (2,), (3,), (4,)], "municipality_code bigint")
    history = frame(
        [(1, 2010, 2012, "Velha", 11), (1, 2012, 2015, "Nova", 11), (1, 2015, 2018, "Velha", 11), (1, 2018, None, "Nova", 12),
         (2, 2010, None, "Beta", 12), (3, 2010, None, "Gama", 12), (4, 2010, None, "Delta", 99)],
        "municipality_code bigint, valid_from int, valid_to int, name string, state_code int",
    )
    panel = frame(
        [(1, 2019, 5.0), (1, 2020, 6.0), (1, 2021, None), (2, 2020, 6.0), (3, 2020, 9.0), (3, 2021, 1.0), (7, 2020, 50.0)],
        "municipality_code bigint, year int, gdp_value double",
    )
    population = frame([(1, 2020, 100), (1, 2019, 0), (3, 2021, None)], "municipality_code bigint, year int, population bigint")
    states = frame([(11, "AA", "Norte"), (12, "BB", "Sul")], "state_code int, state_abbr string, region_name string")
    got = {r.municipality_code: tuple(r)[1:9] for r in place_profiles(places, history, panel, population, states).collect()}
    assert got == {
        1: ("Nova", ["Velha"], "BB", "Sul", 2020, 6.0, 60.0, 2),
        2: ("Beta", [], "BB", "Sul", 2020, 6.0, None, 2),
        3: ("Gama", [], "BB", "Sul", 2021, 1.0, None, 1),
        4: ("Delta", [], None, None, None, None, None, None),
    }
    series = {r.municipality_code: [tuple(p) for p in r.series] for r in place_profiles(places, history, panel, population, states).collect()}
    assert series[1] == [(2019, 5.0, 0, None), (2020, 6.0, 100, 60.0), (2021, None, None, None)] and series[4] == []


def test_profiles_agree_with_the_reports(spark, small_dir):
    rows = {r.municipality_code: r for r in register_reports.place_profiles(spark, small_dir).collect()}
    series, state = defaultdict(list), {}
    for r in register_reports.history(spark, small_dir).where("valid_to IS NULL").collect():
        state[r.municipality_code] = r.state_code
    for r in panel_reports.per_capita_values(spark, small_dir).collect():
        series[r.municipality_code].append((r.year, r.gdp, r.population, r.gdp_per_capita))
    assert set(rows) == set(state)
    for code, r in rows.items():
        assert [tuple(p) for p in r.series] == sorted(series[code])
        known = [p for p in sorted(series[code]) if p[1] is not None]
        assert (r.latest_year, r.gdp) == (known[-1][:2] if known else (None, None))
        if known:
            larger = [c for c in rows if state[c] == state[code] for p in series[c] if p[0] == r.latest_year and (p[1] or 0) > r.gdp]
            assert r.state_rank == len(larger) + 1
