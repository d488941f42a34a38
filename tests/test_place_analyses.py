"""Forecasts, repaired figures, peers and shift-share on made-up places."""

import numpy as np
import pytest

from almanac.operators import neighbours
from almanac.operators import place_metrics as pm
from almanac.operators.forecasts import forecast_errors, forecasts
from almanac.operators.neighbours import nearest_places
from almanac.operators.repairs import repaired_accounts
from almanac.plans.place_analyses import peer_municipalities
from almanac.plans.panel_reports import sector_mix

SHARES = ["agro_share", "industry_share", "services_share", "public_admin_share"]


def test_forecasts_use_earlier_years_only(spark):
    rows = [(1, 2010, 10.0), (1, 2011, 20.0), (1, 2012, 30.0), (1, 2015, 100.0), (1, 2016, None), (1, 2017, 0.0), (2, 2010, 1.0)]
    made = forecasts(spark.createDataFrame(rows, "municipality_code bigint, year int, gdp_value double"))
    found = {r.year: r for r in made.collect()}
    assert set(found) == {2015, 2017}
    assert found[2015].trend == pytest.approx(60) and found[2015].last_value == 30
    slope, start = np.polyfit([2010, 2011, 2012, 2015], [10, 20, 30, 100], 1)
    assert found[2017].trend == pytest.approx(slope * 2017 + start) and found[2017].last_value == 100
    errors = {(r.year, r.method): tuple(r)[2:] for r in forecast_errors(made).collect()}
    assert errors[2015, "last_value"] == (1, 70.0, 70.0)
    assert errors[2017, "last_value"] == (1, 100.0, None)


def test_repaired_accounts(spark):
    rows = [  # figures written oddly on purpose
        (1, 2010, "1,5", "2", "3", "4", "5", "15.5"),
        (2, 2010, "1234567,000", "1", "1", "1", "n/d", "1240.567"),
        (3, 2010, "n/d", "-", "1", "1", "1", "9"),
        (4, 2010, "1", " 2 ", "3", "4", "-0,5", None),
        (5, 2010, "1", "2", "3", "4", "5", "99"),
    ]
    columns = "municipality_code bigint, year int, agro_value string, industry_value string, services_value string, public_admin_value string, taxes_value string, gdp_value string"
    found = {r.municipality_code: tuple(r)[2:] for r in repaired_accounts(spark.createDataFrame(rows, columns)).collect()}
    assert found[1] == (1.5, 2, 3, 4, 5, 15.5, ["agro_value"])
    assert found[2] == (1234.567, 1, 1, 1, 3, 1240.567, ["agro_value", "taxes_value"])
    assert found[3] == (None, None, 1, 1, 1, 9, [])
    assert found[4] == (1, 2, 3, 4, -0.5, 9.5, ["gdp_value", "taxes_value"])
    assert found[5] == (1, 2, 3, 4, 5, 99, [])


def test_a_sector_that_starts_from_nothing_is_competitive(spark):
    columns = "municipality_code bigint, year int, state string, agro_value double, industry_value double, services_value double, public_admin_value double"
    rows = [(1, 2010, "AA", 10.0, 0.0, None, 5.0), (1, 2021, "AA", 20.0, 8.0, 3.0, 0.0), (2, 2010, "bb", 10.0, 4.0, None, 5.0), (2, 2021, "BB", 10.0, 4.0, None, 5.0)]
    states = spark.createDataFrame([(1, "AA", 1), (2, "BB", 1)], "state_code int, state_abbr string, region_code int")
    found = {(r.state_code, r.sector): r for r in pm.shift_share(spark.createDataFrame(rows, columns), states).collect()}
    for r in found.values():
        assert r.national + r.mix + r.competitive == pytest.approx(r.end_value - r.base_value)
    assert tuple(found[1, "industry"])[2:] == (0, 8, 0, 0, 8)
    assert tuple(found[1, "services"])[2:] == (0, 3, 0, 0, 3)
    assert found[1, "agro"].national == pytest.approx(10 * (50 / 34 - 1))


def peers_by_brute_force(codes, at, k=5):
    out = []
    for i, code in enumerate(codes):
        apart = np.round(np.sqrt(((at - at[i]) ** 2).sum(axis=1)), 9)
        near = sorted((d, c) for d, c in zip(apart, codes) if c != code)[:k]
        out += [(code, n, c, round(float(d), 8)) for n, (d, c) in enumerate(near, start=1)]
    return sorted(out)


def found_peers(df):
    return sorted((r.municipality_code, r.peer_rank, r.peer_code, round(r.distance, 8)) for r in df.collect())


@pytest.mark.parametrize("kind", ["spread", "crowded", "few"])
def test_nearest_places(spark, kind):
    rng = np.random.default_rng(3)
    parts = rng.dirichlet([1, 1, 1, 1], 4 if kind == "few" else 600)
    if kind == "crowded":  # most places in one corner, many at the very same spot
        parts[:400] = np.round(rng.dirichlet([200, 1, 1, 1], 400), 3)
        parts[400:500] = [1, 0, 0, 0]
    codes = rng.permutation(5000)[: len(parts)].tolist()
    points = spark.createDataFrame([(c, *p) for c, p in zip(codes, parts.tolist())], "municipality_code bigint, " + ", ".join(f"{s} double" for s in SHARES))
    assert found_peers(nearest_places(points, SHARES)) == peers_by_brute_force(codes, parts)


def test_nearest_places_are_picked_before_rows_are_dealt_out(spark, monkeypatch):
    """Each spot gets a row per list of points that it looks through, not one per point."""
    monkeypatch.setattr(neighbours, "LONGEST_LIST", 50)
    at = np.random.default_rng(5).dirichlet([1, 1, 1, 1], 300)
    columns = "spot bigint, codes array<bigint>, " + ", ".join(f"{s} double" for s in SHARES)
    spots = spark.createDataFrame([(c, [c], *p) for c, p in enumerate(at.tolist())], columns)
    found = neighbours._found(spots.drop("codes"), spots, -1, SHARES, 6)
    assert "Window" not in found._jdf.queryExecution().toString()
    peers = [(r.spot, n, p.peer_code, round(p.distance, 8)) for r in found.collect() for n, p in enumerate(r.near) if n]
    assert sorted(peers) == peers_by_brute_force(range(300), at)


def test_peer_municipalities(spark, small_dir):
    mix = sector_mix(spark, small_dir).where("year = 2021 AND agro_share IS NOT NULL").toPandas()
    expected = peers_by_brute_force(mix.municipality_code.tolist(), mix[SHARES].to_numpy())
    assert found_peers(peer_municipalities(spark, small_dir)) == expected
