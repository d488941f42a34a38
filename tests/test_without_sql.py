"""Queries with no exact SQL restatement, checked against brute force in
pandas, against their stated error bounds, or by round trips."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from almanac.operators import headers as hdr
from almanac.operators.learning import held_out_accuracy
from almanac.plans import learning, panel_reports, quality_reports, register_reports, silver_reports
from almanac.plans.reference_sql import PANEL_CTE, SILVER_CTE
from almanac.sources.tables import RAW_SCHEMA
from tests.compare import duck


@pytest.fixture(params=["sf0.01", "odd"])
def any_dir(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def silver_pd(data_dir):
    return duck(data_dir).execute("WITH" + SILVER_CTE + " SELECT * FROM silver").fetchdf()


def panel_pd(data_dir):
    return duck(data_dir).execute("WITH" + PANEL_CTE + " SELECT * FROM panel").fetchdf()


def raw_pd(data_dir):
    return duck(data_dir).execute("SELECT * FROM accounts_raw").fetchdf()


def _year_key(y):
    return None if pd.isna(y) else int(y)


def test_approx_distinct_names(spark, any_dir):
    exact = Counter(_year_key(y) for y in silver_pd(any_dir)["year"])
    got = {r.year: r.entities_approx for r in silver_reports.approx_distinct_names(spark, any_dir).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.05 * n, (y, got[y], n)


def test_approx_year_quantiles(spark, mid_dir):
    s = silver_pd(mid_dir)
    rows = silver_reports.approx_year_quantiles(spark, mid_dir).collect()
    assert len(rows) == s["year"].nunique(dropna=False)
    for r in rows:
        vals = np.sort(s[s["year"].isna()]["value"] if r.year is None else s[s["year"] == r.year]["value"])
        n = len(vals)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in set(vals)
            lo = np.searchsorted(vals, q, side="left") + 1
            hi = np.searchsorted(vals, q, side="right")
            target = p * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1 or lo <= target <= hi


def test_approx_heavy_names(spark, any_dir):
    raw = raw_pd(any_dir)
    n = len(raw)
    names = raw["municipality_name"].dropna().str.strip(" ").str.upper()
    exact = Counter(names)
    got = {r.name: r.est_rows for r in quality_reports.approx_heavy_names(spark, any_dir).collect()}
    for name, c in exact.items():
        if c > 0.001 * n:
            assert name in got
        if c < 0.0005 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.0005 * n


def test_beta_convergence(spark, mid_dir):
    cagr = duck(mid_dir).execute(
        "WITH" + SILVER_CTE + """, a AS (SELECT entity, min(year) fy, max(year) ly, arg_min(value, year) fv,
        arg_max(value, year) lv, count(*) n FROM silver WHERE year IS NOT NULL GROUP BY entity)
        SELECT fv, pow(lv / fv, 1.0 / (ly - fy)) - 1 AS cagr FROM a WHERE n >= 2 AND fv > 0"""
    ).fetchdf()
    x, y = np.log(cagr["fv"].to_numpy()), cagr["cagr"].to_numpy()
    beta, alpha = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    row = silver_reports.beta_convergence(spark, mid_dir).first()
    assert row.n == len(x)
    assert math.isclose(row.beta, beta, rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(row.alpha, alpha, rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(row.r2, r2, rel_tol=1e-6, abs_tol=1e-9)


def _file_contents(raw):
    content = [c for c in raw.columns if c != "file_id"]
    out = {}
    for fid, part in raw.groupby("file_id"):
        rows = [tuple(None if pd.isna(v) else v for v in r) for r in part[content].itertuples(index=False)]
        out[fid] = Counter(rows)
    return out


def test_duplicate_file_detection(spark, any_dir):
    raw = raw_pd(any_dir)
    files = duck(any_dir).execute("SELECT file_id, arrived_at FROM source_files").fetchdf()
    arrival = {r.file_id: (r.arrived_at, r.file_id) for r in files.itertuples()}
    contents = _file_contents(raw)
    want = {}
    for b, cb in contents.items():
        earlier = [a for a, ca in contents.items() if a in arrival and b in arrival and arrival[a] < arrival[b] and ca == cb]
        if earlier:
            want[b] = min(earlier, key=lambda a: arrival[a])
    got = {r.file_id: r.original_file_id for r in quality_reports.duplicate_file_detection(spark, any_dir).collect()}
    assert got == want
    if not any_dir.endswith("odd"):
        assert got, "the re-sent 2019 file should be found"


def test_schema_drift_report(spark, any_dir):
    files = duck(any_dir).execute("SELECT file_id, vintage, raw_headers FROM source_files").fetchdf()
    got = {r.file_id: r for r in quality_reports.schema_drift_report(spark, any_dir).collect()}
    assert set(got) == set(files["file_id"])
    for f in files.itertuples():
        names = [h.strip().lower().replace(" ", "_").replace(",", "") for h in f.raw_headers]
        r = got[f.file_id]
        assert r.missing == sorted(set(hdr.EXPECTED) - set(names))
        assert r.unexpected == sorted(set(names) - set(hdr.EXPECTED))
        assert r.usable == (set(hdr.REQUIRED) <= set(names) and len(names) == len(set(names)))
        assert r.vintage == f.vintage


def test_name_code_components(spark, any_dir):
    raw = raw_pd(any_dir).dropna(subset=["municipality_code", "municipality_name"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for code, name in zip(raw["municipality_code"], raw["municipality_name"].str.strip(" ").str.upper()):
        a, b = find(("c", int(code))), find(("n", name))
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = defaultdict(lambda: [set(), set()])
    for node in list(parent):
        kind, v = node
        comp[find(node)][0 if kind == "c" else 1].add(v)
    want = {}
    for codes, names in comp.values():
        for c in codes:
            want[c] = (min(codes), len(codes), len(names))
    got = {r.municipality_code: (r.component_id, r.n_codes, r.n_names)
           for r in register_reports.name_code_components(spark, any_dir).collect()}
    assert got == want


def test_components_follow_long_chains(spark):
    """A made-up chain code1-name1-code2-name2-... of 40 links."""
    from almanac.operators.register import code_name_components
    from almanac.sources.tables import RAW_SCHEMA

    rows = []
    for i in range(40):
        rows.append((1, "2015", "AA", 1000 - i, f"N{i}", "1", None, None, None, None, None, None))
        rows.append((1, "2015", "AA", 1000 - i, f"N{i + 1}", "1", None, None, None, None, None, None))
    out = code_name_components(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert {r.component_id for r in out} == {961}
    assert {(r.n_codes, r.n_names) for r in out} == {(40, 41)}


def history_pd(data_dir):
    con = duck(data_dir)
    places = con.execute("SELECT * FROM places").fetchdf()
    changes = con.execute("SELECT * FROM place_changes").fetchdf()
    changes = changes.sort_values(["recorded_at", "change_id"]).groupby(
        ["municipality_code", "change_type", "effective_year"], as_index=False).last()
    out = {}
    for p in places.itertuples():
        start = 2010 if pd.isna(p.created_year) else int(p.created_year)
        events = {start: {"name": p.official_name, "state": int(p.state_code)}}
        mine = changes[changes["municipality_code"] == p.municipality_code].sort_values("effective_year")
        for c in mine.itertuples():
            y = max(int(c.effective_year), start)
            e = events.setdefault(y, {})
            # A change without its new value starts an interval that keeps
            # the previous name or state.
            if c.change_type == "rename" and not pd.isna(c.new_name):
                e["name"] = c.new_name
            elif c.change_type == "state_transfer" and not pd.isna(c.new_state_code):
                e["state"] = int(c.new_state_code)
        years = sorted(events)
        name, state = None, None
        for i, y in enumerate(years):
            name = events[y].get("name", name)
            state = events[y].get("state", state)
            out[(int(p.municipality_code), y)] = (years[i + 1] if i + 1 < len(years) else None, name, state)
    return out


def test_register_history(spark, any_dir):
    got = {(r.municipality_code, r.valid_from): (r.valid_to, r.name, r.state_code)
           for r in register_reports.register_history(spark, any_dir).collect()}
    assert got == history_pd(any_dir)


def test_homonym_report(spark, any_dir):
    hist = history_pd(any_dir)
    holders = defaultdict(set)
    states = defaultdict(set)
    for (code, frm), (to, name, state) in hist.items():
        for y in range(max(frm, 2010), min((to or 2022) - 1, 2021) + 1):
            key = (name.strip(" ").upper(), y)
            holders[key].add(code)
            states[key].add(state)
    want = {k: (len(v), len(states[k])) for k, v in holders.items() if len(v) >= 2}
    got = {(r.name, r.year): (r.codes, r.states) for r in register_reports.homonym_report(spark, any_dir).collect()}
    assert got == want


def test_name_to_code(spark, any_dir):
    hist = history_pd(any_dir)
    valid = defaultdict(set)
    for (code, frm), (to, name, _) in hist.items():
        for y in range(frm, (to or 2100)):
            valid[(name.strip(" ").upper(), y)].add(code)
    s = silver_pd(any_dir).dropna(subset=["entity", "year"])
    got = {(r.entity, r.year): (tuple(r.codes), r.match) for r in register_reports.name_to_code(spark, any_dir).collect()}
    assert len(got) == len(s)
    for e, y in zip(s["entity"], s["year"]):
        codes = tuple(sorted(valid.get((e, int(y)), ())))
        match = "unique" if len(codes) == 1 else "ambiguous" if codes else "none"
        assert got[(e, int(y))] == (codes, match)


def test_name_as_of_year(spark, any_dir):
    import unicodedata

    def fold(s):
        return None if s is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", s.strip()).casefold())

    hist = history_pd(any_dir)
    by_code = defaultdict(list)
    for (code, frm), (to, name, _) in hist.items():
        by_code[code].append((frm, to, name))
    panel = panel_pd(any_dir)
    got = {(r.municipality_code, r.year): r for r in register_reports.name_as_of_year(spark, any_dir).collect()}
    assert len(got) == len(panel)
    for p in panel.itertuples():
        reg = next((n for f, t, n in by_code.get(p.municipality_code, []) if f <= p.year and (t is None or p.year < t)), None)
        r = got[(p.municipality_code, p.year)]
        written = None if pd.isna(p.municipality_name) else p.municipality_name
        assert r.register_name == reg
        assert r.matches == (written is not None and reg is not None and fold(written) == fold(reg))


def test_raw_preview(spark, mid_dir):
    df = quality_reports.raw_preview(spark, mid_dir)
    raw = spark.read.parquet(f"{mid_dir}/accounts_raw.parquet")
    assert df.schema == raw.schema
    rows = df.collect()
    assert len(rows) == 5
    counts = Counter(raw.collect())
    assert all(counts[r] >= c for r, c in Counter(rows).items())


def test_sector_profile_clusters(spark, mid_dir):
    df = learning.sector_profile_clusters(spark, mid_dir)
    rows = df.collect()
    assert len({r.municipality_code for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= set(range(8)) and len({r.cluster for r in rows}) == 8


def test_activity_classifier(spark, mid_dir):
    panel = panel_reports.panel(spark, mid_dir)
    assert held_out_accuracy(panel) >= 0.35
    out = learning.activity_classifier(spark, mid_dir)
    labels = {r.top_activity for r in panel.select("top_activity").distinct().collect()} - {None}
    rows = out.collect()
    assert {r.predicted_activity for r in rows} <= labels
    readable = panel_reports.sector_mix(spark, mid_dir).where(F.col("agro_share").isNotNull()).count()
    assert len(rows) == readable
