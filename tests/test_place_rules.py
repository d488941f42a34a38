"""Gap filling and calendar-year comparisons on a made-up panel."""

from almanac.operators import place_metrics as pm

PANEL = "municipality_code bigint, year int, gdp_value double"


def test_gap_interpolation(spark):
    panel = spark.createDataFrame(
        [(1, 2010, 10.0), (1, 2013, 40.0), (1, 2014, None), (1, 2016, 60.0), (2, 2012, 5.0)], PANEL
    )
    got = sorted(tuple(r) for r in pm.gap_interpolation(panel).collect())
    want = [
        (1, 2010, 10.0, False), (1, 2011, 20.0, True), (1, 2012, 30.0, True), (1, 2013, 40.0, False),
        (1, 2014, 40.0 + 20.0 / 3, True), (1, 2015, 40.0 + 40.0 / 3, True), (1, 2016, 60.0, False),
        (2, 2012, 5.0, False),
    ]
    assert [(c, y, i) for c, y, _, i in got] == [(c, y, i) for c, y, _, i in want]
    assert all(abs(g[2] - w[2]) < 1e-9 for g, w in zip(got, want))


def test_calendar_yoy_needs_the_previous_year(spark):
    panel = spark.createDataFrame(
        [(1, 2010, 10.0), (1, 2011, 15.0), (1, 2013, 30.0), (2, 2010, 0.0), (2, 2011, 3.0), (3, 2010, None), (3, 2011, 1.0)],
        PANEL,
    )
    got = sorted(tuple(r) for r in pm.calendar_yoy(panel).collect())
    assert got == [(1, 2011, 15.0, 10.0, 50.0), (2, 2011, 3.0, 0.0, None)]
