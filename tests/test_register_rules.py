"""Register history rules on a made-up register."""

import datetime as dt

from almanac.operators.register import homonyms, register_history
from almanac.sources.tables import SCHEMAS


def test_history_intervals(spark):
    places = spark.createDataFrame(
        [(1, "Alfa", 11, None, None, False), (2, "Beta", 12, 2014, None, False), (3, "Alfa", 13, None, None, True)],
        SCHEMAS["places"],
    )
    t = dt.datetime
    changes = spark.createDataFrame(
        [
            (10, 1, "rename", 2015, "Gama", None, t(2015, 1, 1)),
            (11, 1, "rename", 2015, "Gama", None, t(2016, 1, 1)),      # the same change recorded again
            (12, 1, "rename", 2018, "Delta", None, t(2018, 1, 1)),
            (13, 1, "rename", 2018, "Epsilon", None, t(2019, 1, 1)),   # later record of that year wins
            (14, 1, "state_transfer", 2018, None, 21, t(2018, 2, 1)),
            (15, 2, "rename", 2012, "Zeta", None, t(2012, 1, 1)),      # before creation: applies from it
            (16, 3, "rename", 2016, None, None, t(2016, 1, 1)),        # no new name: the name stays
            (17, 9, "rename", 2016, "Nowhere", None, t(2016, 1, 1)),   # unknown place: ignored
        ],
        SCHEMAS["place_changes"],
    )
    hist = register_history(places, changes)
    got = sorted(tuple(r) for r in hist.collect())
    assert got == [
        (1, 2010, 2015, "Alfa", 11),
        (1, 2015, 2018, "Gama", 11),
        (1, 2018, None, "Epsilon", 21),
        (2, 2014, None, "Zeta", 12),
        (3, 2010, 2016, "Alfa", 13),
        (3, 2016, None, "Alfa", 13),
    ]
    shared = {(r.name, r.year): (r.codes, r.states) for r in homonyms(hist).collect()}
    assert shared == {("ALFA", y): (2, 2) for y in range(2010, 2015)}
