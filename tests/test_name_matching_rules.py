"""Resolving silver names to register codes on a made-up register."""

from almanac.operators.register import name_to_code

HISTORY = "municipality_code bigint, valid_from int, valid_to int, name string, state_code int"
SILVER = "entity string, year int, value double"


def test_unique_ambiguous_and_unmatched(spark):
    history = spark.createDataFrame(
        [(1, 2010, 2015, "Alfa", 11), (1, 2015, None, " Gama", 11), (2, 2010, None, "alfa", 12), (3, 2012, None, "Beta", 13)],
        HISTORY,
    )
    silver = spark.createDataFrame(
        [("ALFA", 2012, 1.0), ("ALFA", 2016, 1.0), ("GAMA", 2016, 1.0), ("BETA", 2011, 1.0),
         ("BETA", 2012, 1.0), (None, 2012, 1.0), ("ALFA", None, 1.0)],
        SILVER,
    )
    got = {(r.entity, r.year): (list(r.codes), r.match) for r in name_to_code(silver, history).collect()}
    assert got == {
        ("ALFA", 2012): ([1, 2], "ambiguous"),
        ("ALFA", 2016): ([2], "unique"),
        ("GAMA", 2016): ([1], "unique"),  # register names are cleaned like silver names
        ("BETA", 2011): ([], "none"),
        ("BETA", 2012): ([3], "unique"),
    }
