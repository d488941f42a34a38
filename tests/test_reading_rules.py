"""Lenient number reading against a plain-Python statement of the rules,
on generated texts (made up by hypothesis: digits, signs, dots, commas,
exponents, spaces, letters)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from almanac.functions import read_figure, read_year

TEXT = st.text(alphabet="0123456789+-.,eE xn/d\t", min_size=0, max_size=12)
PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def figure_rule(t):
    if t is None:
        return None
    s = t.strip(" ")
    return float(s) if PLAIN.fullmatch(s) else None


def year_rule(t):
    if t is None:
        return None
    s = re.sub(r"\.[0-9]*$", "", t.strip(" "))
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60))
def test_reading_matches_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", read_figure("t").alias("v"), read_year("t").alias("y")).collect()
    for r in rows:
        assert r.v == figure_rule(r.t), r.t
        assert r.y == year_rule(r.t), r.t
