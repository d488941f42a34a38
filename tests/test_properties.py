"""Properties of silver and gold on generated raw rows.

The rows are invented by hypothesis: a few names with spelling variants,
years with dirt, and figures that are numbers, negatives or junk text.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from almanac.operators.silver import to_silver
from almanac.sources.tables import RAW_SCHEMA

NAMES = st.sampled_from(["São João", " são joão", "ÓLEO ", "Zebu", "zebu\t", None, "São João"])
YEARS = st.sampled_from(["2010", " 2011 ", "2012.0", "x", None, "2013"])
FIGURES = st.one_of(
    st.sampled_from(["n/d", "-", "1,5", "", None, "0", "-2.5"]),
    st.decimals(min_value=0, max_value=10**6, places=3, allow_nan=False, allow_infinity=False).map(str),
)
ROWS = st.lists(st.tuples(NAMES, YEARS, FIGURES), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def raw_frame(spark, rows):
    full = [(1, y, "AA", 1, n, v, None, None, None, None, None, None) for n, y, v in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


@SETTINGS
@given(rows=ROWS)
def test_partitioning_does_not_change_exact_sums(spark, rows):
    raw = raw_frame(spark, rows)
    one = sorted(to_silver(raw.coalesce(1), scale=3).collect(), key=str)
    many = sorted(to_silver(raw.repartition(7), scale=3).collect(), key=str)
    assert one == many


def test_extra_keys_keep_places_apart(spark):
    rows = [(1, "2015", "AA", 10, "Zebu", "1", None, None, None, None, None, None),
            (1, "2015", "BB", 20, "ZEBU", "2", None, None, None, None, None, None)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    assert to_silver(raw).count() == 1
    apart = to_silver(raw, extra_keys=["municipality_code"])
    assert {(r.municipality_code, r.value) for r in apart.collect()} == {(10, 1.0), (20, 2.0)}
