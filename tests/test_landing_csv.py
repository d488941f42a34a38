"""Reading delivered CSV files with their own delimiter, encoding and
header spelling.  The files and rows are made up for the test."""

import datetime as dt
import os

from almanac.operators.headers import schema_drift
from almanac.sources.landing import read_delivered_csv
from almanac.sources.tables import SCHEMAS


def write(path, text, encoding):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_empty_manifest_gives_the_raw_schema(spark, tmp_path):
    from almanac.sources.tables import RAW_SCHEMA

    files = spark.createDataFrame([], SCHEMAS["source_files"])
    out = read_delivered_csv(spark, files, str(tmp_path))
    assert out.schema == RAW_SCHEMA and out.count() == 0
