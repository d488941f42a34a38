"""Declared schemas of the landing-zone tables and their readers.

Raw account rows keep every figure as the text the delivered file carried;
reading them with a declared schema avoids an inference pass and fixes the
column types whatever the files contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_FIGURES = [
    "agro_value",
    "industry_value",
    "services_value",
    "public_admin_value",
    "taxes_value",
    "gdp_value",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("year", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("municipality_code", T.LongType()),
        T.StructField("municipality_name", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in RAW_FIGURES],
        T.StructField("top_activity", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

SCHEMAS = {
    "accounts_raw": RAW_SCHEMA,
    "source_files": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("vintage", T.IntegerType()),
            T.StructField("arrived_at", T.TimestampType()),
            T.StructField("raw_headers", T.ArrayType(T.StringType())),
            T.StructField("declared_rows", T.LongType()),
            T.StructField("delimiter", T.StringType()),
            T.StructField("encoding", T.StringType()),
        ]
    ),
    "places": T.StructType(
        [
            T.StructField("municipality_code", T.LongType()),
            T.StructField("official_name", T.StringType()),
            T.StructField("state_code", T.IntegerType()),
            T.StructField("created_year", T.IntegerType()),
            T.StructField("area_km2", T.DoubleType()),
            T.StructField("is_capital", T.BooleanType()),
        ]
    ),
    "place_changes": T.StructType(
        [
            T.StructField("change_id", T.LongType()),
            T.StructField("municipality_code", T.LongType()),
            T.StructField("change_type", T.StringType()),
            T.StructField("effective_year", T.IntegerType()),
            T.StructField("new_name", T.StringType()),
            T.StructField("new_state_code", T.IntegerType()),
            T.StructField("recorded_at", T.TimestampType()),
        ]
    ),
    "population_estimates": T.StructType(
        [
            T.StructField("municipality_code", T.LongType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("population", T.LongType()),
            T.StructField("vintage", T.IntegerType()),
            T.StructField("published_at", T.TimestampType()),
        ]
    ),
    "states": T.StructType(
        [
            T.StructField("state_code", T.IntegerType()),
            T.StructField("state_abbr", T.StringType()),
            T.StructField("state_name", T.StringType()),
            T.StructField("region_code", T.IntegerType()),
            T.StructField("region_name", T.StringType()),
        ]
    ),
    "deflators": T.StructType(
        [
            T.StructField("year", T.IntegerType()),
            T.StructField("price_index", T.DoubleType()),
            T.StructField("base_year", T.IntegerType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its declared schema when it
    has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw account rows, every figure still text."""
    return read_table(spark, data_dir, "accounts_raw")
