"""Readers and writers: landing tables, CSV, lake tables and the warehouse."""

from almanac.sources.tables import (
    RAW_COLUMNS,
    RAW_FIGURES,
    RAW_SCHEMA,
    read_raw,
    read_table,
)
from almanac.sources.landing import read_delivered_csv

__all__ = [
    "RAW_COLUMNS",
    "RAW_FIGURES",
    "RAW_SCHEMA",
    "read_delivered_csv",
    "read_raw",
    "read_table",
]
