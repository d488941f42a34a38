"""The current panel: one row per municipality code and year.

Files overlap: vintages revise each other and files are re-sent.  For each
(municipality_code, year) the row from the file that arrived last wins, ties
going to the larger file_id; rows whose file is missing from the manifest have
no arrival time and lose to any file that has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions import read_figure, read_year
from almanac.sources.tables import RAW_FIGURES

PANEL_COLUMNS = [
    "municipality_code",
    "year",
    "file_id",
    "vintage",
    "state",
    "municipality_name",
    *RAW_FIGURES,
    "top_activity",
]


def keyed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with a non-null code and a readable year, year as int."""
    return raw.withColumn("year", read_year("year")).where(
        F.col("municipality_code").isNotNull() & F.col("year").isNotNull()
    )


def with_arrival(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each row's file arrival time and vintage.  The manifest has one
    small row per file; Spark broadcasts it when its measured size is under
    the broadcast threshold and shuffles otherwise."""
    manifest = files.select("file_id", "arrived_at", "vintage")
    return rows.join(manifest, "file_id", "left")


VALUE_COLUMNS = ["state", "municipality_name", *RAW_FIGURES, "top_activity"]


#: The order in which columns decide between differing rows that one file holds for the same key.
TIE_BREAK = [
    "gdp_value", "agro_value", "state", "industry_value", "services_value", "public_admin_value", "taxes_value",
    "municipality_name", "top_activity",
]


def deciding_columns(used: list[str]) -> list[str]:
    """The columns of :data:`TIE_BREAK` up to the last one in ``used``.  Rows
    that are equal in them are equal in all columns in use, so every report
    picks the same values and later columns need not be read."""
    return TIE_BREAK[: max((TIE_BREAK.index(c) + 1 for c in used), default=0)]


def version_order(used: list[str]) -> list:
    """Latest arrival first, ties by larger file_id, then by row_order."""
    return [F.col("arrived_at").desc_nulls_last(), F.col("file_id").desc(), *row_order(used)]


def row_order(used: list[str]) -> list:
    """The order of rows that one file holds for the same key (raw text)."""
    return [F.col(c).asc_nulls_first() for c in deciding_columns(used)]


def current_panel(
    raw: DataFrame,
    files: DataFrame,
    columns: list[str] | None = None,
    figures_as_double: bool = True,
) -> DataFrame:
    """Resolve overlapping vintages and re-sent files into the current panel.

    ``columns`` names the value columns the caller needs (all by default);
    only those, the keys, file_id and vintage are returned.  Those that
    decide between differing rows of one file are read too.  One shuffle on (code, year); each group holds only the few versions of one
    place-year, and the rank filter is planned as a group limit that already
    runs before the shuffle.
    """
    used = VALUE_COLUMNS if columns is None else [c for c in VALUE_COLUMNS if c in columns]
    unknown = set(columns or []) - set(VALUE_COLUMNS)
    if unknown:
        raise ValueError(f"unknown panel columns: {sorted(unknown)}")
    rows = with_arrival(
        keyed_rows(raw.select("file_id", "year", "municipality_code", *deciding_columns(used))), files
    )
    latest = Window.partitionBy("municipality_code", "year").orderBy(*version_order(used))
    ranked = rows.withColumn("_version", F.row_number().over(latest)).where(
        F.col("_version") == 1
    )
    out = [
        (read_figure(c) if figures_as_double else F.col(c)).alias(c) if c in RAW_FIGURES else F.col(c)
        for c in used
    ]
    return ranked.select("municipality_code", "year", "file_id", "vintage", *out)


def with_state(panel: DataFrame, states: DataFrame) -> DataFrame:
    """Attach state_code and region_code by the row's state text, trimmed
    and upper-cased.  Unmatched or NULL states get NULL codes.  The state
    table is a fixed register of a few dozen rows, so it is broadcast."""
    register = F.broadcast(
        states.select(
            F.col("state_abbr").alias("_abbr"), "state_code", "region_code"
        )
    )
    keyed = panel.withColumn("_abbr", F.upper(F.trim("state")))
    return keyed.join(register, "_abbr", "left").drop("_abbr")
