"""Bronze to silver: clean raw rows and consolidate them per entity and year.

The silver key is the cleaned written name alone: different places sharing
a name merge (pass ``extra_keys`` to keep them apart), composed and
decomposed accents stay apart, and repeated raw rows add up.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions import clean_name, read_figure, read_year
from almanac.functions.text import normalise_header_text

SILVER_COLUMNS = ["entity", "year", "value"]


def normalise_headers(df: DataFrame) -> DataFrame:
    """Rename every column by the header rule (strip, lower-case, space to
    '_', delete commas).  Renames by position, so names containing dots work;
    raises when two columns normalise to the same name."""
    names = [normalise_header_text(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(
                f"header collision: {seen[name]!r} and {raw!r} both normalise to {name!r}"
            )
        seen[name] = raw
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Map source column names to ours; every source name must exist."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}; have {df.columns}")
    return df.withColumnsRenamed(dict(mapping))


def cleaned_rows(
    raw: DataFrame,
    entity: str = "municipality_name",
    year: str = "year",
    value: str = "agro_value",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """One (entity, year, value) row per raw row, before the value filter.
    ``extra_keys`` are raw columns kept as they are, ahead of the others."""
    return raw.select(
        *extra_keys,
        clean_name(entity).alias("entity"),
        read_year(year).alias("year"),
        read_figure(value).alias("value"),
    )


def summed(value: str = "value", scale: int | None = None) -> F.Column:
    """Sum of a double column.  With ``scale`` the values are rounded to
    that many decimals and summed exactly as decimals, then returned as a
    double: the result no longer depends on the order rows are added in.
    Such a sum cannot carry NaN or infinity."""
    if scale is None:
        return F.sum(value)
    exact = F.round(F.col(value), scale).cast(f"decimal(38,{scale})")
    return F.sum(exact).cast("double")


def kept_by_value(rows: DataFrame) -> DataFrame:
    """Keep rows whose value reads as a number >= 0 (zero kept)."""
    return rows.where(F.col("value") >= 0)


def to_silver(
    raw: DataFrame,
    entity: str = "municipality_name",
    year: str = "year",
    value: str = "agro_value",
    scale: int | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Silver: the kept rows summed per (entity, year); NULL entity or year
    form groups of their own.  Planned as a partial (map-side) and a final
    hash aggregate, so a hot name costs one row per task before the shuffle.

    The key is the cleaned name alone, so different places sharing a name
    merge; ``extra_keys`` (for example ``["municipality_code"]``) keeps them
    apart.  ``scale`` sums exactly as decimals (see :func:`summed`)."""
    present = raw.where(F.col(value).isNotNull())  # reaches the scan as a pushed filter
    return (
        kept_by_value(cleaned_rows(present, entity, year, value, extra_keys))
        .groupBy(*extra_keys, "entity", "year")
        .agg(summed("value", scale).alias("value"))
    )


def silver_from_text_values(
    df: DataFrame, entity: str, year: str, value: str
) -> DataFrame:
    """Silver from any bronze table whose measure column may already be
    numeric (as after CSV inference): the measure is read as text first."""
    return to_silver(
        df.withColumn(value, F.col(value).cast("string")).withColumn(
            year, F.col(year).cast("string")
        ),
        entity,
        year,
        value,
    )
