"""Quick looks at a table: preview and per-column profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def preview(df: DataFrame, n: int = 5) -> tuple[list[str], DataFrame]:
    """The table's column names in order and at most ``n`` of its rows,
    unchanged.  ``limit`` stops reading once ``n`` rows are found."""
    return list(df.columns), df.limit(n)


def _as_text(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def profile(df: DataFrame) -> DataFrame:
    """Rows, NULLs, minimum and maximum of every column in one pass.

    Strings compare by code point and numbers numerically; minimum and
    maximum are reported as text."""
    fields = [f for f in df.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [
            F.count_if(c.isNull()).alias(f"_n{i}"),
            _as_text(F.min(c), f.dataType).alias(f"_lo{i}"),
            _as_text(F.max(c), f.dataType).alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    positions = {f.name: df.columns.index(f.name) + 1 for f in fields}
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(positions[f.name]).alias("position"),
                F.col("_rows").alias("row_count"),
                F.col(f"_n{i}").alias("null_count"),
                F.col(f"_lo{i}").alias("min_value"),
                F.col(f"_hi{i}").alias("max_value"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.explode(rows).alias("_r")).select("_r.*")
