"""Positions inside very large groups without sending a group to one task.

A window partitioned by year alone sorts every entity of a year in a single
task.  Here the rows are range-partitioned on (group, order) instead, so a
year is spread over many tasks; each task numbers its slice, and a small
table of per-slice totals turns local positions into group-wide ones.  The
range-partitioned data is checkpointed to the shared folder first, so the
sampled partition bounds are fixed and survive lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.storage import reliable_checkpoint, small_side


def prefix_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    weight: str | None = None,
    before: str = "before",
    total: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``before``: the sum of ``weight`` (1 per row by default) over the
    rows of the same group that come earlier in ``order``.

    ``before + 1`` is the 1-based row number when no weight is given.  With
    ``total`` the group's full sum is added too.  Group keys may be NULL.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_order = [F.col(g).asc_nulls_first() for g in groups]
    w = F.lit(1).cast("long") if weight is None else F.col(weight)
    sliced = reliable_checkpoint(
        df.withColumn("_w", w)
        .repartitionByRange(parts, *group_order, *order)
        .withColumn("_slice", F.spark_partition_id())
    )

    local = Window.partitionBy("_slice", *groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    numbered = sliced.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))

    slices = sliced.groupBy("_slice", *groups).agg(F.sum("_w").alias("_slice_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slices = slices.withColumn(
        "_offset", F.coalesce(F.sum("_slice_sum").over(earlier), F.lit(0))
    )
    if total:
        slices = slices.withColumn(total, F.sum("_slice_sum").over(Window.partitionBy(*groups)))
    slices = slices.drop("_slice_sum")

    renamed = slices.select(
        *[F.col(c).alias(f"_k_{c}") for c in ["_slice", *groups]],
        *[c for c in slices.columns if c not in ["_slice", *groups]],
    )
    renamed = small_side(renamed)
    cond = [numbered[c].eqNullSafe(renamed[f"_k_{c}"]) for c in ["_slice", *groups]]
    joined = numbered.join(renamed, cond, "inner")
    out = joined.withColumn(before, F.col("_offset") + F.col("_local"))
    drop = ["_w", "_slice", "_local", "_offset", *[f"_k_{c}" for c in ["_slice", *groups]]]
    return out.drop(*drop)


def row_number_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    name: str = "row_number",
    total: str | None = None,
) -> DataFrame:
    """1-based row number in ``order`` within each group, distributed."""
    out = prefix_within(df, groups, order, before="_before", total=total)
    return out.withColumn(name, F.col("_before") + 1).drop("_before")
