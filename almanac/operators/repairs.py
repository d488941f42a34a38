"""Figures that plain reading loses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions import read_figure, read_written_figure
from almanac.sources.tables import RAW_FIGURES

PARTS = [c for c in RAW_FIGURES if c != "gdp_value"]


def repaired_accounts(panel: DataFrame) -> DataFrame:
    """The six figures of each place-year, as far as they can be recovered,
    and the names of the ``repaired`` ones.

    ``panel`` holds the figures as delivered text.  Comma decimals and
    whole-unit amounts are read first; then a single figure that is still
    missing follows from GDP being the sum of the others, rounded to three
    decimals.  Figures that read plainly are never changed."""
    read = panel.select("municipality_code", "year", *[read_figure(c).alias(f"_plain_{c}") for c in RAW_FIGURES],
                        *[read_written_figure(c).alias(c) for c in RAW_FIGURES])
    missing = sum((F.col(c).isNull().cast("int") for c in RAW_FIGURES), F.lit(0))
    known = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in PARTS), F.lit(0.0))
    solved = {c: F.col("gdp_value") - known for c in PARTS} | {"gdp_value": known}
    full = read.withColumns({f"_full_{c}": F.when(missing == 1, F.round(solved[c], 3)) for c in RAW_FIGURES})
    figures = {c: F.coalesce(F.col(c), F.col(f"_full_{c}")) for c in RAW_FIGURES}
    names = [F.when(F.col(f"_plain_{c}").isNull() & figures[c].isNotNull(), F.lit(c)) for c in sorted(RAW_FIGURES)]
    return full.select("municipality_code", "year", *[v.alias(c) for c, v in figures.items()], F.array_compact(F.array(*names)).alias("repaired"))
