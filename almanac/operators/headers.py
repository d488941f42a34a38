"""Header normalisation and schema drift of delivered files.

Each file's header is an array on its manifest row; everything here is
computed per row with array functions, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions import normalise_header

EXPECTED = [
    "year",
    "state",
    "municipality_code",
    "municipality_name",
    "agro_value",
    "industry_value",
    "services_value",
    "public_admin_value",
    "taxes_value",
    "gdp_value",
    "top_activity",
]
REQUIRED = ["year", "municipality_name", "agro_value"]


def _names(headers: str = "raw_headers") -> F.Column:
    return F.transform(F.col(headers), lambda h: normalise_header(h))


def header_cells(files: DataFrame) -> DataFrame:
    """One row per (file, header position) with the normalised name and
    whether another cell of the same file normalises to it too."""
    names = _names()
    cells = F.transform(
        F.col("raw_headers"),
        lambda h, i: F.struct(
            (i + 1).alias("position"),
            h.alias("raw_header"),
            normalise_header(h).alias("normalised_name"),
            (F.size(F.filter(names, lambda n: n == normalise_header(h))) > 1).alias("collides"),
        ),
    )
    return files.select("file_id", F.explode(cells).alias("_c")).select(
        "file_id",
        F.col("_c.position").cast("int").alias("position"),
        "_c.raw_header",
        "_c.normalised_name",
        "_c.collides",
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Expected columns missing and unexpected columns present per file, and
    whether silver can be built from it."""
    names = _names()
    expected = F.array(*[F.lit(n) for n in EXPECTED])
    required = F.array(*[F.lit(n) for n in REQUIRED])
    no_collision = F.size(names) == F.size(F.array_distinct(names))
    usable = (F.size(F.array_except(required, names)) == 0) & no_collision
    return files.select(
        "file_id",
        "vintage",
        F.array_sort(F.array_except(expected, names)).alias("missing"),
        F.array_sort(F.array_except(names, expected)).alias("unexpected"),
        usable.alias("usable"),
    )


def set_aside(files: DataFrame, required: list[str] = REQUIRED) -> DataFrame:
    """The files that can't be read by their headers, with the ``reason``: a
    required column is missing or occurs more than once.  Doubled inner spaces
    count as one."""
    names = F.transform("raw_headers", lambda h: F.regexp_replace(normalise_header(F.coalesce(h, F.lit(""))), "_+", "_"))
    reasons = []
    for column in required:
        times = F.coalesce(F.size(F.filter(names, lambda n: n == column)), F.lit(0))
        reasons.append(F.when(times == 0, f"{column} is missing").when(times > 1, F.concat(F.lit(f"{column} occurs "), times, F.lit(" times"))))
    return files.select("file_id", "path", F.array_join(F.array(*reasons), "; ").alias("reason")).where(F.col("reason") != "")
