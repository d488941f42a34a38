"""Name and header text handling."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(c: str | Column) -> Column:
    """Entity key of a written name: outer U+0020 spaces removed, upper-cased.

    Spark's ``trim`` removes only U+0020, so tabs, no-break spaces, inner
    spaces and accents stay, and no Unicode normalisation happens: composed
    and decomposed spellings remain different entities.
    """
    return F.upper(F.trim(_col(c)))


def normalise_header(c: str | Column) -> Column:
    """A header cell as a column name: outer whitespace removed, lower-cased,
    every space replaced by '_' (a doubled space gives '__'), commas deleted.
    Accents, dots and other punctuation stay."""
    stripped = F.regexp_replace(_col(c), r"(?U)^[\s\x1C-\x1F]+|[\s\x1C-\x1F]+\z", "")
    return F.regexp_replace(F.regexp_replace(F.lower(stripped), " ", "_"), ",", "")


def normalise_header_text(cell: str) -> str:
    """Driver-side twin of :func:`normalise_header` for DataFrame column names."""
    return cell.strip().lower().replace(" ", "_").replace(",", "")


def fold_name(c: str | Column) -> Column:
    """A name for loose comparison: all outer whitespace (spaces, tabs,
    no-break spaces) trimmed, case-folded and composed to NFC.

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF; it is only used on comparison keys.
    """

    def fold(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(s: str) -> str:
            return unicodedata.normalize("NFC", unicodedata.normalize("NFC", s.strip()).casefold())

        return names.map(one, na_action="ignore")

    # Defined inside the function so that it is shipped to Python workers by
    # value and needs no import of this package there.
    return F.pandas_udf(fold, "string")(_col(c))
