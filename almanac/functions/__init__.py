"""Column-level helpers: name cleaning, lenient number reading, headers."""

from almanac.functions.numbers import (
    PLAIN_NUMBER,
    figure_outcome,
    first_digit,
    read_figure,
    read_written_figure,
    read_year,
)
from almanac.functions.text import clean_name, fold_name, normalise_header

__all__ = [
    "PLAIN_NUMBER",
    "clean_name",
    "figure_outcome",
    "first_digit",
    "fold_name",
    "normalise_header",
    "read_figure",
    "read_written_figure",
    "read_year",
]
