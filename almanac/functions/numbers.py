"""Lenient reading of numbers that arrive as text.

Raw figures and years are kept as delivered.  These expressions read them
without ever failing, whatever the session's ANSI setting: a text that is not
a plain decimal number becomes NULL instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional '.' fraction,
# optional exponent.  '1,5', 'n/d', '-' and '' do not match.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer year after a trailing '.digits' has been dropped.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_figure(c: str | Column) -> Column:
    """The text as a double when, with outer spaces trimmed, it is a plain
    decimal number; NULL otherwise."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


# A whole-unit amount with a comma tail, and a decimal number with a comma.
WHOLE_UNITS = r"^[+-]?[0-9]+,000\z"
COMMA_DECIMAL = r"^[+-]?[0-9]+,[0-9]+\z"


def read_written_figure(c: str | Column) -> Column:
    """Like :func:`read_figure`, but also reads how people write numbers by
    hand: '1,5' is 1.5, and '1234567,000' is an amount in whole currency units,
    1234.567 thousand."""
    text = F.trim(_col(c))
    return (
        F.when(text.rlike(WHOLE_UNITS), F.regexp_replace(text, ",000$", "").try_cast("double") / 1000)
        .when(text.rlike(COMMA_DECIMAL), F.replace(text, F.lit(","), F.lit(".")).try_cast("double"))
        .otherwise(read_figure(c))
    )


def read_year(c: str | Column) -> Column:
    """The year text trimmed, a trailing '.digits' dropped, read as an int.

    '2015', ' 2015 ' and '2015.0' give 2015; 'x', '20l6', '' and NULL give
    NULL, as does a number outside the int range.
    """
    text = F.regexp_replace(F.trim(_col(c)), r"\.[0-9]*\z", "")
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("int"))


def figure_outcome(c: str | Column) -> Column:
    """How a figure text reads: 'null', 'unreadable', 'negative', 'zero' or
    'positive'."""
    raw = _col(c)
    value = read_figure(raw)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(value.isNull(), F.lit("unreadable"))
        .when(value < 0, F.lit("negative"))
        .when(value == 0, F.lit("zero"))
        .otherwise(F.lit("positive"))
    )


def first_digit(c: str | Column) -> Column:
    """Leading significant digit (1-9) of a positive plain-decimal text.

    Taken from the text's mantissa, so 0.0042 gives 4 and 2e3 gives 2 with no
    floating-point rounding; NULL unless the text reads as a positive number.
    """
    text = F.trim(_col(c))
    mantissa = F.regexp_replace(text, r"[eE].*$", "")
    digit = F.regexp_extract(mantissa, r"[1-9]", 0)
    return F.when(read_figure(text) > 0, digit.cast("int"))
