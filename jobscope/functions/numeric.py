"""Recognising decimal numbers held in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope.schema import WHITESPACE_CLASS

# Optional sign, digits with an optional fraction, optional exponent, with
# white space allowed around it.
DECIMAL_NUMBER = (
    rf"^[{WHITESPACE_CLASS}]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
    rf"(?:[eE][+-]?[0-9]+)?[{WHITESPACE_CLASS}]*\z"
)


# White space at either end; the end run may only start after a non-space,
# so a long inner run is not rescanned from each of its positions.
TRIM = rf"^[{WHITESPACE_CLASS}]++|(?<![{WHITESPACE_CLASS}])[{WHITESPACE_CLASS}]++\z"


def is_decimal_number(value: Column) -> Column:
    """True where a string is a plain decimal number (no NaN, hex or suffix)."""
    return value.rlike(DECIMAL_NUMBER)


def decimal_value(value: Column) -> Column:
    """The value as a double where it is a decimal number, else null."""
    trimmed = F.regexp_replace(value, TRIM, "")
    return F.when(is_decimal_number(value), trimmed.try_cast("double"))
