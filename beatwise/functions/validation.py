"""Validity tests for landed text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All patterns end at \z, the very end of the text; $ would let a final line break through.
# YYYY-MM with a month from 01 to 12.
YEAR_MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# A plain decimal number: optional sign, digits with an optional fraction, no spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Two-digit day, two-digit month, four-digit year separated by slashes.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def is_year_month(c: Column) -> Column:
    """True for valid YYYY-MM text; false for anything else, null included."""
    return F.coalesce(c.rlike(YEAR_MONTH_PATTERN), F.lit(False))


def coordinate_value(c: Column) -> Column:
    """The number a coordinate text holds, or null when the text is not a plain decimal."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def is_valid_coordinate(c: Column, limit: float) -> Column:
    """Null and empty text are valid (no coordinate); otherwise a decimal within +-limit."""
    value = coordinate_value(c)
    return c.isNull() | (c == "") | F.coalesce(value.between(-limit, limit), F.lit(False))
