"""Exact percentages.

Reports show ``100 * part / whole`` rounded to one decimal with halves away
from zero. Doing that in doubles misrounds values that sit on a half, so the
rounding is done in integers: ``floor((|n| * 2000 + d) / (2 * d))`` tenths,
with the sign put back afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_tenths(num, den) -> Column:
    """``100 * num / den`` in tenths, rounded half away from zero; null when den is 0 or null."""
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    sign = (F.signum(n) * F.signum(d)).cast("long")
    magnitude = F.call_function("div", F.abs(n) * 2000 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, sign * magnitude)


def exact_percent(num, den) -> Column:
    """Rounded percentage as a double (the tenths divided by ten, correctly rounded)."""
    return rounded_tenths(num, den).cast("double") / F.lit(10.0)


def exact_percent_decimal(num, den, precision: int = 4) -> Column:
    """Rounded percentage as ``decimal(precision, 1)``."""
    tenths = rounded_tenths(num, den).cast("decimal(20,0)")
    return (tenths / F.lit(10)).cast(f"decimal({precision},1)")


def ratio(num, den) -> Column:
    """Unrounded ``num / den`` as a double; null when den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
