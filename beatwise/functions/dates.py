"""Date helpers: strict day/month/year parsing, weekday numbering, calendar age."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatwise.functions.validation import DAY_MONTH_YEAR_PATTERN


def parse_day_month_year(c: Column) -> Column:
    """Date from exact ``DD/MM/YYYY`` text; null for other layouts or impossible dates."""
    return F.when(c.rlike(DAY_MONTH_YEAR_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))


def month_start(year_month: Column) -> Column:
    """First day of a ``YYYY-MM`` month, null when the text is not a month."""
    return F.try_to_date(F.concat(year_month, F.lit("-01")), "yyyy-MM-dd")


def weekday_sunday_zero(d: Column) -> Column:
    """Weekday number with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(d) - 1).cast("long")


def display_day_mon_year(d: Column) -> Column:
    """``05 Aug 2024`` style text."""
    return F.date_format(d, "dd MMM yyyy")


def calendar_age(end: Column, start: Column) -> tuple[Column, Column, Column]:
    """Years, months and days from ``start`` to ``end``, subtracted field by field.

    Negative days borrow a month and add the length of the start date's month;
    negative months borrow a year. When end is before start the age is taken
    from end to start and negated.
    """
    forward = end >= start
    lo = F.when(forward, start).otherwise(end)
    hi = F.when(forward, end).otherwise(start)
    days = F.dayofmonth(hi) - F.dayofmonth(lo)
    months = F.month(hi) - F.month(lo)
    years = F.year(hi) - F.year(lo)
    borrow_day = days < 0
    days = F.when(borrow_day, days + F.dayofmonth(F.last_day(lo))).otherwise(days)
    months = F.when(borrow_day, months - 1).otherwise(months)
    borrow_month = months < 0
    months = F.when(borrow_month, months + 12).otherwise(months)
    years = F.when(borrow_month, years - 1).otherwise(years)
    sign = F.when(forward, F.lit(1)).otherwise(F.lit(-1))
    return ((years * sign).cast("long"), (months * sign).cast("long"), (days * sign).cast("long"))


def month_index(year_month: Column) -> Column:
    """Number of a valid ``YYYY-MM`` month; the difference of two is the number of calendar months between them."""
    return F.substring(year_month, 1, 4).cast("long") * 12 + F.substring(year_month, 6, 2).cast("long")
