"""Column expressions for interview dates and month indices."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def interview_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, defaulting a null day to 1. Return null for invalid dates."""
    month_start = F.make_date(
        F.when(year.between(1, 9999), year),
        F.when(month.between(1, 12), month),
        F.lit(1),
    )
    day = F.coalesce(day, F.lit(1))
    return F.when(
        day.between(1, F.dayofmonth(F.last_day(month_start))),
        F.date_add(month_start, day - 1),
    )


def trunc_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def to_month_index(date: Column | str) -> Column:
    """Convert a date to an index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date) - 1


def from_month_index(index: Column) -> Column:
    """Convert an index from `to_month_index` back to the first day of its month."""
    return F.make_date(F.floor(index / 12).cast("int"), F.pmod(index, 12) + 1, F.lit(1))
