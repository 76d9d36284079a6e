"""Column expressions for ages, durations and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.schemas import DAY

DAYS_PER_YEAR = 365.25


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole days from `start` to `end`, negative if `end` is earlier."""
    return F.datediff(end, start).cast("bigint")


def age_days(
    created_on: Column | str = "created_on", snapshot_date: Column | str = DAY
) -> Column:
    """Return the age of a channel or video on the snapshot date, in days."""
    return days_between(created_on, snapshot_date)


def age_years(
    created_on: Column | str = "created_on", snapshot_date: Column | str = DAY
) -> Column:
    """Return the age of a channel or video on the snapshot date, in fractional years."""
    return days_between(created_on, snapshot_date) / DAYS_PER_YEAR


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, rounded to four decimal places."""
    return F.round(seconds / 60, 4)


def rate(numerator: Column, denominator: Column) -> Column:
    """Divide `numerator` by `denominator`, returning null if the denominator is not positive."""
    return numerator / F.when(denominator > 0, denominator)


def array_median(values: Column) -> Column:
    """Return the median of a small numeric array, averaging the two middle values if its length is even."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1)) / 2
        + F.get(sorted_values, F.shiftright(size, 1)) / 2
    )
