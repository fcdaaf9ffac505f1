"""Calendar columns: weekday names, Monday weeks, period labels, weekday counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("daily", "weekly", "monthly")


def weekday_name(d: Column) -> Column:
    """English weekday name, Monday..Sunday."""
    return F.date_format(d, "EEEE")


def week_start(d: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", d).cast("date")


def day_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def week_label(d: Column) -> Column:
    """'<Monday>/<Sunday>' of the Monday-to-Sunday week holding the date."""
    monday = week_start(d)
    return F.concat_ws("/", day_label(monday), day_label(F.date_add(monday, 6)))


def month_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def period_label(d: Column, period: str) -> Column:
    """Day, week or month label of a date; any other period is an error."""
    if period == "daily":
        return day_label(d)
    if period == "weekly":
        return week_label(d)
    if period == "monthly":
        return month_label(d)
    raise ValueError(f"period must be one of {PERIODS}, not {period!r}")


def _weekdays_before(offset: Column) -> Column:
    """Monday-Friday days among the first `offset` days of a week-aligned run."""
    return F.floor(offset / 7) * 5 + F.least(F.pmod(offset, F.lit(7)), F.lit(5))


def weekdays_between(start: Column, end: Column) -> Column:
    """Number of Monday-Friday days in the inclusive range [start, end]; 0 when end < start.

    Closed form, no per-day rows: with w = weekday of start (Monday = 0) and
    n = number of days, the count is g(w + n) - g(w) where
    g(x) = 5 * (x div 7) + min(x mod 7, 5).
    """
    w = F.pmod(F.dayofweek(start) + 5, F.lit(7))
    n = F.greatest(F.datediff(end, start) + 1, F.lit(0))
    return (_weekdays_before(w + n) - _weekdays_before(w)).cast("int")


def days_between(start: Column, end: Column) -> Column:
    """Calendar days in the inclusive range [start, end]; 0 when end < start."""
    return F.greatest(F.datediff(end, start) + 1, F.lit(0))
