"""Fiscal keys and date arithmetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillweek.config import WeekWindow
from tillweek.functions.columns import ColumnOrName, as_column, fail_if_unparseable

DAYS_PER_WEEK = 7
WEEKS_PER_QUARTER = 13
WEEKS_PER_YEAR = 52
PERIODS_PER_QUARTER = 3
PERIODS_PER_YEAR = 12
DAYS_PER_QUARTER = WEEKS_PER_QUARTER * DAYS_PER_WEEK
DAYS_PER_YEAR = WEEKS_PER_YEAR * DAYS_PER_WEEK
SECONDS_PER_DAY = 86_400

# Quarter, period and week keys have the format YYYYNNN, so adding this advances a key by one year.
KEY_YEAR_STEP = 1000


def period_key(year: ColumnOrName, number: ColumnOrName) -> Column:
    """Build a sortable quarter or period key, e.g. 2024002 from 2024 and 2."""
    return as_column(year) * KEY_YEAR_STEP + as_column(number)


def key_year(key: ColumnOrName) -> Column:
    """Extract the year from a numeric fiscal key."""
    return F.floor(as_column(key) / KEY_YEAR_STEP).cast("int")


def key_number(key: ColumnOrName) -> Column:
    """Extract the quarter, period or week number from a numeric fiscal key."""
    return as_column(key) % KEY_YEAR_STEP


def week_year(week: ColumnOrName) -> Column:
    """Return the first four characters of a ``YYYYWWW`` week key, regardless of its length."""
    return F.substring(week, 1, 4)


def week_number(week: ColumnOrName) -> Column:
    """Return the last three characters of a ``YYYYWWW`` week key, regardless of its length."""
    return F.right(week, F.lit(3))


def parse_year(year: ColumnOrName) -> Column:
    """Parse a year string as an integer, failing the query on invalid input."""
    return fail_if_unparseable(as_column(year).try_cast("int"), year, "a fiscal year")


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a date-typed null if ``day`` is None."""
    return F.lit(day.isoformat() if day else None).cast("date")


def weeks_before(day: ColumnOrName, weeks: int) -> Column:
    """Subtract ``weeks`` weeks from a date."""
    return F.date_sub(day, weeks * DAYS_PER_WEEK)


def weeks_after(day: ColumnOrName, weeks: Column | int) -> Column:
    """Add ``weeks`` weeks to a date."""
    return F.date_add(day, weeks * DAYS_PER_WEEK)


def weeks_between(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the number of whole weeks from ``start_date`` to ``end_date``."""
    return F.floor(F.datediff(end_date, start_date) / DAYS_PER_WEEK).cast("int")


def week_index(week_end: ColumnOrName) -> Column:
    """Convert a week-ending date to a sequential index that is continuous across years."""
    return F.floor(F.unix_date(week_end) / DAYS_PER_WEEK).cast("int")


def in_week_window(
    day: ColumnOrName, cutoff: date | None, window: WeekWindow
) -> Column:
    """Return true for dates in the lookback window from ``cutoff``; never true if it is None.

    The bounds are literals, so the predicate can be pushed down to the file scan.
    """
    cutoff_date = date_literal(cutoff)
    return as_column(day).between(
        weeks_before(cutoff_date, window.oldest),
        weeks_before(cutoff_date, window.newest),
    )


def in_last_days(
    day: ColumnOrName, end_date: date | None, days: Column | int, years_back: int = 0
) -> Column:
    """Return true for dates in the trailing ``days`` days ending on ``end_date``, inclusive.

    ``years_back`` shifts the window back by 52-week years, preserving the weekday.
    """
    window_end = F.date_sub(date_literal(end_date), years_back * DAYS_PER_YEAR)
    return as_column(day).between(F.date_sub(window_end, days - 1), window_end)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
