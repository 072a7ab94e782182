"""Date and time expressions. Timestamps use UTC regardless of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions import ColumnOrName, as_column
from forecourt.periods import DayRange

_HOUR_SECONDS = 3_600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def day_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000."""
    return F.expr(f"DATE '{day.isoformat()}'")


def in_date_range(day: ColumnOrName, date_range: DayRange) -> Column:
    """Check whether the date is within the range, inclusive."""
    return as_column(day).between(
        day_literal(date_range.start), day_literal(date_range.end)
    )


def is_in_dates(day: ColumnOrName, dates: Iterable[date]) -> Column:
    """Check whether the date is in ``dates``."""
    return as_column(day).isin([day_literal(value) for value in dates])


def month_start(day: ColumnOrName = "date") -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(day, "month")


def in_month_window(day: ColumnOrName, window: DayRange) -> Column:
    """Check whether the first day of the date's month is within the window.

    This selects whole months: a mid-month start excludes that month, and a mid-month end includes
    all of it. The redundant predicate on the date itself lets Parquet skip row groups.
    """
    return in_date_range(day, window.whole_months()) & in_date_range(
        month_start(day), window
    )


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day).cast("bigint") + 1


def days_spanned(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar days from ``start`` to ``end``, inclusive."""
    return F.datediff(end, start).cast("bigint") + 1


def utc_midnight(day: ColumnOrName) -> Column:
    """Convert the date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * _DAY_SECONDS)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour in UTC."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _HOUR_SECONDS) * _HOUR_SECONDS
    )
