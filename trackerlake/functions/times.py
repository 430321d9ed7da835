"""Date and time arithmetic in UTC, regardless of the session time zone. Weeks start on Monday."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackerlake.functions.numbers import trunc_div

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's week, as a date."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month, as a date."""
    return F.trunc(utc_day(timestamp), "month")


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / 3600)


def midnight(day: Column | str | date) -> Column:
    """Return the timestamp at 00:00 UTC on ``day``."""
    epoch_days = F.unix_date(F.lit(day) if isinstance(day, date) else day)
    return F.timestamp_seconds(epoch_days.cast("bigint") * SECONDS_PER_DAY)


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add elapsed hours to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * MICROS_PER_HOUR)


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Return the number of hours from ``start`` to ``end``, truncated toward zero."""
    return trunc_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_HOUR)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, truncated toward zero."""
    return trunc_div(whole_hours(start, end), 24)


def within_days(timestamp_column: str, as_of: date, days: int) -> Column:
    """Return whether a timestamp is at or after midnight ``days`` days before ``as_of``, with no upper bound."""
    return F.col(timestamp_column) >= midnight(as_of - timedelta(days))


def get_week_start(day: date) -> date:
    """Return the Monday of the week that contains ``day``."""
    return day - timedelta(day.weekday())


def last_complete_week(as_of: date) -> date:
    """Return the Monday of the last complete week before ``as_of``."""
    return get_week_start(as_of) - timedelta(weeks=1)
