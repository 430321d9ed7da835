"""Expressions for point-in-time open status and pull request cycle time.

These read the columns ``created_at``, ``closed_at`` and ``merged_at``. The ``state`` column is
not used because it only reflects the current state.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackerlake.functions.times import midnight, utc_day, whole_hours


def is_open_on(day: date) -> Column:
    """Return whether a record existed at the start of ``day`` and was still open at its end. Never null."""
    is_open_at_day_end = F.col("closed_at").isNull() | (
        F.col("closed_at") >= midnight(day + timedelta(1))
    )
    return (
        F.col("created_at").isNotNull()
        & (F.col("created_at") <= midnight(day))
        & is_open_at_day_end
    )


def first_open_day() -> Column:
    """Return the day after the record was created, or the same day if it was created exactly at midnight."""
    return F.date_add(utc_day(F.timestamp_micros(F.unix_micros("created_at") - 1)), 1)


def cycle_hours() -> Column:
    """Return the whole hours from a pull request's creation to its merge. Negative values are preserved."""
    return whole_hours("created_at", "merged_at")


def cycle_days() -> Column:
    """Return the cycle time in days, counting whole hours only: 36.5 hours gives 1.5."""
    return cycle_hours() / 24
