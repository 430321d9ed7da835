"""Calendar-based aggregations computed from deltas, avoiding a cross join of records and dates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackerlake.functions.numbers import ceil_div
from trackerlake.functions.rows import explode_rows
from trackerlake.functions.times import get_week_start


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``first`` to ``last`` in ``step``-day increments. Empty if ``first > last``."""

    first: date
    last: date
    step: int = 1

    @classmethod
    def mondays(cls, start: date, end: date) -> "Calendar":
        """Create a calendar of the Mondays from ``start`` to ``end``."""
        return cls(get_week_start(start + timedelta(6)), get_week_start(end), 7)

    def dates(self) -> list[date]:
        """Return all dates in the calendar."""
        return [
            self.first + timedelta(offset)
            for offset in range(0, (self.last - self.first).days + 1, self.step)
        ]

    def to_frame(self, spark: SparkSession, column: str) -> DataFrame:
        """Return a DataFrame with one row per calendar date."""
        offsets = spark.range(
            0, (self.last - self.first).days + 1, self.step, numPartitions=1
        )
        return offsets.select(
            F.date_add(_date_literal(self.first), F.col("id").cast("int")).alias(column)
        )

    def on_or_after(self, day: Column | str) -> Column:
        """Round ``day`` up to the nearest calendar step. The result may be later than ``last``."""
        offset = F.datediff(day, _date_literal(self.first))
        steps = F.when(offset <= 0, 0).otherwise(ceil_div(offset, self.step))
        return F.date_add(_date_literal(self.first), (steps * self.step).cast("int"))

    def days_from(self, start: Column, stop: Column) -> Column:
        """Return the calendar dates in ``[start, stop)``.

        ``start`` must be a calendar date. A null ``stop`` extends the range to the end of the calendar.
        """
        end = F.least(F.date_sub(stop, 1), _date_literal(self.last))
        return F.when(start <= end, F.sequence(start, end, F.lit(timedelta(self.step))))


def compute_daily_running_totals(
    deltas: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    levels: Sequence[str],
    flows: Sequence[str] = (),
    skip_zeros: bool = False,
) -> DataFrame:
    """Aggregate calendar-aligned deltas into one row per group and ``day``, from the group's first delta.

    Columns in ``levels`` are cumulative sums, and columns in ``flows`` are per-day sums. Deltas are
    pre-aggregated by day, so each window partition holds at most one row per day regardless of
    group size. ``skip_zeros`` drops the days on which all levels are 0.
    """
    in_range = deltas.filter(
        F.col("day").between(
            _date_literal(calendar.first), _date_literal(calendar.last)
        )
    )
    daily = in_range.groupBy(*keys, "day").agg(
        *(F.sum(name).alias(name) for name in (*flows, *levels))
    )

    day_window = Window.partitionBy(*keys).orderBy("day")
    intervals = daily.select(
        *keys,
        F.col("day").alias("start"),
        F.lead("day").over(day_window).alias("stop"),
        *flows,
        *(F.sum(name).over(day_window).alias(name) for name in levels),
    )
    if skip_zeros:
        intervals = intervals.filter(reduce(or_, (F.col(name) != 0 for name in levels)))

    days = intervals.withColumn(
        "day", F.explode(calendar.days_from(F.col("start"), F.col("stop")))
    )
    flow_columns = (
        F.when(F.col("day") == F.col("start"), F.col(name)).otherwise(0).alias(name)
        for name in flows
    )
    return days.select("day", *keys, *flow_columns, *levels)


def sum_over_spans(
    spans: DataFrame, keys: Sequence[str], calendar: Calendar, weights: Sequence[str]
) -> DataFrame:
    """Sum the ``weights`` of the active spans for each group and calendar ``day``.

    A span covers the dates in ``[start, stop)``. A null start makes it empty, and a null stop
    makes it open-ended. Days with no active span are omitted.
    """
    start = calendar.on_or_after("start")
    stop = calendar.on_or_after("stop")
    deltas = (
        spans.filter(stop.isNull() | (start < stop))
        .select(*keys, *weights, explode_rows(("day", "sign"), (start, 1), (stop, -1)))
        .withColumns({name: F.col(name) * F.col("sign") for name in weights})
    )
    return compute_daily_running_totals(
        deltas, keys, calendar, levels=weights, skip_zeros=True
    )


def _date_literal(day: date) -> Column:
    """Build a date literal from a string, as ``F.lit`` rejects years before 1000, including ``date.min``."""
    return F.lit(day.isoformat()).cast("date")
