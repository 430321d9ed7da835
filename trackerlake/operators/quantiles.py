"""Exact quantiles of durations, without sorting a group's rows in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEDIAN = Fraction(1, 2)
P90 = Fraction(9, 10)
MAXIMUM = Fraction(1)


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, Fraction],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute ``sums`` and the exact ``quantiles`` of ``value`` per group, ignoring null values.

    Uses the nearest-rank method: quantile p of n sorted values has rank ceil(p * n). Rows are first
    aggregated into a histogram, so each window partition has one row per distinct value. For whole
    hours or days, its size is bounded by the time span of the data rather than the record count.
    """
    histogram = df.groupBy(*keys, value.alias("_value")).agg(
        F.count(value).alias("_count"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )
    group_window = Window.partitionBy(*keys)
    cumulative_histogram = histogram.withColumns(
        {
            "_last_place": F.sum("_count").over(group_window.orderBy("_value")),
            "_total": F.sum("_count").over(group_window),
        }
    )

    def compute_quantile(p: Fraction) -> Column:
        reaches_rank = (
            F.col("_last_place") * p.denominator >= F.col("_total") * p.numerator
        )
        return F.min(F.when(reaches_rank, F.col("_value")))

    return cumulative_histogram.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(compute_quantile(p).alias(name) for name, p in quantiles.items()),
    )
