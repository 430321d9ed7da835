"""Approximate fleet-wide metrics using mergeable, bounded-size sketches."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.times import utc_day, whole_hours
from trackerlake.operators.calendar import Calendar
from trackerlake.operators.joins import union_by_name

# Limits the relative rank error to 1 in 10,000.
_QUANTILE_ACCURACY = 10_000
# 2**14 registers give a standard error of 0.8 percent.
_HLL_REGISTER_BITS = 14
# Label sketch capacity, and the resulting count error bound as a fraction of all label occurrences.
_MAX_TRACKED_LABELS = 10_000
_LABEL_ERROR = 4 / _MAX_TRACKED_LABELS
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def approx_close_time_quantiles(issues: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 hours to close per label. Unlabelled issues are grouped under null."""
    estimates = F.percentile_approx(
        whole_hours("created_at", "closed_at"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        issues.dropna(subset=["created_at", "closed_at"])
        .withColumn("label", F.explode_outer(F.array_distinct("labels")))
        .groupBy("label")
        .agg(
            F.count("*").alias("closed_issues"),
            estimates[0].alias("p50_hours"),
            estimates[1].alias("p90_hours"),
            estimates[2].alias("p99_hours"),
        )
    )


def approx_active_authors(
    records: DataFrame, start: date, as_of: date, windows: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct authors of new records over trailing ``windows``, in days, ending on each date.

    Records are aggregated to one HyperLogLog sketch per day, so only sketches are replicated across windows.
    """
    calendar = Calendar(start, as_of)
    max_window_days = max(windows)
    window_end_dates = calendar.days_from(
        calendar.on_or_after("day"), F.date_add("day", max_window_days)
    )
    sketches = (
        records.withColumn("day", utc_day("created_at"))
        .filter(
            F.col("author").isNotNull()
            & F.col("day").between(start - timedelta(max_window_days - 1), as_of)
        )
        .groupBy("day")
        # Hash logins first because the sketch ignores empty strings.
        .agg(
            F.hll_sketch_agg(F.xxhash64("author"), _HLL_REGISTER_BITS).alias("authors")
        )
        .withColumn("date", F.explode(window_end_dates))
    )

    def estimate(days: int) -> Column:
        sketch_in_window = F.when(F.datediff("date", "day") < days, F.col("authors"))
        return F.hll_sketch_estimate(
            F.hll_union_agg(sketch_in_window, allowDifferentLgConfigK=True)
        )

    date_spine = calendar.to_frame(records.sparkSession, "date")
    return (
        union_by_name(sketches, date_spine)
        .groupBy("date")
        .agg(*(estimate(n).alias(f"authors_{n}d") for n in windows))
    )


def approx_frequent_labels(issues: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find labels with at least ``min_share`` of all label occurrences and estimate their issue counts.

    Each task shuffles one frequent-items sketch instead of its long tail of rare labels. False
    positives slightly below ``min_share`` are possible, but there are no false negatives.
    """
    if min_share <= 2 * _LABEL_ERROR:
        raise ValueError(
            f"min_share must be above {2 * _LABEL_ERROR}, twice the error of the sketch."
        )
    threshold = min_share - _LABEL_ERROR
    # At most 1 / threshold labels can reach the threshold. Double that to allow for overestimates.
    max_tracked = F.lit(_MAX_TRACKED_LABELS)
    k = F.lit(int(2 / threshold))

    partial_sketch = F.call_function("approx_top_k_accumulate", "label", max_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_tracked)
    top_labels = F.call_function("approx_top_k_estimate", "sketch", k)
    return (
        issues.select(F.explode(F.array_distinct("labels")).alias("label"))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("uses"))
        # Unlike a global aggregate, grouping by a constant returns no rows when there are no labels.
        .groupBy(F.lit("fleet"))
        .agg(merged_sketch.alias("sketch"), F.sum("uses").alias("total_uses"))
        .select(F.inline(top_labels).alias("label", "est_issues"), "total_uses")
        .filter(F.col("est_issues") >= threshold * F.col("total_uses"))
    )
