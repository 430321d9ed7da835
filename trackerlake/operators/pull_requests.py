"""Pull request metrics: cycle time, outcomes by size and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.lifecycle import cycle_days, cycle_hours
from trackerlake.functions.numbers import indicator
from trackerlake.functions.rows import explode_rows
from trackerlake.functions.times import epoch_hour, utc_month
from trackerlake.operators.quantiles import MEDIAN, P90, compute_exact_quantiles


def compute_pr_cycle_times(prs: DataFrame) -> DataFrame:
    """Compute the days from creation to merge for each merged pull request."""
    merged_prs = prs.dropna(subset=["merged_at"])
    return merged_prs.select(
        "repo", "pr_number", "created_at", "merged_at", cycle_days().alias("cycle_days")
    )


def compute_pr_cycle_percentiles(prs: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and mean cycle time per repo and merge month."""
    monthly_stats = compute_exact_quantiles(
        prs.dropna(subset=["created_at", "merged_at"]).withColumn(
            "month_start", utc_month("merged_at")
        ),
        keys=["repo", "month_start"],
        value=cycle_days(),
        quantiles={"p50_days": MEDIAN, "p90_days": P90},
        sums={"merged_prs": F.lit(1), "hours": cycle_hours()},
    )
    return monthly_stats.withColumn(
        "mean_days", F.col("hours") / F.col("merged_prs") / 24
    ).drop("hours")


def compute_pr_size_outcomes(prs: DataFrame) -> DataFrame:
    """Compute outcome counts, merge rate and median cycle time per size class, based on lines changed."""
    has_valid_size = (F.col("additions") >= 0) & (F.col("deletions") >= 0)
    # try_add returns null on overflow, which falls through to the largest size class.
    lines = F.try_add("additions", "deletions")
    size_class = (
        F.when(lines < 10, "xs")
        .when(lines < 100, "s")
        .when(lines < 1000, "m")
        .otherwise("l")
    )

    is_merged = F.col("merged_at").isNotNull()
    is_closed = F.col("closed_at").isNotNull()
    outcomes = {
        "prs": F.lit(1),
        "merged_prs": indicator(is_merged),
        "abandoned_prs": indicator(~is_merged & is_closed),
        "open_prs": indicator(~is_merged & ~is_closed),
    }
    size_stats = compute_exact_quantiles(
        prs.withColumn(
            "size_class", F.when(has_valid_size, size_class).otherwise("unknown")
        ),
        keys=["size_class"],
        value=cycle_days(),
        quantiles={"median_cycle_days": MEDIAN},
        sums=outcomes,
    )
    merge_rate = F.try_divide(
        "merged_prs", F.col("merged_prs") + F.col("abandoned_prs")
    )
    return size_stats.select(
        "size_class", *outcomes, merge_rate.alias("merge_rate"), "median_cycle_days"
    )


def compute_peak_open_prs(prs: DataFrame) -> DataFrame:
    """Compute each repo's peak number of concurrently open pull requests and when it was first reached.

    A sweep line runs over the open and close events of each hour in parallel. Each hour is aggregated
    to its net change and local peak, and only those summaries go through the repo-wide window.
    """
    start = F.col("created_at")
    end = F.coalesce("merged_at", "closed_at")
    totals = [F.sum("prs").alias("prs"), F.sum("change").alias("change")]
    first_peak_at = F.min_by("at", F.struct(-F.col("open"), "at"))

    deltas = (
        prs.filter(start.isNotNull() & (end.isNull() | (end > start)))
        .select(
            "repo", explode_rows(("at", "change", "prs"), (start, 1, 1), (end, -1, 0))
        )
        .dropna(subset=["at"])
        .groupBy("repo", "at")
        .agg(*totals)
    )
    hourly_stats = (
        deltas.withColumn("hour", epoch_hour("at"))
        .withColumn(
            "open",
            F.sum("change").over(Window.partitionBy("repo", "hour").orderBy("at")),
        )
        .groupBy("repo", "hour")
        .agg(*totals, F.max("open").alias("open"), first_peak_at.alias("at"))
    )
    open_at_hour_start = F.sum("change").over(
        Window.partitionBy("repo").orderBy("hour")
    ) - F.col("change")
    return (
        hourly_stats.withColumn("open", F.col("open") + open_at_hour_start)
        .groupBy("repo")
        .agg(
            F.sum("prs").alias("prs"),
            F.max("open").alias("peak_open"),
            first_peak_at.alias("first_peak_at"),
        )
    )
