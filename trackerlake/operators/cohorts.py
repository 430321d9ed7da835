"""Issue time-to-close metrics: weekly creation cohorts and survival curves."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.rows import explode_rows
from trackerlake.functions.times import (
    last_complete_week,
    midnight,
    get_week_start,
    utc_week,
    whole_days,
)
from trackerlake.operators.calendar import Calendar, compute_daily_running_totals


def weekly_issue_cohorts(issues: DataFrame) -> DataFrame:
    """For each creation week, count the issues that are still ``open`` and those closed in the same week."""
    return (
        issues.dropna(subset=["created_at"])
        .groupBy(midnight(utc_week("created_at")).alias("week_start"))
        .agg(
            F.count_if(F.col("state") == "open").alias("opened_count"),
            F.count_if(utc_week("closed_at") == utc_week("created_at")).alias(
                "closed_in_same_week"
            ),
        )
    )


def rank_cohorts_by_recency(cohorts: DataFrame) -> DataFrame:
    """Add ``week_rank``, newest first. An unpartitioned window is safe, as there is only one row per week."""
    return cohorts.withColumn(
        "week_rank", F.row_number().over(Window.orderBy(F.desc("week_start")))
    )


def compute_cohort_closure_curve(
    issues: DataFrame, start: date, as_of: date
) -> DataFrame:
    """Compute the cumulative share of each creation cohort closed by each week, for complete weeks only."""
    weeks = Calendar.mondays(get_week_start(start), last_complete_week(as_of))
    cohort_week = utc_week("created_at")
    closing_week = F.when(
        F.col("closed_at").isNotNull(), F.greatest(utc_week("closed_at"), cohort_week)
    )
    deltas = issues.filter(cohort_week.between(weeks.first, weeks.last)).select(
        cohort_week.alias("week_start"),
        explode_rows(
            ("day", "cohort_size", "closed_by_then"),
            (cohort_week, 1, 0),
            (closing_week, 0, 1),
        ),
    )
    return compute_daily_running_totals(
        deltas, ["week_start"], weeks, levels=["cohort_size", "closed_by_then"]
    ).select(
        "week_start",
        (F.datediff("day", "week_start") / 7).cast("int").alias("weeks_after"),
        "cohort_size",
        "closed_by_then",
        (F.col("closed_by_then") / F.col("cohort_size")).alias("closed_share"),
    )


def estimate_issue_survival(issues: DataFrame, as_of: date) -> DataFrame:
    """Estimate the share of issues still open by age in days, per repo and bug flag.

    Uses the Kaplan-Meier estimator: an issue still open at the start of ``as_of`` is right-censored
    at its age. Each window partition holds one row per distinct duration.
    """
    cutoff = midnight(as_of)
    created = F.col("created_at")
    closed = F.col("closed_at")
    durations = (
        issues.filter((created < cutoff) & (closed.isNull() | (closed >= created)))
        .groupBy(
            "repo",
            "is_bug",
            whole_days(created, F.least(closed, cutoff)).alias("days_open"),
        )
        .agg(
            F.count("*").alias("issues"), F.count_if(closed < cutoff).alias("closures")
        )
    )

    window = Window.partitionBy("repo", "is_bug")
    at_risk = F.sum("issues").over(window.orderBy(F.desc("days_open")))
    survival_probability = F.product(1 - F.col("closures") / F.col("at_risk")).over(
        window.orderBy("days_open")
    )
    return (
        durations.select(
            "repo", "is_bug", "days_open", at_risk.alias("at_risk"), "closures"
        )
        .filter(F.col("closures") > 0)
        .withColumn("still_open", survival_probability)
    )
