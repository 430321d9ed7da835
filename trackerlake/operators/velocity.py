"""Weekly counts, trends and forecasts of closed issues and merged pull requests.

``issues`` requires the columns ``repo`` and ``closed_at``, and ``prs`` requires ``repo`` and ``merged_at``.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.numbers import indicator
from trackerlake.functions.rows import explode_rows
from trackerlake.functions.times import (
    last_complete_week,
    get_week_start,
    utc_day,
    utc_week,
)
from trackerlake.operators.calendar import Calendar, compute_daily_running_totals

VELOCITY_COUNTS = ("issues_closed", "prs_merged")


def weekly_velocity(
    issues: DataFrame, prs: DataFrame, start: date, as_of: date
) -> DataFrame:
    """Count closures and merges for each repo that has issues, in each week of the backlog calendar.

    Closures are counted only from ``start`` to ``as_of``, so they reconcile with the daily backlog.
    Merges are counted on all days of the first and last week. Merges with a null repo are excluded.
    """
    closed_at_in_range = F.when(
        utc_day("closed_at").between(start, as_of), F.col("closed_at")
    )
    records = _to_completion_counts(
        issues.withColumn("closed_at", closed_at_in_range), prs.dropna(subset=["repo"])
    )
    weeks = Calendar.mondays(get_week_start(start), as_of)
    return _count_weekly_zero_filled(
        records, weeks, lists_repo=F.col("issues_closed") == 1
    )


def compute_velocity_trend(
    issues: DataFrame, prs: DataFrame, start: date, as_of: date
) -> DataFrame:
    """Return counts, week-over-week changes and four-week moving averages per non-null repo and complete week."""
    records = _to_completion_counts(issues, prs).dropna(subset=["repo"])
    weekly_counts = _count_weekly_zero_filled(
        records,
        Calendar.mondays(start, last_complete_week(as_of)),
        lists_repo=F.lit(True),
    )

    repo_window = Window.partitionBy("repo").orderBy("week_start")
    four_week_window = repo_window.rowsBetween(-3, 0)
    closed = F.col("issues_closed")
    merged = F.col("prs_merged")
    return weekly_counts.select(
        "repo",
        "week_start",
        closed,
        merged,
        (closed - F.lag(closed).over(repo_window)).alias("closed_change"),
        (merged - F.lag(merged).over(repo_window)).alias("merged_change"),
        F.avg(closed).over(four_week_window).alias("closed_avg_4w"),
        F.avg(merged).over(four_week_window).alias("merged_avg_4w"),
    )


def forecast_velocity(
    issues: DataFrame,
    prs: DataFrame,
    as_of: date,
    history_weeks: int = 12,
    forecast_weeks: int = 4,
) -> DataFrame:
    """Forecast each repo's velocity from a least-squares fit of its last complete weeks, floored at 0.

    With x centered on the middle of the history, the line is mean(y) + x * sum(x * y) / sum(x * x).
    Weeks without activity add nothing to either sum over y, so one aggregation fits all repos.
    """
    if history_weeks < 2 or forecast_weeks < 1:
        raise ValueError(
            "A forecast needs at least two weeks of history and one week ahead."
        )
    last_week = last_complete_week(as_of)
    first_week = last_week - timedelta(weeks=history_weeks - 1)
    x = F.datediff("week_start", F.lit(first_week)) / 7 - (history_weeks - 1) / 2
    sum_of_x_squared = history_weeks * (history_weeks**2 - 1) / 12

    def fit_linear_trend(count_column: str) -> Column:
        y = F.when(
            F.col("week_start").between(first_week, last_week), F.col(count_column)
        )
        mean = F.zeroifnull(F.sum(y)) / history_weeks
        slope = F.zeroifnull(F.sum(x * y)) / sum_of_x_squared
        return F.struct(mean.alias("mean"), slope.alias("slope"))

    def predict(coefficients: Column) -> Column:
        return F.round(
            F.greatest(coefficients["mean"] + coefficients["slope"] * x, F.lit(0.0)), 6
        )

    future_weeks = [
        last_week + timedelta(weeks=offset) for offset in range(1, forecast_weeks + 1)
    ]
    return (
        _to_completion_counts(issues, prs)
        .dropna(subset=["repo"])
        .groupBy("repo")
        .agg(
            fit_linear_trend("issues_closed").alias("closures"),
            fit_linear_trend("prs_merged").alias("merges"),
        )
        .withColumn("week_start", F.explode(F.lit(future_weeks)))
        .select(
            "repo",
            "week_start",
            predict(F.col("closures")).alias("closed_forecast"),
            predict(F.col("merges")).alias("merged_forecast"),
        )
    )


def _to_completion_counts(issues: DataFrame, prs: DataFrame) -> DataFrame:
    """Return one row per record, with a count of 1 for its kind and its closure or merge week, if any."""
    closures = issues.select("repo", utc_week("closed_at"), F.lit(1), F.lit(0))
    merges = prs.select("repo", utc_week("merged_at"), F.lit(0), F.lit(1))
    return closures.union(merges).toDF("repo", "week_start", *VELOCITY_COUNTS)


def _count_weekly_zero_filled(
    records: DataFrame, weeks: Calendar, lists_repo: Column
) -> DataFrame:
    """Return zero-filled weekly counts for repos with at least one record matching ``lists_repo``."""
    deltas = records.select(
        "repo",
        explode_rows(
            ("day", "listed", "issues_closed", "prs_merged"),
            (weeks.first, indicator(lists_repo), 0, 0),
            (F.col("week_start"), 0, F.col("issues_closed"), F.col("prs_merged")),
        ),
    )
    weekly_counts = compute_daily_running_totals(
        deltas,
        ["repo"],
        weeks,
        levels=["listed"],
        flows=VELOCITY_COUNTS,
        skip_zeros=True,
    )
    return weekly_counts.select(
        F.col("day").alias("week_start"), "repo", *VELOCITY_COUNTS
    )
