"""Backlog metrics by day, label, milestone and age, including point-in-time counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.lifecycle import first_open_day, is_open_on
from trackerlake.functions.numbers import indicator, ceil_div
from trackerlake.functions.rows import explode_rows
from trackerlake.functions.times import midnight, utc_day, whole_days, within_days
from trackerlake.operators.calendar import (
    Calendar,
    compute_daily_running_totals,
    sum_over_spans,
)
from trackerlake.operators.ordered import get_last_per_group
from trackerlake.operators.versions import RECENCY_ORDER

BACKLOG_FIELDS = ("repo", "created_at", "closed_at")
BACKLOG_COUNTS = ("opened_today", "closed_today", "open_issues")


def daily_issue_backlog(issues: DataFrame, start: date, as_of: date) -> DataFrame:
    """Count the issues opened, closed and open in each repo on each date from ``start`` to ``as_of``.

    An issue is open on a date if it existed at the start of the day and was not closed by its end.
    Issues created before ``start`` carry over. Each issue yields at most four delta rows, regardless
    of the date range.
    """
    return _daily_backlog(
        issues, Calendar(start, as_of), "open_issues", closed_today=F.lit(True)
    )


def daily_pr_backlog(prs: DataFrame, start: date, as_of: date) -> DataFrame:
    """Count the pull requests opened, merged, abandoned (closed without merging) and open per repo and date."""
    normalized = prs.withColumn("closed_at", F.coalesce("merged_at", "closed_at"))
    is_merged = F.col("merged_at").isNotNull()
    return _daily_backlog(
        normalized,
        Calendar(start, as_of),
        "open_prs",
        merged_today=is_merged,
        abandoned_today=~is_merged,
    )


def label_backlog_weekly(issues: DataFrame, start: date, as_of: date) -> DataFrame:
    """Count each repo's open and unassigned issues by label on every Monday. Unlabelled issues get a null label."""
    spans = issues.select(
        "repo",
        F.explode_outer(F.array_distinct("labels")).alias("label"),
        first_open_day().alias("start"),
        utc_day("closed_at").alias("stop"),
        F.lit(1).alias("open_issues"),
        indicator(F.col("assignee").isNull()).alias("unassigned"),
    )
    counts = sum_over_spans(
        spans,
        ["repo", "label"],
        Calendar.mondays(start, as_of),
        ["open_issues", "unassigned"],
    )
    return counts.withColumnRenamed("day", "week_start")


def backlog_as_known(versions: DataFrame, start: date, as_of: date) -> DataFrame:
    """Compare each Monday's point-in-time open issue count with the count restated from all versions.

    The point-in-time count uses only versions that landed before that Monday. Versions are first
    deduplicated to one per issue and Monday, which bounds the size of each window partition.
    """
    mondays = Calendar.mondays(start, as_of)
    dated_versions = versions.withColumn(
        "known_from", mondays.on_or_after(F.date_add(utc_day("landed_at"), 1))
    )
    weekly_versions = get_last_per_group(
        dated_versions, ["issue_id", "known_from"], RECENCY_ORDER
    )

    issue_window = Window.partitionBy("issue_id").orderBy("known_from")
    latest_version = F.max_by(F.struct(*BACKLOG_FIELDS), F.struct(*RECENCY_ORDER)).over(
        issue_window
    )
    known_versions = (
        weekly_versions.withColumns(
            {
                "known_until": F.lead("known_from").over(issue_window),
                "version": latest_version,
            }
        )
        .select("known_from", "known_until", "version.*")
        .dropna(subset=["created_at"])
    )

    # A version counts toward open_known where its open and validity intervals overlap.
    # Only the current version counts toward open_now.
    open_from = first_open_day()
    open_until = utc_day("closed_at")
    spans = known_versions.select(
        "repo",
        explode_rows(
            ("start", "stop", "open_known", "open_now"),
            (
                F.greatest(open_from, "known_from"),
                F.least(open_until, "known_until"),
                1,
                0,
            ),
            (open_from, open_until, 0, indicator(F.col("known_until").isNull())),
        ),
    )
    return (
        sum_over_spans(spans, ["repo"], mondays, weights=["open_known", "open_now"])
        .withColumnRenamed("day", "week_start")
        .withColumn("restated_by", F.col("open_now") - F.col("open_known"))
    )


def backlog_aging(
    issues: DataFrame, as_of: date, stale_after_days: int = 30
) -> DataFrame:
    """Bucket each repo's open issues by age, count the stale ones and identify the oldest."""
    age = F.col("age")
    open_issues = issues.filter(is_open_on(as_of)).withColumns(
        {
            "age": whole_days("created_at", midnight(as_of)),
            "touched_at": F.coalesce("updated_at", "created_at"),
        }
    )
    return open_issues.groupBy("repo").agg(
        F.count("*").alias("open_issues"),
        F.count_if(age < 7).alias("under_7d"),
        F.count_if(age.between(7, 29)).alias("from_7d"),
        F.count_if(age.between(30, 59)).alias("from_30d"),
        F.count_if(age >= 60).alias("from_60d"),
        F.count_if(~within_days("touched_at", as_of, stale_after_days)).alias(
            "stale_issues"
        ),
        F.min(F.struct("created_at", "issue_id"))["issue_id"].alias("oldest_issue_id"),
        F.max(age).alias("oldest_age_days"),
    )


def milestone_progress(
    issues: DataFrame, as_of: date, pace_days: int = 30
) -> DataFrame:
    """Compute each milestone's progress at the start of ``as_of`` and estimate the days to finish.

    The estimate uses the recent closure rate and is null if issues remain but none closed recently.
    The milestone title comes from the most recently updated issue.
    """
    is_done = (F.col("closed_at") < midnight(as_of)).eqNullSafe(True)
    remaining = F.count_if(~is_done)
    throughput = F.count_if(is_done & within_days("closed_at", as_of, pace_days))
    days_to_finish = F.when(remaining == 0, 0).when(
        throughput > 0, ceil_div(remaining * pace_days, throughput)
    )
    by_milestone = issues.dropna(subset=["milestone_number"]).groupBy(
        "repo", "milestone_number"
    )
    return by_milestone.agg(
        F.max_by("milestone_title", F.struct("updated_at", "issue_id")).alias("title"),
        F.count("*").alias("issues"),
        remaining.alias("remaining"),
        F.count_if(~is_done & F.col("is_bug")).alias("remaining_bugs"),
        (F.count_if(is_done) / F.count("*")).alias("done_share"),
        throughput.alias("closed_30d"),
        days_to_finish.alias("days_to_finish"),
    )


def _daily_backlog(
    records: DataFrame, calendar: Calendar, open_column: str, **outcomes: Column
) -> DataFrame:
    """Count ``opened_today``, closures matching each of ``outcomes``, and ``open_column`` per repo and date."""
    lifecycle_dates = records.select(
        "repo",
        utc_day("created_at").alias("created"),
        calendar.on_or_after(first_open_day()).alias("first_open"),
        utc_day("closed_at").alias("closed"),
        *(indicator(cond).alias(f"is_{name}") for name, cond in outcomes.items()),
    )
    was_open = indicator(
        F.col("closed").isNull() | (F.col("first_open") < F.col("closed"))
    )
    outcome_zeros = [0] * len(outcomes)
    # A zero delta on the first day ensures that every repo gets a row for every calendar date.
    deltas = lifecycle_dates.select(
        "repo",
        explode_rows(
            ("day", "opened_today", *outcomes, open_column),
            (calendar.first, 0, *outcome_zeros, 0),
            (F.col("created"), 1, *outcome_zeros, 0),
            (F.col("first_open"), 0, *outcome_zeros, was_open),
            (
                F.col("closed"),
                0,
                *(F.col(f"is_{name}") for name in outcomes),
                -was_open,
            ),
        ),
    )
    counts = compute_daily_running_totals(
        deltas,
        ["repo"],
        calendar,
        levels=[open_column],
        flows=["opened_today", *outcomes],
    )
    return counts.withColumnRenamed("day", "date")
