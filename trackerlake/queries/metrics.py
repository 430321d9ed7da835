"""Delivery metrics: backlog, velocity, cohorts and cycle times, and the jobs that rebuild them.

The first group of queries counts every raw row, including duplicates. The rest deduplicate to the
latest version of each record.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from trackerlake.operators import (
    backlog,
    cohorts,
    pull_requests,
    repos,
    sketches,
    velocity,
)
from trackerlake.operators.backlog import BACKLOG_FIELDS
from trackerlake.operators.landed import parse_valid_records
from trackerlake.operators.versions import parse_issue_versions
from trackerlake.plans import analyses, refresh
from trackerlake.plans.upsert import StoredBacklog
from trackerlake.queries.common import (
    AS_OF,
    CALENDAR_START,
    LANDED_AS_OF,
    Source,
    current_issues,
    current_prs,
    issue_rows,
    pr_rows,
    read_raw_tables,
    create_scratch_warehouse,
    stored,
)
from trackerlake.schemas import ISSUES
from trackerlake.scratch import new_scratch_path
from trackerlake.sources.inputs import read_input, read_raw
from trackerlake.sources.warehouse import Warehouse


def aggregate_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Curate the issues, then count those still open and those closed in the same week, by creation week."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    return cohorts.rank_cohorts_by_recency(
        refresh.aggregate_daily(warehouse, read_raw(spark, data_dir, ISSUES))
    )


def refresh_tables(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    as_of: date = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild all curated and metric tables, and return a row count and a control total for each."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    refresh.refresh_tables(warehouse, *read_raw_tables(spark, data_dir), start, as_of)
    return refresh.compute_control_totals(warehouse)


def daily_issue_backlog(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    as_of: date = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count the issue rows opened, closed and still open per repo and day."""
    issues = issue_rows(spark, data_dir, *BACKLOG_FIELDS)
    return stored(
        warehouse,
        "daily_issue_backlog",
        backlog.daily_issue_backlog(issues, start, as_of),
    )


def weekly_velocity(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    as_of: date = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count closed issue rows and merged pull request rows per repo and week."""
    issues = issue_rows(spark, data_dir, "repo", "closed_at")
    prs = pr_rows(spark, data_dir, "repo", "merged_at")
    return stored(
        warehouse,
        "weekly_velocity",
        velocity.weekly_velocity(issues, prs, start, as_of),
    )


def pr_cycle_times(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the days from creation to merge for every merged pull request row."""
    prs = pr_rows(spark, data_dir, "repo", "pr_number", "created_at", "merged_at")
    return stored(
        warehouse, "pr_cycle_times", pull_requests.compute_pr_cycle_times(prs)
    )


def incremental_backlog_refresh(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    as_of: date = LANDED_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Incrementally refresh the daily backlog table from the landing files, and return the changed rows.

    If the table does not exist, it is first initialized from the raw issues as of one week earlier.
    """
    backlog_table = StoredBacklog(spark, root or new_scratch_path(spark), start)
    if not backlog_table.issues.exists():
        backlog_table.refresh(
            read_raw(spark, data_dir, ISSUES), as_of - timedelta(weeks=1)
        )
    return backlog_table.refresh(
        parse_valid_records(read_input(spark, data_dir, "landing_files"), ISSUES), as_of
    )


def warehouse_analyses(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    as_of: date = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the current records as typed tables, build eight analyses from them, and return control totals per repo."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    analyses.store_current_records(warehouse, *read_raw_tables(spark, data_dir))
    analyses.store_analyses(warehouse, start, as_of)
    return analyses.compute_control_totals_per_repo(warehouse)


def daily_pr_backlog(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    as_of: date = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count the pull requests opened, merged, abandoned and still open per repo and day."""
    prs = current_prs(spark, source, *BACKLOG_FIELDS, "merged_at")
    return stored(
        warehouse, "daily_pr_backlog", backlog.daily_pr_backlog(prs, start, as_of)
    )


def backlog_as_known(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare each Monday's point-in-time backlog with the backlog restated from current data."""
    return backlog.backlog_as_known(
        parse_issue_versions(read_raw(spark, data_dir, ISSUES), *BACKLOG_FIELDS),
        start,
        as_of,
    )


def label_backlog_weekly(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count each repo's open issues by label on every Monday."""
    issues = current_issues(spark, source, *BACKLOG_FIELDS, "labels", "assignee")
    return backlog.label_backlog_weekly(issues, start, as_of)


def backlog_aging(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Bucket each repo's open issues by age, count the stale ones and identify the oldest."""
    return backlog.backlog_aging(
        current_issues(spark, source, *BACKLOG_FIELDS, "updated_at"), as_of
    )


def milestone_progress(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Report each milestone's progress, open bugs and estimated time to completion at the recent closure rate."""
    fields = (
        "repo",
        "milestone_number",
        "milestone_title",
        "updated_at",
        "closed_at",
        "is_bug",
    )
    return backlog.milestone_progress(current_issues(spark, source, *fields), as_of)


def cohort_closure_curve(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute the cumulative closure rate of each weekly issue cohort by weeks since creation."""
    issues = current_issues(
        spark, source, "created_at", "closed_at", needed_from=start - timedelta(weeks=1)
    )
    return cohorts.compute_cohort_closure_curve(issues, start, as_of)


def issue_survival(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Estimate how long bugs and other issues stay open in each repo, treating open issues as right-censored."""
    return cohorts.estimate_issue_survival(
        current_issues(spark, source, *BACKLOG_FIELDS, "is_bug"), as_of
    )


def approx_close_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of hours to close for each label."""
    return sketches.approx_close_time_quantiles(
        current_issues(spark, source, "labels", "created_at", "closed_at")
    )


def velocity_trend(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute each repo's weekly closures and merges with week-over-week change and a four-week moving average."""
    return velocity.compute_velocity_trend(
        *_read_completions(spark, source), start, as_of
    )


def velocity_forecast(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each repo's closures and merges for the next four weeks from the trailing twelve-week trend."""
    return velocity.forecast_velocity(*_read_completions(spark, source), as_of)


def pr_cycle_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median, 90th percentile and mean cycle time per repo and month."""
    return pull_requests.compute_pr_cycle_percentiles(
        current_prs(spark, source, "repo", "created_at", "merged_at")
    )


def pr_size_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute merge rate and time to merge by pull request size."""
    prs = current_prs(
        spark, source, "additions", "deletions", "created_at", "merged_at", "closed_at"
    )
    return pull_requests.compute_pr_size_outcomes(prs)


def peak_open_prs(spark: SparkSession, source: Source) -> DataFrame:
    """Find each repo's peak number of concurrently open pull requests and when it occurred."""
    return pull_requests.compute_peak_open_prs(
        current_prs(spark, source, "repo", "created_at", "merged_at", "closed_at")
    )


def repo_scorecard(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return one row of health metrics per repo."""
    issues = current_issues(spark, source, *BACKLOG_FIELDS, "is_bug", "is_feature")
    return repos.repo_scorecard(
        issues, current_prs(spark, source, *BACKLOG_FIELDS, "merged_at"), as_of
    )


def owner_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up monthly counts of new records and distinct authors at the repo, owner and fleet levels."""
    issues = current_issues(
        spark, source, "repo", "created_at", "author", "is_bug", "is_feature"
    )
    return repos.compute_owner_rollup(
        issues, current_prs(spark, source, "repo", "created_at", "author")
    )


def _read_completions(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    return current_issues(spark, source, "repo", "closed_at"), current_prs(
        spark, source, "repo", "merged_at"
    )
