"""Rebuild the curated and metric tables from the raw tables.

Every table is fully overwritten from upstream tables that were refreshed before it, so the jobs are
idempotent, even after an interrupted run.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.operators import curate
from trackerlake.operators.backlog import daily_issue_backlog
from trackerlake.operators.cohorts import weekly_issue_cohorts
from trackerlake.operators.hotspots import (
    LOOKBACK_DAYS,
    bug_hotspots,
    hotspot_sort_order,
)
from trackerlake.operators.joins import union_by_name
from trackerlake.operators.pull_requests import compute_pr_cycle_times
from trackerlake.operators.velocity import weekly_velocity
from trackerlake.operators.versions import current_issues, current_prs
from trackerlake.scratch import materialize, scratch_scope
from trackerlake.session import run_concurrently
from trackerlake.sources.warehouse import Warehouse


def aggregate_daily(warehouse: Warehouse, raw_issues: DataFrame) -> DataFrame:
    """Replace ``curated_issues`` and, from it, ``weekly_issue_cohorts``, which is returned."""
    parsed = curate.parse_issues(raw_issues, *curate.BASIC_ISSUE_COLUMNS.values())
    curated = warehouse.replace("curated_issues", curate.curate_issues_basic(parsed))
    return warehouse.replace("weekly_issue_cohorts", weekly_issue_cohorts(curated))


def replace_curated_tables(
    warehouse: Warehouse, raw_issues: DataFrame, raw_prs: DataFrame
) -> None:
    """Overwrite only ``issues`` and ``pull_requests``. A failed write leaves that table unchanged and raises."""
    warehouse.replace_all(
        issues=curate.curate_issues(
            curate.parse_issues(raw_issues, *curate.ISSUE_COLUMNS)
        ),
        pull_requests=curate.curate_pull_requests(
            curate.parse_prs(raw_prs, *curate.PR_COLUMNS)
        ),
    )


@scratch_scope()
def refresh_tables(
    warehouse: Warehouse,
    raw_issues: DataFrame,
    raw_prs: DataFrame,
    start: date,
    as_of: date,
    newest_by: Sequence[str] | None = None,
) -> None:
    """Overwrite the three curated tables and then the five metric tables. Each payload is parsed once.

    By default, every raw row counts as a record, including duplicates. With ``newest_by``, typically
    ``RECENCY_ORDER``, each record is deduplicated to its latest version as ordered by those columns.
    """
    read_issues = (
        partial(current_issues, recency=newest_by) if newest_by else curate.parse_issues
    )
    read_prs = (
        partial(current_prs, recency=newest_by) if newest_by else curate.parse_prs
    )

    def replace_issue_tables() -> None:
        fields = sorted({*curate.ISSUE_COLUMNS, *curate.BASIC_ISSUE_COLUMNS.values()})
        parsed = materialize(read_issues(raw_issues, *fields).select(*fields))
        warehouse.replace_all(
            issues=curate.curate_issues(parsed),
            curated_issues=curate.curate_issues_basic(parsed),
        )

    def replace_pull_requests() -> None:
        warehouse.replace(
            "pull_requests",
            curate.curate_pull_requests(read_prs(raw_prs, *curate.PR_COLUMNS)),
        )

    run_concurrently(warehouse.spark, replace_issue_tables, replace_pull_requests)

    issues = warehouse.table("issues")
    prs = warehouse.table("pull_requests")
    recent_issues = warehouse.table(
        "issues", from_month_of=as_of - timedelta(LOOKBACK_DAYS)
    )
    warehouse.replace_all(
        daily_issue_backlog=daily_issue_backlog(issues, start, as_of),
        weekly_velocity=weekly_velocity(issues, prs, start, as_of).sortWithinPartitions(
            "week_start"
        ),
        weekly_issue_cohorts=weekly_issue_cohorts(warehouse.table("curated_issues")),
        pr_cycle_times=compute_pr_cycle_times(prs),
        bug_hotspots=bug_hotspots(recent_issues, as_of).sortWithinPartitions(
            *hotspot_sort_order()
        ),
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return a row count and a control total for each stored table, to reconcile runs."""
    control_totals = {
        "issues": F.count_if("is_bug"),
        "curated_issues": F.count("created_at"),
        "pull_requests": F.count("merged_at"),
        "daily_issue_backlog": F.sum("open_issues"),
        "weekly_velocity": F.sum(F.col("issues_closed") + F.col("prs_merged")),
        "weekly_issue_cohorts": F.sum("closed_in_same_week"),
        "pr_cycle_times": F.count_if(F.col("cycle_days") >= 1),
        "bug_hotspots": F.sum("opened_30d"),
    }
    table_totals = (
        warehouse.table(table_name).agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(total_expr).alias("check_total"),
        )
        for table_name, total_expr in control_totals.items()
    )
    return union_by_name(*table_totals)
