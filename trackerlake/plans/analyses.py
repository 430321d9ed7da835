"""Parse and deduplicate the raw history once, so that analyses can run on typed tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.operators import (
    backlog,
    hotspots,
    links,
    people,
    pull_requests,
    repos,
    velocity,
    versions,
)
from trackerlake.operators.curate import ISSUE_FIELDS, PR_FIELDS
from trackerlake.operators.joins import union_by_name
from trackerlake.scratch import scratch_scope
from trackerlake.sources.warehouse import Warehouse


def store_current_records(
    warehouse: Warehouse, raw_issues: DataFrame, raw_prs: DataFrame
) -> None:
    """Overwrite ``current_issues`` and ``current_pull_requests`` with all fields of each record's latest version."""
    warehouse.replace_all(
        current_issues=versions.current_issues(
            raw_issues, *(name for name in ISSUE_FIELDS if name != "issue_id")
        ),
        current_pull_requests=versions.current_prs(
            raw_prs, *(name for name in PR_FIELDS if name != "pr_id")
        ),
    )


@scratch_scope()
def store_analyses(warehouse: Warehouse, start: date, as_of: date) -> None:
    """Rebuild the eight analysis tables using only the stored current records."""
    issues = warehouse.table("current_issues")
    prs = warehouse.table("current_pull_requests")
    recent_issues = warehouse.table(
        "current_issues", from_month_of=start - timedelta(hotspots.WINDOW_DAYS)
    )
    warehouse.replace_all(
        backlog_aging=backlog.backlog_aging(issues, as_of),
        label_backlog_weekly=backlog.label_backlog_weekly(issues, start, as_of),
        bug_spikes=hotspots.detect_bug_spikes(recent_issues, start, as_of),
        repo_scorecard=repos.repo_scorecard(issues, prs, as_of),
        velocity_trend=velocity.compute_velocity_trend(issues, prs, start, as_of),
        pr_cycle_percentiles=pull_requests.compute_pr_cycle_percentiles(prs),
        issue_lead_times=links.compute_issue_lead_times(issues, prs),
        contributor_concentration=people.compute_contributor_concentration(prs),
    )


def compute_control_totals_per_repo(warehouse: Warehouse) -> DataFrame:
    """Return a row count and a control total per repo for each of the ten tables, to reconcile runs."""
    control_totals = {
        "current_issues": F.count_if("is_bug"),
        "current_pull_requests": F.count("merged_at"),
        "backlog_aging": F.sum("stale_issues"),
        "label_backlog_weekly": F.sum("unassigned"),
        "bug_spikes": F.sum("bugs_opened"),
        "repo_scorecard": F.sum("open_prs"),
        "velocity_trend": F.sum("issues_closed"),
        "pr_cycle_percentiles": F.sum("merged_prs"),
        "issue_lead_times": F.sum("lead_hours"),
        "contributor_concentration": F.sum("authors_for_80"),
    }
    table_totals = (
        warehouse.table(table_name)
        .groupBy(F.lit(table_name).alias("table_name"), "repo")
        .agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(total_expr).alias("check_total"),
        )
        for table_name, total_expr in control_totals.items()
    )
    return union_by_name(*table_totals)
