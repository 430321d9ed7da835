"""Curated tables built from the raw tables: typed rows, current records and change history."""

from pyspark.sql import DataFrame, SparkSession

from trackerlake.operators import curate, history, versions
from trackerlake.operators.landed import parse_valid_records
from trackerlake.operators.pages import explode_page_records
from trackerlake.plans.publish import export_json_lines, read_json_lines
from trackerlake.plans.upsert import CurrentIssues, CurrentPullRequests
from trackerlake.queries.common import (
    Source,
    current_issues,
    issue_rows,
    pr_rows,
    stored,
)
from trackerlake.schemas import ISSUES, PRS
from trackerlake.scratch import new_scratch_path
from trackerlake.sources.inputs import read_input, read_raw
from trackerlake.sources.warehouse import Warehouse


def curate_issues(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse every raw issue row into typed columns, including labels and bug and feature flags."""
    return stored(
        warehouse,
        "issues",
        curate.curate_issues(issue_rows(spark, data_dir, *curate.ISSUE_COLUMNS)),
    )


def curate_issues_basic(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse every raw issue row, keeping IDs as strings and accepting timestamps with a time zone offset."""
    parsed_issues = issue_rows(spark, data_dir, *curate.BASIC_ISSUE_COLUMNS.values())
    return stored(
        warehouse, "curated_issues", curate.curate_issues_basic(parsed_issues)
    )


def curate_pull_requests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse every raw pull request row into typed columns, including merge time and size metrics."""
    return stored(
        warehouse,
        "pull_requests",
        curate.curate_pull_requests(pr_rows(spark, data_dir, *curate.PR_COLUMNS)),
    )


def latest_issues(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate issues, keeping the latest version of each."""
    return stored(
        warehouse,
        "latest_issues",
        versions.get_latest_issues(read_raw(spark, data_dir, ISSUES)),
    )


def latest_pull_requests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate pull requests, keeping the latest version of each."""
    return stored(
        warehouse,
        "latest_pull_requests",
        versions.get_latest_pull_requests(read_raw(spark, data_dir, PRS)),
    )


def compact_raw_prs(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a copy of the raw pull requests without exact duplicates, and return its rows without the payload."""
    compacted = versions.deduplicate_raw(read_input(spark, data_dir, "raw_prs"))
    return stored(warehouse, "compacted_raw_prs", compacted).drop("payload")


def upsert_issues(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the landing files into the current issues table, and return each issue with the action applied.

    If the table does not exist, it is first initialized from the raw issues.
    """
    issues = CurrentIssues(spark, f"{root or new_scratch_path(spark)}/current_issues")
    if not issues.table.exists():
        issues.upsert(read_raw(spark, data_dir, ISSUES))
    actions = issues.upsert(
        parse_valid_records(read_input(spark, data_dir, "landing_files"), ISSUES)
    )
    merged = (
        issues.table.read()
        .join(actions, "issue_id", "left")
        .fillna({"action": "untouched"})
    )
    return merged.select(
        "issue_id",
        "action",
        "repo",
        "state",
        "updated_at",
        "closed_at",
        "assignee",
        "sync_id",
    )


def upsert_pull_requests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the fetched listings into the current pull requests table, and return the changes.

    If the table does not exist, it is first initialized from the raw pull requests.
    """
    prs = CurrentPullRequests(
        spark, f"{root or new_scratch_path(spark)}/current_pull_requests"
    )
    if not prs.table.exists():
        prs.upsert(read_raw(spark, data_dir, PRS))
    return prs.upsert(explode_page_records(read_input(spark, data_dir, "pr_pages")))


def issue_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build validity intervals (SCD Type 2) for each issue's state, assignee and labels."""
    snapshots = versions.parse_issue_versions(
        read_raw(spark, data_dir, ISSUES), "state", "assignee", "labels"
    )
    return stored(warehouse, "issue_history", history.build_issue_history(snapshots))


def label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels added and removed between successive snapshots of each issue."""
    return history.detect_label_changes(
        versions.parse_issue_versions(
            read_raw(spark, data_dir, ISSUES), "repo", "labels"
        )
    )


def time_to_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issue's time to first assignment from its snapshots, or the elapsed time if never assigned."""
    snapshots = versions.parse_issue_versions(
        read_raw(spark, data_dir, ISSUES), "repo", "created_at", "assignee"
    )
    return history.compute_time_to_assignment(snapshots)


def export_issues_json(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Export the current issues as JSON Lines, and read the lines back."""
    issues = current_issues(spark, source, *curate.ISSUE_COLUMNS)
    export_dir = export_json_lines(issues, root or new_scratch_path(spark), "issues")
    return read_json_lines(spark, export_dir, issues.schema.toDDL()).select(
        "issue_id", "json_line"
    )
