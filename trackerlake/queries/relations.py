"""Queries for links and dependencies between issues and pull requests."""

from pyspark.sql import DataFrame, SparkSession

from trackerlake.operators import blockers, dependencies, links
from trackerlake.queries.common import Source, current_issues, current_prs


def link_prs_to_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Link each pull request to the first existing issue among the closing references in its description."""
    prs = current_prs(spark, source, "repo", "pr_number", "closes")
    return links.link_prs_to_issues(
        prs, current_issues(spark, source, "repo", "issue_number")
    )


def issue_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the lead time from issue creation to the first merged fix, split into wait time and review time."""
    issues = current_issues(spark, source, "repo", "issue_number", "created_at")
    return links.compute_issue_lead_times(
        issues, current_prs(spark, source, "repo", "closes", "created_at", "merged_at")
    )


def fixed_but_open(spark: SparkSession, source: Source) -> DataFrame:
    """Find open issues with a merged fix, which inflate the backlog until they are closed."""
    issues = current_issues(
        spark, source, "repo", "issue_number", "state", "created_at"
    )
    return links.find_open_issues_with_merged_fix(
        issues, current_prs(spark, source, "repo", "closes", "merged_at")
    )


def bugs_after_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Match each bug to the latest merge in the week before its creation, as a candidate cause."""
    issues = current_issues(spark, source, "repo", "created_at", "is_bug")
    return links.count_merges_before_bugs(
        issues, current_prs(spark, source, "repo", "merged_at")
    )


def duplicate_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each chain of duplicates to its root issue."""
    return dependencies.find_duplicate_roots(
        current_issues(spark, source, "repo", "issue_number", "duplicate_of")
    )


def work_item_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group issues and pull requests into connected components of the mention graph."""
    issues = current_issues(spark, source, "repo", "issue_number", "mentions")
    return dependencies.group_work_items(
        issues, current_prs(spark, source, "repo", "pr_number", "mentions")
    )


def blocker_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count the issues that each open issue blocks, directly and transitively."""
    return blockers.blocker_reach(
        current_issues(spark, source, "repo", "issue_number", "state", "blocked_by")
    )
