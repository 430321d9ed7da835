"""Queries for contributor activity, workload and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trackerlake.operators import people, sketches
from trackerlake.operators.joins import union_by_name
from trackerlake.queries.common import (
    AS_OF,
    CALENDAR_START,
    Source,
    current_issues,
    current_prs,
    issue_rows,
    pr_rows,
)


def assignee_workload(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Rank assignees across all repos by open issue count."""
    issues = current_issues(
        spark, source, "assignee", "repo", "created_at", "closed_at", "is_bug"
    )
    return people.compute_assignee_workload(issues, as_of)


def contributor_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how concentrated each repo's merged pull requests are among its top authors."""
    return people.compute_contributor_concentration(
        current_prs(spark, source, "repo", "author", "merged_at")
    )


def contributor_retention(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly contributor retention, with cohorts based on the month of first contribution."""
    records = union_by_name(
        *(
            read(spark, source, "author", "created_at")
            for read in (current_issues, current_prs)
        )
    )
    return people.compute_contributor_retention(records, as_of)


def approx_active_authors(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Estimate distinct issue and PR authors for each day over trailing 7-day and 30-day windows."""
    records = union_by_name(
        *(
            read(spark, data_dir, "author", "created_at")
            for read in (issue_rows, pr_rows)
        )
    )
    return sketches.approx_active_authors(records, start, as_of)


def maintainer_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank maintainers by their centrality in the author-to-assignee graph."""
    return people.rank_maintainers(current_issues(spark, source, "author", "assignee"))
