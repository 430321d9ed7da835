"""Deduplicate the append-only raw tables, where records repeat across syncs, to their latest versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.operators.curate import parse_issues, parse_prs
from trackerlake.operators.ordered import get_last_per_group

# Columns that order a record's versions from oldest to newest. Nulls sort first.
RECENCY_ORDER = ("updated_at", "sync_id", "line_no")
RECENCY_SCHEMA = "updated_at timestamp, sync_id bigint, line_no int"


def parse_issue_versions(raw: DataFrame, *fields: str) -> DataFrame:
    """Parse raw issues into their recency columns and ``fields``, dropping rows with a null ``issue_id``."""
    return parse_issues(raw, "issue_id", "updated_at", *fields).filter(
        F.col("issue_id").isNotNull()
    )


def parse_pr_versions(raw: DataFrame, *fields: str) -> DataFrame:
    """Parse raw pull requests into their recency columns and ``fields``, dropping rows with a null ``pr_id``."""
    return parse_prs(raw, "pr_id", "updated_at", *fields).filter(
        F.col("pr_id").isNotNull()
    )


def current_issues(
    raw: DataFrame, *fields: str, recency: Sequence[str] = RECENCY_ORDER
) -> DataFrame:
    """Return ``issue_id`` and ``fields`` from the latest version of each issue."""
    return get_last_per_group(
        parse_issue_versions(raw, *fields), ["issue_id"], recency
    ).select("issue_id", *fields)


def current_prs(
    raw: DataFrame, *fields: str, recency: Sequence[str] = RECENCY_ORDER
) -> DataFrame:
    """Return ``pr_id`` and ``fields`` from the latest version of each pull request."""
    return get_last_per_group(
        parse_pr_versions(raw, *fields), ["pr_id"], recency
    ).select("pr_id", *fields)


def get_latest_issues(raw: DataFrame) -> DataFrame:
    """Return the latest version of each issue, with its source ``sync_id`` and the issue's raw row count."""
    fields = (
        "repo",
        "issue_number",
        "title",
        "state",
        "created_at",
        "updated_at",
        "closed_at",
        "labels",
        "assignee",
    )
    by_issue = parse_issue_versions(raw, *fields).groupBy("issue_id")
    latest = by_issue.agg(
        _latest_struct(*fields, "sync_id"), F.count("*").alias("raw_rows")
    )
    return latest.select("issue_id", "newest.*", "raw_rows")


def get_latest_pull_requests(raw: DataFrame) -> DataFrame:
    """Return the latest version of each pull request, with its first and last landing times."""
    timestamp_fields = ("created_at", "updated_at", "merged_at", "closed_at")
    fields = (
        "repo",
        "pr_number",
        "state",
        "author",
        *timestamp_fields,
        "additions",
        "deletions",
    )
    latest = (
        parse_pr_versions(raw, *fields)
        .groupBy("pr_id")
        .agg(_latest_struct(*fields), *landing_time_bounds())
    )
    return latest.select("pr_id", "newest.*", "first_landed_at", "last_landed_at")


def deduplicate_raw(raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows on ``repo`` and ``payload``, keeping the last row and counting its copies.

    Partial aggregation combines duplicates before the shuffle. The hash in the grouping key only
    avoids long string comparisons in the sort; the full payload still determines equality.
    """
    return (
        raw.groupBy(F.xxhash64("payload"), "repo", "payload")
        .agg(
            F.max(F.struct("sync_id", "line_no")).alias("last"),
            *landing_time_bounds(),
            F.count("*").alias("copies")
        )
        .select(
            "last.*", "repo", "first_landed_at", "last_landed_at", "copies", "payload"
        )
    )


def is_new_or_newer(recency: Sequence[str] = RECENCY_ORDER) -> Column:
    """Check whether a row has no stored version (the ``old`` struct) or is strictly newer than it."""
    stored_recency = F.struct(*(F.col("old")[name].alias(name) for name in recency))
    return F.col("old").isNull() | (F.struct(*recency) > stored_recency)


def landing_time_bounds() -> list[Column]:
    """Return aggregate expressions for a group's earliest and latest ``landed_at``."""
    return [
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ]


def _latest_struct(*columns: str) -> Column:
    return F.max_by(F.struct(*columns), F.struct(*RECENCY_ORDER)).alias("newest")
