"""Prediction and clustering models trained on the current records."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from trackerlake.models import clusters, predictions
from trackerlake.operators.hotspots import LOOKBACK_DAYS
from trackerlake.queries.common import (
    AS_OF,
    SCORE_FROM,
    Source,
    current_issues,
    current_prs,
)


def predict_bug_label(
    spark: SparkSession, source: Source, start: date = SCORE_FROM
) -> DataFrame:
    """Predict the bug probability for unlabelled issues and for issues created on or after ``start``."""
    issues = current_issues(
        spark, source, "title", "body", "labels", "is_bug", "created_at"
    )
    return predictions.predict_bug_label(issues, start)


def predict_issue_closure(
    spark: SparkSession, source: Source, start: date = SCORE_FROM, as_of: date = AS_OF
) -> DataFrame:
    """Predict whether each issue created on or after ``start`` will be closed within 30 days."""
    issues = current_issues(
        spark, source, "repo", "author", "title", "body", "created_at", "closed_at"
    )
    return predictions.predict_issue_closure(issues, start, as_of)


def predict_pr_cycle_time(
    spark: SparkSession, source: Source, start: date = SCORE_FROM
) -> DataFrame:
    """Predict the time to merge for each pull request created on or after ``start``."""
    size_fields = ("additions", "deletions", "changed_files")
    prs = current_prs(
        spark, source, "repo", "author", "created_at", "merged_at", *size_fields
    )
    return predictions.predict_pr_cycle_time(prs, start)


def suggest_assignees(
    spark: SparkSession, source: Source, start: date = SCORE_FROM
) -> DataFrame:
    """Suggest assignees from the same repo for each issue created on or after ``start``."""
    issues = current_issues(
        spark, source, "repo", "author", "assignee", "title", "labels", "created_at"
    )
    return predictions.suggest_assignees(issues, start)


def repo_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster repos into four segments based on their bug and issue closure metrics."""
    return clusters.repo_segments(
        current_issues(spark, source, "repo", "created_at", "closed_at", "is_bug")
    )


def bug_topics(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Extract recurring topics from the titles and bodies of recent bugs."""
    fields = ("repo", "state", "title", "body", "created_at", "is_bug")
    issues = current_issues(
        spark, source, *fields, needed_from=as_of - timedelta(LOOKBACK_DAYS)
    )
    return clusters.bug_topics(issues, as_of)
