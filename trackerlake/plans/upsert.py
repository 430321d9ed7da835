"""Incrementally upsert batches into the tables of current records, without rereading the raw history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.operators.backlog import (
    BACKLOG_COUNTS,
    BACKLOG_FIELDS,
    daily_issue_backlog,
)
from trackerlake.operators.curate import ISSUE_COLUMNS, PR_COLUMNS
from trackerlake.operators.joins import join_null_safe, union_by_name
from trackerlake.operators.ordered import get_last_per_group
from trackerlake.operators.pages import RECORD_POSITION_COLUMNS
from trackerlake.operators.versions import (
    RECENCY_ORDER,
    RECENCY_SCHEMA,
    parse_issue_versions,
    parse_pr_versions,
    is_new_or_newer,
)
from trackerlake.scratch import materialize
from trackerlake.sources.batches import KeyedTable

CURRENT_ISSUES_SCHEMA = (
    "issue_id bigint, repo string, issue_number bigint, title string, state string, created_at timestamp, "
    "closed_at timestamp, labels array<string>, author string, assignee string, is_bug boolean, is_feature boolean, "
    f"{RECENCY_SCHEMA}"
)
CURRENT_PRS_SCHEMA = (
    "pr_id bigint, repo string, pr_number bigint, title string, state string, created_at timestamp, "
    "merged_at timestamp, closed_at timestamp, author string, additions bigint, deletions bigint, "
    "changed_files bigint, updated_at timestamp"
)
LIFETIMES_SCHEMA = f"issue_id bigint, repo string, created_at timestamp, closed_at timestamp, {RECENCY_SCHEMA}"
BACKLOG_SCHEMA = "date date, repo string, opened_today bigint, closed_today bigint, open_issues bigint"


def join_latest_with_stored(versions: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the latest incoming version per key of ``table``, with the stored row in the ``old`` struct."""
    return table.with_old(
        get_last_per_group(versions.select(*table.columns), table.keys, RECENCY_ORDER)
    )


class CurrentIssues:
    """The stored table of current issues."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, CURRENT_ISSUES_SCHEMA, ["issue_id"])

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Upsert raw or landed rows. Only a strictly newer version replaces a stored row.

        Returns the ``action`` for each ``issue_id`` in the batch: inserted, updated or stale.
        """
        joined = join_latest_with_stored(
            parse_issue_versions(batch, *ISSUE_COLUMNS), self.table
        )
        self.table.merge(joined.filter(is_new_or_newer()))
        return joined.select(
            "issue_id",
            F.when(is_new_or_newer(), _upsert_action())
            .otherwise("stale")
            .alias("action"),
        )


class CurrentPullRequests:
    """The stored table of current pull requests."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, CURRENT_PRS_SCHEMA, ["pr_id"])

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Upsert raw rows or page records, and return the applied changes with their old and new values.

        Every sync lists all pull requests again, so only a strictly later ``updated_at`` replaces a
        stored row.
        """
        recency = (
            RECENCY_ORDER
            if "line_no" in batch.columns
            else ("updated_at", *RECORD_POSITION_COLUMNS)
        )
        latest_versions = get_last_per_group(
            parse_pr_versions(batch, *PR_COLUMNS), ["pr_id"], recency
        )
        joined = self.table.with_old(latest_versions.select(*self.table.columns))
        return self.table.merge(joined.filter(is_new_or_newer(["updated_at"]))).select(
            "pr_id",
            _upsert_action().alias("action"),
            "repo",
            F.col("old.state").alias("old_state"),
            F.col("state").alias("new_state"),
            F.col("old.merged_at").alias("old_merged_at"),
            F.col("merged_at").alias("new_merged_at"),
            "updated_at",
        )


class StoredBacklog:
    """A stored daily backlog that begins on ``start``, together with the current issues it is derived from."""

    def __init__(self, spark: SparkSession, root: str, start: date):
        self.start = start
        self.issues = KeyedTable(
            spark, f"{root}/backlog_issues", LIFETIMES_SCHEMA, ["issue_id"]
        )
        self.backlog = KeyedTable(
            spark, f"{root}/daily_issue_backlog", BACKLOG_SCHEMA, ["repo", "date"]
        )

    def refresh(self, batch: DataFrame, as_of: date) -> DataFrame:
        """Upsert raw or landed rows, extend the backlog to ``as_of``, and return its new or changed rows.

        Past days are recomputed only for the previous and current repos of changed issues. The issues
        are written last, so retrying a batch after an interruption detects the same changes.
        """
        stored = self.backlog.read()
        high_watermark = stored.agg(F.max("date")).first()[0] or self.start - timedelta(
            1
        )
        if as_of < high_watermark:
            raise ValueError(
                f"The backlog already reaches {high_watermark} and cannot go back to {as_of}."
            )

        joined = join_latest_with_stored(
            parse_issue_versions(batch, *BACKLOG_FIELDS), self.issues
        )
        changed_issues = materialize(joined.filter(is_new_or_newer()))
        issues = union_by_name(
            self.issues.read().join(changed_issues, "issue_id", "left_anti"),
            changed_issues.drop("old"),
        )

        updates = daily_issue_backlog(issues, high_watermark + timedelta(1), as_of)
        if self.backlog.exists():
            affected_repos = _get_affected_repos(changed_issues)
            affected_issues = join_null_safe(
                issues, affected_repos, ["repo"], "left_semi"
            )
            recomputed = daily_issue_backlog(
                affected_issues, self.start, high_watermark
            )
            updates = union_by_name(
                updates,
                _diff_backlog(
                    recomputed,
                    join_null_safe(stored, affected_repos, ["repo"], "left_semi"),
                ),
            )

        merged = self.backlog.merge(updates)
        self.issues.merge(changed_issues)
        return merged.dropna(subset=["open_issues"]).select(
            "date", "repo", _upsert_action().alias("action"), *BACKLOG_COUNTS
        )


def _get_affected_repos(changed_issues: DataFrame) -> DataFrame:
    """Return the old and new repos of changes that affect the backlog, ignoring others such as new comments."""
    old_values = F.struct(*(F.col("old")[name].alias(name) for name in BACKLOG_FIELDS))
    relevant_changes = changed_issues.filter(
        F.col("old").isNull() | (old_values != F.struct(*BACKLOG_FIELDS))
    )
    return (
        relevant_changes.select("repo")
        .union(relevant_changes.dropna(subset=["old"]).select("old.repo"))
        .distinct()
    )


def _diff_backlog(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that make the stored backlog match the recomputed one."""
    old_rows = stored.select("repo", "date", F.struct(*stored.columns).alias("old"))
    joined = join_null_safe(recomputed, old_rows, ["repo", "date"], "full")
    changed_rows = joined.filter(~F.struct(*stored.columns).eqNullSafe(F.col("old")))
    return changed_rows.withColumn("removed", F.col("open_issues").isNull())


def _upsert_action() -> Column:
    return F.when(F.col("old").isNull(), "inserted").otherwise("updated")
