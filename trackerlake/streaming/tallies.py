"""Incrementally maintained counts over the latest version of each record.

Each micro-batch is upserted into a table of current records. For every changed record, the old
version's contribution is subtracted and the new version's is added, avoiding a full recomputation.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.numbers import indicator
from trackerlake.functions.times import utc_week
from trackerlake.operators.curate import ISSUE_COLUMNS, parse_issues, parse_prs
from trackerlake.operators.joins import union_by_name, union_issues_and_prs
from trackerlake.operators.versions import (
    RECENCY_SCHEMA,
    parse_issue_versions,
    parse_pr_versions,
    is_new_or_newer,
)
from trackerlake.plans.upsert import CurrentIssues, join_latest_with_stored
from trackerlake.schemas import ISSUES, PRS
from trackerlake.scratch import materialize
from trackerlake.sources.batches import KeyedTable
from trackerlake.streaming.runner import BatchHandler, process_available_batches

REPO_COUNTS_SCHEMA = "repo string, issues bigint, open_issues bigint, open_bugs bigint, open_unassigned bigint"
COMPLETIONS_SCHEMA = (
    f"id bigint, kind string, repo string, done_at timestamp, {RECENCY_SCHEMA}"
)
VELOCITY_SCHEMA = (
    "week_start date, repo string, issues_closed bigint, prs_merged bigint"
)
RECORD_STATES_SCHEMA = f"id bigint, kind string, repo string, state string, is_bug boolean, merged_at timestamp, {RECENCY_SCHEMA}"
STATUS_SCHEMA = (
    "repo string, issue_rows bigint, pr_rows bigint, "
    "open_issues bigint, open_bugs bigint, open_prs bigint, merged_prs bigint"
)

# Maps each record to an aggregate's grouping keys and the record's contribution to each count.
ContributionFn = Callable[[DataFrame], DataFrame]


def maintain_open_counts(raw_issues: DataFrame, root: str) -> DataFrame:
    """Maintain current issues and per-repo counts of total, open, open bug and open unassigned issues."""
    spark = raw_issues.sparkSession
    current_table = CurrentIssues(spark, f"{root}/live_issues").table
    counts_table = KeyedTable(
        spark, f"{root}/repo_counts", REPO_COUNTS_SCHEMA, ["repo"]
    )

    def compute_contributions(issues: DataFrame) -> DataFrame:
        is_open = F.col("state") == "open"
        return issues.select(
            "repo",
            F.lit(1).alias("issues"),
            indicator(is_open).alias("open_issues"),
            indicator(is_open & F.col("is_bug")).alias("open_bugs"),
            indicator(is_open & F.col("assignee").isNull()).alias("open_unassigned"),
        )

    versions = parse_issue_versions(raw_issues, *ISSUE_COLUMNS)
    process_available_batches(
        versions.select(*current_table.columns),
        _make_aggregate_handler(current_table, counts_table, compute_contributions),
        root,
        "repo_counts",
    )
    return counts_table.read()


def maintain_weekly_velocity(
    raw_issues: DataFrame, raw_prs: DataFrame, root: str
) -> DataFrame:
    """Maintain closed issue and merged PR counts per repo and week. Reopening an issue retracts its closure."""
    spark = raw_issues.sparkSession
    current_table = KeyedTable(
        spark, f"{root}/completions", COMPLETIONS_SCHEMA, ["id", "kind"]
    )
    velocity_table = KeyedTable(
        spark, f"{root}/weekly_velocity", VELOCITY_SCHEMA, ["repo", "week_start"]
    )

    def compute_contributions(records: DataFrame) -> DataFrame:
        return records.dropna(subset=["done_at"]).select(
            utc_week("done_at").alias("week_start"),
            "repo",
            indicator(F.col("kind") == ISSUES).alias("issues_closed"),
            indicator(F.col("kind") == PRS).alias("prs_merged"),
        )

    versions = union_issues_and_prs(
        parse_issue_versions(raw_issues, "repo", "closed_at").withColumnsRenamed(
            {"issue_id": "id", "closed_at": "done_at"}
        ),
        parse_pr_versions(raw_prs, "repo", "merged_at").withColumnsRenamed(
            {"pr_id": "id", "merged_at": "done_at"}
        ),
    )
    process_available_batches(
        versions.select(*current_table.columns),
        _make_aggregate_handler(current_table, velocity_table, compute_contributions),
        root,
        "weekly_velocity",
    )
    return velocity_table.read()


def maintain_repo_status(
    raw_issues: DataFrame, raw_prs: DataFrame, root: str
) -> DataFrame:
    """Maintain per-repo counts of raw issue and PR rows, and of records whose latest version is open or merged."""
    spark = raw_issues.sparkSession
    current_table = KeyedTable(
        spark, f"{root}/record_states", RECORD_STATES_SCHEMA, ["id", "kind"]
    )
    status_table = KeyedTable(spark, f"{root}/repo_status", STATUS_SCHEMA, ["repo"])
    is_issue = F.col("kind") == ISSUES
    is_open = F.col("state") == "open"

    def compute_contributions(records: DataFrame) -> DataFrame:
        return records.select(
            "repo",
            indicator(is_issue & is_open).alias("open_issues"),
            indicator(is_open & F.col("is_bug")).alias("open_bugs"),
            indicator(~is_issue & is_open).alias("open_prs"),
            indicator(F.col("merged_at").isNotNull()).alias("merged_prs"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        row_count_deltas = batch_df.select(
            "repo",
            indicator(is_issue).alias("issue_rows"),
            indicator(~is_issue).alias("pr_rows"),
        )
        _apply_deltas(
            status_table,
            union_by_name(
                row_count_deltas,
                _upsert_and_get_deltas(
                    batch_df.dropna(subset=["id"]),
                    current_table,
                    compute_contributions,
                    batch_id,
                ),
            ),
            batch_id,
        )

    records = union_issues_and_prs(
        parse_issues(raw_issues, "issue_id", "updated_at", "repo", "state", "is_bug"),
        parse_prs(raw_prs, "pr_id", "updated_at", "repo", "state", "merged_at"),
    ).withColumn("id", F.coalesce("issue_id", "pr_id"))
    process_available_batches(
        records.select(*current_table.columns), process_batch, root, "repo_status"
    )
    return status_table.read()


def _make_aggregate_handler(
    current_table: KeyedTable,
    aggregate_table: KeyedTable,
    contribution_fn: ContributionFn,
) -> BatchHandler:
    """Build a batch handler that maintains ``aggregate_table`` as the sum of the current records' contributions."""
    return lambda batch_df, batch_id: _apply_deltas(
        aggregate_table,
        _upsert_and_get_deltas(batch_df, current_table, contribution_fn, batch_id),
        batch_id,
    )


def _upsert_and_get_deltas(
    versions: DataFrame,
    current_table: KeyedTable,
    contribution_fn: ContributionFn,
    batch_id: int,
) -> DataFrame:
    """Upsert ``versions`` into ``current_table`` and return the resulting signed count deltas."""
    upserted = current_table.merge(
        join_latest_with_stored(versions, current_table).filter(is_new_or_newer()),
        batch_id,
    )
    replaced = upserted.dropna(subset=["old"]).select("old.*")
    return union_by_name(
        contribution_fn(upserted),
        contribution_fn(replaced).withColumn("sign", F.lit(-1)),
    )


def _apply_deltas(
    aggregate_table: KeyedTable, deltas: DataFrame, batch_id: int
) -> None:
    """Add ``deltas`` to the stored counts, subtracting where ``sign`` is -1. Delete rows whose counts all reach zero."""
    count_columns = [
        name for name in aggregate_table.columns if name not in aggregate_table.keys
    ]
    sign = F.coalesce("sign", F.lit(1))
    net_deltas = deltas.groupBy(*aggregate_table.keys).agg(
        *(F.sum(sign * F.zeroifnull(name)).alias(name) for name in count_columns)
    )
    totals = aggregate_table.with_old(net_deltas).withColumns(
        {name: F.col(name) + F.zeroifnull(f"old.{name}") for name in count_columns}
    )
    aggregate_table.merge(
        totals.withColumn("removed", F.greatest(*count_columns) == 0), batch_id
    )
