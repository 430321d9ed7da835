"""Reconstruct issue change history by comparing consecutive snapshots ordered by ``updated_at``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.labels import label_set
from trackerlake.functions.rows import explode_rows
from trackerlake.functions.times import epoch_hour, whole_hours
from trackerlake.operators.joins import join_splittable
from trackerlake.operators.ordered import (
    ROWS_PER_TASK,
    BlockedWindow,
    get_last_per_group,
)
from trackerlake.scratch import materialize

SNAPSHOT_KEY = ("issue_id", "updated_at")
ARRIVAL_ORDER = ("sync_id", "line_no")


def deduplicate_snapshots(versions: DataFrame) -> DataFrame:
    """Keep the last ingested version per issue and ``updated_at``, dropping rows with a null ``updated_at``."""
    return get_last_per_group(
        versions.filter(F.col("updated_at").isNotNull()), SNAPSHOT_KEY, ARRIVAL_ORDER
    )


def build_issue_history(
    versions: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Build an SCD Type 2 issue history: one validity interval per run of unchanged state, assignee and labels."""
    tracked_columns = ("state", "assignee", "labels")
    snapshots = materialize(
        deduplicate_snapshots(
            versions.withColumn("labels", label_set("labels"))
        ).select(*SNAPSHOT_KEY, *tracked_columns)
    )
    window = _issue_window().fitted_to(snapshots, rows_per_task)

    changes = window.with_previous(snapshots, *tracked_columns).filter(
        ~F.col("previous").eqNullSafe(F.struct(*tracked_columns))
    )
    intervals = window.with_next(changes.drop("previous"), "updated_at").withColumn(
        "version_no", F.lit(1)
    )
    return window.running(intervals, version_no=F.sum).select(
        "issue_id",
        F.col("version_no").cast("int"),
        *tracked_columns,
        F.col("updated_at").alias("valid_from"),
        F.col("next.updated_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def detect_label_changes(versions: DataFrame) -> DataFrame:
    """Return one row per label added or removed between consecutive snapshots."""
    label_diffs = explode_rows(
        ("action", "changed"),
        ("added", F.array_except("labels", "previous.labels")),
        ("removed", F.array_except("previous.labels", "labels")),
    )
    snapshot_pairs = (
        _issue_window()
        .with_previous(deduplicate_snapshots(versions), "updated_at", "labels")
        .dropna(subset=["previous"])
    )
    return snapshot_pairs.select("*", label_diffs).select(
        "issue_id",
        F.col("updated_at").alias("seen_at"),
        F.explode("changed").alias("label"),
        "action",
        F.col("previous.updated_at").alias("previous_at"),
        "repo",
    )


def count_reopenings(snapshots: DataFrame) -> DataFrame:
    """Count ``closed`` to ``open`` transitions per issue, including issues that were never reopened."""
    reopened_at = F.when(
        (F.col("state") == "open") & (F.col("previous.state") == "closed"),
        F.col("updated_at"),
    )
    by_issue = _issue_window().with_previous(snapshots, "state").groupBy("issue_id")
    return by_issue.agg(
        F.max_by("repo", "updated_at").alias("repo"),
        F.max_by("state", "updated_at").alias("state"),
        F.count(reopened_at).alias("reopenings"),
        F.min(reopened_at).alias("first_seen_at"),
        F.max(reopened_at).alias("last_seen_at"),
    )


def compute_time_to_assignment(versions: DataFrame) -> DataFrame:
    """Compute lower and upper bounds on the hours from each issue's creation to its first assignment.

    The upper bound comes from the first assigned snapshot, and the lower bound from the snapshot
    before it. An issue that was never assigned has only a lower bound.
    """
    snapshots = materialize(
        deduplicate_snapshots(versions).select(
            *SNAPSHOT_KEY, "repo", "created_at", "assignee"
        )
    )
    assigned_at = F.when(F.col("assignee").isNotNull(), F.col("updated_at"))
    first_assigned = snapshots.groupBy("issue_id").agg(
        F.min(assigned_at).alias("assigned_seen_at")
    )

    is_waiting = F.isnull("assigned_seen_at") | (
        F.col("updated_at") < F.col("assigned_seen_at")
    )
    created_at = F.max_by("created_at", "updated_at")
    last_waiting_at = F.max(F.when(is_waiting, F.col("updated_at")))
    by_issue = join_splittable(snapshots, first_assigned, ["issue_id"]).groupBy(
        "issue_id"
    )
    return by_issue.agg(
        F.max_by("repo", "updated_at").alias("repo"),
        created_at.alias("created_at"),
        F.min_by("assignee", assigned_at).alias("first_assignee"),
        F.min(assigned_at).alias("assigned_seen_at"),
        F.zeroifnull(whole_hours(created_at, last_waiting_at)).alias("min_wait_hours"),
        whole_hours(created_at, F.min(assigned_at)).alias("max_wait_hours"),
    ).dropna(subset=["created_at"])


def _issue_window() -> BlockedWindow:
    return BlockedWindow(
        keys=["issue_id"], order=["updated_at"], block=epoch_hour("updated_at")
    )
