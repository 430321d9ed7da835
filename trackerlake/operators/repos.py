"""Repo-level and owner-level summaries of issues and pull requests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.lifecycle import cycle_hours, is_open_on
from trackerlake.functions.times import utc_month, within_days
from trackerlake.operators.joins import union_issues_and_prs
from trackerlake.schemas import ISSUES


def repo_scorecard(
    issues: DataFrame, prs: DataFrame, as_of: date, recent_days: int = 30
) -> DataFrame:
    """Build one row of health metrics for each repo with at least one issue or pull request."""
    is_issue = F.col("kind") == ISSUES
    is_recent_issue = is_issue & within_days("created_at", as_of, recent_days)
    is_recent_merge = ~is_issue & within_days("merged_at", as_of, recent_days)
    by_repo = union_issues_and_prs(issues, prs).groupBy("repo")
    return by_repo.agg(
        F.count_if(is_issue & is_open_on(as_of)).alias("open_issues"),
        F.count_if(~is_issue & is_open_on(as_of)).alias("open_prs"),
        F.count_if(is_recent_issue).alias("opened_30d"),
        F.count_if(is_issue & within_days("closed_at", as_of, recent_days)).alias(
            "closed_30d"
        ),
        F.count_if(is_recent_merge).alias("merged_30d"),
        F.avg(F.when(is_recent_issue, F.col("is_bug").cast("int"))).alias("bug_share"),
        F.avg(F.when(is_recent_issue, F.col("is_feature").cast("int"))).alias(
            "feature_share"
        ),
        (F.avg(F.when(is_recent_merge, cycle_hours())) / 24).alias("mean_cycle_days"),
    )


def compute_owner_rollup(issues: DataFrame, prs: DataFrame) -> DataFrame:
    """Roll up monthly counts of new records and distinct authors at repo, owner and fleet level.

    Spark counts distinct values by first grouping on them, so the fleet-level aggregation is
    distributed across tasks by author.
    """
    records = union_issues_and_prs(issues, prs).dropna(subset=["repo", "created_at"])
    records = records.withColumns(
        {
            "month_start": utc_month("created_at"),
            "owner": F.substring_index("repo", "/", 1),
        }
    )
    keys = ["month_start", "owner", "repo"]
    level = (
        F.when(F.grouping("repo") == 0, "repo")
        .when(F.grouping("owner") == 0, "owner")
        .otherwise("all")
    )
    counts = {
        "issues_opened": F.count_if(F.col("kind") == ISSUES),
        "bugs_opened": F.count_if("is_bug"),
        "features_opened": F.count_if("is_feature"),
        "prs_opened": F.count_if(F.col("kind") != ISSUES),
        "authors": F.count_distinct("author"),
    }
    grouped = records.groupingSets([keys, keys[:2], keys[:1]], *keys)
    rollup = grouped.agg(
        level.alias("level"), *(count.alias(name) for name, count in counts.items())
    )
    return rollup.select("month_start", "level", "owner", "repo", *counts)


def detect_repo_renames(versions: DataFrame) -> DataFrame:
    """Count issues whose first and last landed versions have different repos, per old and new repo pair.

    Metrics over raw rows count these issues under both names. ``last_seen_at`` is the latest time
    any of them landed under the new name.
    """
    landing_order = F.struct("landed_at", "sync_id", "line_no")
    return (
        versions.dropna(subset=["issue_id", "repo"])
        .groupBy("issue_id")
        .agg(
            F.min_by("repo", landing_order).alias("old_repo"),
            F.max_by("repo", landing_order).alias("new_repo"),
            F.max("landed_at").alias("landed_at"),
        )
        .filter(F.col("old_repo") != F.col("new_repo"))
        .groupBy("old_repo", "new_repo")
        .agg(
            F.count("*").alias("issues_moved"), F.max("landed_at").alias("last_seen_at")
        )
    )
