"""Feeds and alerts that emit each event once, even when syncs deliver duplicates.

Keys needed only for deduplication are kept in Spark's state store. Rows that later records must be
compared with are kept in sorted tables, from which a micro-batch reads only the key ranges it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackerlake.functions.labels import BUG
from trackerlake.functions.lifecycle import cycle_days
from trackerlake.operators.curate import prefilter_by_keyword, parse_issues, parse_prs
from trackerlake.operators.history import (
    SNAPSHOT_KEY,
    count_reopenings,
    deduplicate_snapshots,
)
from trackerlake.operators.hotspots import (
    extract_bug_occurrences,
    find_high_volume_bug_windows,
)
from trackerlake.operators.joins import union_by_name
from trackerlake.operators.links import (
    extract_closing_references,
    get_issue_creations,
    match_fixes_within_window,
)
from trackerlake.operators.versions import (
    RECENCY_SCHEMA,
    parse_issue_versions,
    is_new_or_newer,
)
from trackerlake.scratch import materialize
from trackerlake.sources.batches import BatchLog, KeyedTable
from trackerlake.streaming.runner import process_available_batches, deduplicate_stream

MERGES_SCHEMA = "pr_id bigint, merged_at timestamp, repo string, pr_number bigint, cycle_days double"
BUG_OCCURRENCES_SCHEMA = "repo string, label string, issue_id bigint, created date"
ALERTS_SCHEMA = (
    "window_start date, window_end date, repo string, label string, bugs_opened bigint"
)
STATES_SCHEMA = f"issue_id bigint, repo string, state string, {RECENCY_SCHEMA}"
REOPENED_SCHEMA = "issue_id bigint, repo string, state string, reopenings bigint, first_seen_at timestamp, last_seen_at timestamp"
# Each row is either an issue or a PR's closing reference; the other side's columns are null.
LINK_ENDPOINTS_SCHEMA = "repo string, number bigint, issue_id bigint, created_at timestamp, pr_id bigint, merged_at timestamp"
LINKS_SCHEMA = "issue_id bigint, pr_id bigint, created_at timestamp, merged_at timestamp, lead_hours bigint"


def publish_merges(raw_prs: DataFrame, root: str) -> DataFrame:
    """Append each PR merge to a feed when it is first seen, and return the feed."""
    feed = BatchLog(raw_prs.sparkSession, f"{root}/merge_feed", MERGES_SCHEMA)
    dedup_keys = ["pr_id", "merged_at"]
    merges_df = parse_prs(
        raw_prs, *dedup_keys, "repo", "pr_number", "created_at"
    ).dropna(subset=dedup_keys)
    merges_df = merges_df.select(
        *dedup_keys, "repo", "pr_number", cycle_days().alias("cycle_days")
    )
    process_available_batches(
        deduplicate_stream(merges_df, dedup_keys),
        lambda batch_df, batch_id: feed.append(materialize(batch_df), batch_id),
        root,
        "merge_feed",
    )
    return feed.read()


def alert_on_bug_windows(
    raw_issues: DataFrame, root: str, min_bugs: int = 5
) -> DataFrame:
    """Maintain a table of sliding 30-day windows with at least ``min_bugs`` new issues per repo and bug label.

    Counts are recomputed only for the repos and labels that have new issues.
    """
    spark = raw_issues.sparkSession
    occurrences = _open_distinct_table(
        spark, f"{root}/bug_sightings", BUG_OCCURRENCES_SCHEMA
    )
    alerts = KeyedTable(
        spark,
        f"{root}/bug_alerts",
        ALERTS_SCHEMA,
        ["repo", "label", "window_start"],
        sorted_keys=2,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = (
            occurrences.insert_unseen(batch_df, batch_id)
            .select("repo", "label")
            .distinct()
        )
        windows_df = find_high_volume_bug_windows(
            occurrences.lookup(affected_keys_df), min_bugs
        )
        alerts.merge(
            alerts.with_old(windows_df).filter(
                F.col("bugs_opened") > F.zeroifnull("old.bugs_opened")
            ),
            batch_id,
        )

    issues_df = parse_issues(
        prefilter_by_keyword(raw_issues, BUG),
        "issue_id",
        "repo",
        "labels",
        "created_at",
    )
    process_available_batches(
        extract_bug_occurrences(issues_df), process_batch, root, "bug_alerts"
    )
    return alerts.read()


def track_reopened_issues(raw_issues: DataFrame, root: str) -> DataFrame:
    """Maintain and return a table of issues that transitioned from ``closed`` to ``open``.

    An issue with a new snapshot is re-evaluated from all its snapshots in update order. A late-arriving
    snapshot is therefore not mistaken for a reopening, but it can reveal or retract one.
    """
    spark = raw_issues.sparkSession
    states = KeyedTable(spark, f"{root}/issue_states", STATES_SCHEMA, SNAPSHOT_KEY)
    reopened = KeyedTable(
        spark, f"{root}/reopened_issues", REOPENED_SCHEMA, ["issue_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = states.merge(
            states.with_old(deduplicate_snapshots(batch_df)).filter(is_new_or_newer()),
            batch_id,
        )
        counts_df = reopened.with_old(
            count_reopenings(states.lookup(changed_df.select("issue_id").distinct()))
        )
        never_reopened = F.col("reopenings") == 0
        reopened.merge(
            counts_df.filter(~never_reopened | F.col("old").isNotNull()).withColumn(
                "removed", never_reopened
            ),
            batch_id,
        )

    versions_df = parse_issue_versions(raw_issues, "repo", "state").filter(
        F.col("state").isin("open", "closed")
    )
    process_available_batches(
        versions_df.select(*states.columns), process_batch, root, "reopened_issues"
    )
    return reopened.read()


def publish_fixes(raw_issues: DataFrame, raw_prs: DataFrame, root: str) -> DataFrame:
    """Append each link between an issue and a PR merged within the fix window once, regardless of arrival order.

    New issues are joined to all closing references, and new closing references are joined to all issues.
    """
    spark = raw_issues.sparkSession
    endpoints = _open_distinct_table(spark, f"{root}/link_ends", LINK_ENDPOINTS_SCHEMA)
    links = _open_distinct_table(spark, f"{root}/fix_links", LINKS_SCHEMA)
    reference_columns = ["repo", "number", "pr_id", "merged_at"]

    def match_fixes(issue_side: DataFrame, pr_side: DataFrame) -> DataFrame:
        return match_fixes_within_window(
            issue_side.drop("pr_id", "merged_at").dropna(),
            pr_side.select(*reference_columns).dropna(),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = endpoints.insert_unseen(batch_df, batch_id)
        stored_df = materialize(
            endpoints.lookup(new_df.select("repo", "number").distinct())
        )
        links.insert_unseen(
            union_by_name(
                match_fixes(new_df, stored_df), match_fixes(stored_df, new_df)
            ),
            batch_id,
        )

    issues_df = get_issue_creations(
        parse_issues(raw_issues, "repo", "issue_number", "issue_id", "created_at")
    )
    references_df = extract_closing_references(
        parse_prs(raw_prs, "repo", "closes", "pr_id", "merged_at")
    ).select(*reference_columns)
    process_available_batches(
        union_by_name(issues_df, references_df), process_batch, root, "fix_links"
    )
    return links.read()


def _open_distinct_table(spark: SparkSession, path: str, schema: str) -> KeyedTable:
    """Open a table of distinct rows, keyed on all columns and looked up by the first two."""
    return KeyedTable(
        spark, path, schema, StructType.fromDDL(schema).names, sorted_keys=2
    )
