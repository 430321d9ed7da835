"""Streaming jobs over the input tables. Rerunning with the same ``root`` processes only new files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.queries.common import FETCHED_AS_OF
from trackerlake.schemas import ISSUES, PRS
from trackerlake.scratch import new_scratch_path
from trackerlake.sources.inputs import stream_input, stream_raw
from trackerlake.streaming import chain, feeds, ingest, tallies


def ingest_incremental(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append new landing files to the raw tables, and return total file and row counts per kind and repo."""
    raw_tables = ingest.ingest_files(
        stream_input(spark, data_dir, "landing_files"), root or new_scratch_path(spark)
    )
    by_kind_and_repo = raw_tables.read_both().groupBy("kind", "repo")
    return by_kind_and_repo.agg(
        F.count_distinct("sync_id").alias("file_count"),
        F.count("*").alias("raw_rows"),
        F.max("landed_at").alias("last_landed_at"),
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain hourly counts of successful, rate-limited and failed page responses."""
    page_streams = (
        stream_input(spark, data_dir, name) for name in ("issue_pages", "pr_pages")
    )
    return ingest.monitor_fetch_health(*page_streams, root or new_scratch_path(spark))


def stream_current_issues(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the current issues table and each repo's open issue counts."""
    return tallies.maintain_open_counts(
        stream_raw(spark, data_dir, ISSUES), root or new_scratch_path(spark)
    )


def stream_weekly_velocity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update weekly velocity incrementally, retracting a closure when its issue is reopened."""
    return tallies.maintain_weekly_velocity(
        *_read_raw_streams(spark, data_dir), root or new_scratch_path(spark)
    )


def stream_merge_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish each merge once, even though every sync redelivers all pull requests."""
    return feeds.publish_merges(
        stream_raw(spark, data_dir, PRS), root or new_scratch_path(spark)
    )


def stream_bug_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Alert when a repo's bug label reaches five new issues in a sliding 30-day window."""
    return feeds.alert_on_bug_windows(
        stream_raw(spark, data_dir, ISSUES), root or new_scratch_path(spark)
    )


def stream_reopened_issues(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a table of reopened issues, without treating out-of-order snapshots as reopen events."""
    return feeds.track_reopened_issues(
        stream_raw(spark, data_dir, ISSUES), root or new_scratch_path(spark)
    )


def stream_fix_links(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish one event per fix merged within 60 days of its issue, whether the issue or the PR arrives first."""
    return feeds.publish_fixes(
        *_read_raw_streams(spark, data_dir), root or new_scratch_path(spark)
    )


def stream_sync_to_status(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    deliveries_end: Sequence[date] = (FETCHED_AS_OF,),
) -> DataFrame:
    """Land the fetched records, stream them into the raw history, and keep each repo's status up to date."""
    return chain.sync_to_status(
        spark, data_dir, root or new_scratch_path(spark), deliveries_end
    )


def _read_raw_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_raw(spark, data_dir, ISSUES), stream_raw(spark, data_dir, PRS)
