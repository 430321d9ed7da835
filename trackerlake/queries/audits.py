"""Sync completeness audits and data quality checks on raw records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.operators import quality, repos, sync_audit, sync_trace
from trackerlake.operators.versions import parse_issue_versions, parse_pr_versions
from trackerlake.plans import publish
from trackerlake.queries.common import (
    AS_OF,
    read_inputs,
    issue_rows,
    pr_rows,
    read_raw_tables,
    create_scratch_warehouse,
    stored,
)
from trackerlake.schemas import FETCH_TABLES, ISSUES, PRS
from trackerlake.sources.inputs import read_input, read_raw
from trackerlake.sources.warehouse import Warehouse


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fetched listing has no failed or missing pages and ends with a partial page."""
    return sync_audit.page_audit(
        *read_inputs(spark, data_dir, "issue_pages", "pr_pages")
    )


def reconcile_pr_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that PRs filtered out of issue pages appear on PR pages with the same or a newer version."""
    return sync_audit.reconcile_pr_listings(
        *read_inputs(spark, data_dir, "issue_pages", "pr_pages")
    )


def landing_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find syncs whose file is overwritten under flat landing keys by a later sync, possibly of another repo."""
    return sync_audit.find_landing_key_collisions(
        read_input(spark, data_dir, "sync_requests")
    )


def sync_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges not covered by any of a repo's syncs."""
    return sync_audit.find_sync_coverage_gaps(
        read_input(spark, data_dir, "sync_requests")
    )


def sync_cursors(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute the start cursor for each repo's next sync from the rows actually loaded."""
    requests = read_input(spark, data_dir, "sync_requests")
    cursors = sync_audit.sync_cursors(
        requests, read_raw(spark, data_dir, ISSUES), as_of
    )
    return stored(warehouse, "sync_cursors", cursors)


def sync_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every request through fetching, landing and loading, and flag those that loaded only issues."""
    return sync_trace.compute_sync_outcomes(
        *read_inputs(
            spark, data_dir, *FETCH_TABLES, "landing_files", "raw_issues", "raw_prs"
        )
    )


def vanished_prs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pull requests that are missing from their repo's next listing but still counted in the raw tables."""
    versions = parse_pr_versions(read_raw(spark, data_dir, PRS), "state")
    return sync_trace.find_prs_missing_from_next_listing(
        versions, read_input(spark, data_dir, "sync_requests")
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that were appended to the raw tables more than once."""
    return sync_audit.find_duplicate_loads(
        *read_inputs(spark, data_dir, "raw_issues", "raw_prs")
    )


def sync_lag(
    spark: SparkSession, data_dir: str, start: date | None = None
) -> DataFrame:
    """Measure each repo's lag from issue update to landing, which indicates how stale its metrics are."""
    return sync_audit.compute_sync_lag(
        parse_issue_versions(read_raw(spark, data_dir, ISSUES), "repo"), start
    )


def repo_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect repos whose issues moved to a new repo name, which splits their metrics across both names."""
    return repos.detect_repo_renames(issue_rows(spark, data_dir, "issue_id", "repo"))


def missing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each repo's issue and PR number sequence, which indicate records that were never synced."""
    issues = issue_rows(spark, data_dir, "repo", "issue_number")
    prs = pr_rows(spark, data_dir, "repo", "pr_number")
    return sync_audit.find_missing_numbers(issues, prs)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issue records per repo by ingestion stage: loaded, landed only or fetched only."""
    pending_inputs = read_inputs(
        spark, data_dir, "landing_files", "issue_pages", "sync_requests"
    )
    return sync_audit.count_issues_by_stage(
        read_raw(spark, data_dir, ISSUES), *pending_inputs
    )


def quarantine_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write valid and invalid raw records separately, and return one row per invalid record and reason."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    quarantined = publish.quarantine_records(
        warehouse, *read_raw_tables(spark, data_dir)
    )
    return quarantined.select(
        "kind", "sync_id", "line_no", F.explode("reasons").alias("reason")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and JSON types, including when each was first and last seen."""
    return quality.profile_payload_schema(*read_raw_tables(spark, data_dir))


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates from repeated syncs inflate each repo's closure and merge counts."""
    return quality.measure_duplicate_inflation(*read_raw_tables(spark, data_dir))
