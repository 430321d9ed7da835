"""Queries for bug hotspots, bug spikes and label usage."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from trackerlake.functions.labels import BUG
from trackerlake.operators import hotspots, sketches
from trackerlake.operators.calendar import Calendar
from trackerlake.operators.curate import prefilter_by_keyword, parse_issues
from trackerlake.operators.hotspots import HOTSPOT_FIELDS, LOOKBACK_DAYS, WINDOW_DAYS
from trackerlake.plans.publish import backfill_hotspots
from trackerlake.queries.common import (
    AS_OF,
    CALENDAR_START,
    Source,
    current_issues,
    stored,
)
from trackerlake.schemas import ISSUES
from trackerlake.scratch import new_scratch_path
from trackerlake.sources.inputs import read_raw
from trackerlake.sources.warehouse import Warehouse


def bug_hotspots(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    window_days: int = WINDOW_DAYS,
    keyword: str = BUG,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count recently opened and closed issue rows and compute days to close, per repo and bug label."""
    issues = parse_issues(
        prefilter_by_keyword(read_raw(spark, data_dir, ISSUES), keyword),
        *HOTSPOT_FIELDS
    )
    return stored(
        warehouse,
        "bug_hotspots",
        hotspots.bug_hotspots(issues, as_of, lookback_days, window_days, keyword),
    )


def hotspot_backfill(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    as_of: date = AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Backfill the top 15 bug hotspots as of each past Monday."""
    issues = current_issues(
        spark, source, *HOTSPOT_FIELDS, needed_from=start - timedelta(LOOKBACK_DAYS)
    )
    return backfill_hotspots(
        issues, Calendar.mondays(start, as_of), root or new_scratch_path(spark)
    )


def bug_spikes(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Flag days when a repo's new bug count is far above its baseline from the previous 30 days."""
    issues = current_issues(
        spark,
        source,
        "repo",
        "created_at",
        "is_bug",
        needed_from=start - timedelta(WINDOW_DAYS),
    )
    return hotspots.detect_bug_spikes(issues, start, as_of)


def label_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find the labels that co-occur with each bug label in a repo."""
    return hotspots.compute_label_cooccurrence(
        current_issues(spark, source, "repo", "labels")
    )


def missed_bug_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Count issues that the bug metrics miss because of label casing, such as ``Bug``."""
    return hotspots.count_missed_bug_labels(
        current_issues(spark, source, "repo", "state", "labels", "is_bug")
    )


def approx_frequent_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most frequent labels across all repos, with approximate counts."""
    return sketches.approx_frequent_labels(current_issues(spark, source, "labels"))
