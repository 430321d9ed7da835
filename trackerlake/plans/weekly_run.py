"""The end-to-end pipeline in one job: sync, refresh and digest."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.operators.hotspots import get_top_hotspots
from trackerlake.operators.joins import union_by_name
from trackerlake.operators.reports import Model, filter_to_report_week
from trackerlake.operators.velocity import VELOCITY_COUNTS
from trackerlake.operators.versions import RECENCY_ORDER
from trackerlake.plans.digest import write_weekly_digest
from trackerlake.plans.refresh import refresh_tables
from trackerlake.plans.sync import sync_repos
from trackerlake.schemas import FETCH_TABLES, ISSUES, PRS
from trackerlake.sources.inputs import read_input, read_raw
from trackerlake.sources.raw import RawTables
from trackerlake.sources.warehouse import Warehouse


def sync_to_digest(
    warehouse: Warehouse,
    data_dir: str,
    root: str,
    start: date,
    as_of: date,
    model: Model,
) -> DataFrame:
    """Sync the pages in ``data_dir`` on top of its raw history, rebuild all tables and write the digest.

    The history is neither modified nor copied: new rows are appended under ``root`` and unioned
    with it on read. Only the latest version of each record is used, so a rerun leaves the warehouse
    tables unchanged. Returns the result of ``summarize_report_week``.
    """
    spark = warehouse.spark
    sync_repos(*(read_input(spark, data_dir, name) for name in FETCH_TABLES), root)

    def read_combined_raw(kind: str) -> DataFrame:
        history = read_raw(spark, data_dir, kind).withColumn("is_history", F.lit(True))
        return union_by_name(history, RawTables(spark, root).read(kind))

    # Break ties between versions in favor of the historical row.
    recency = (*RECENCY_ORDER, "is_history")
    refresh_tables(
        warehouse,
        read_combined_raw(ISSUES),
        read_combined_raw(PRS),
        start,
        as_of,
        recency,
    )

    write_weekly_digest(
        warehouse.table("weekly_velocity"),
        warehouse.table("bug_hotspots"),
        root,
        as_of,
        model,
    )
    return summarize_report_week(warehouse, as_of)


def summarize_report_week(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return each repo's velocity for the report week, open issue count on ``as_of`` and top hotspot count."""
    backlog = warehouse.table("daily_issue_backlog", from_month_of=as_of)
    metrics = union_by_name(
        filter_to_report_week(warehouse.table("weekly_velocity"), as_of).select(
            "repo", *VELOCITY_COUNTS
        ),
        backlog.filter(F.col("date") == as_of).select("repo", "open_issues"),
        get_top_hotspots(warehouse.table("bug_hotspots")).select(
            "repo", F.lit(1).alias("top_hotspots")
        ),
    )
    return metrics.groupBy("repo").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:])
    )
