"""End-to-end pipeline from fetched pages to live repo status: syncs and two streams sharing one root."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.functions.times import midnight
from trackerlake.operators.joins import union_issues_and_prs
from trackerlake.plans.sync import harvest
from trackerlake.schemas import FETCH_TABLES, KINDS
from trackerlake.scratch import scratch_scope
from trackerlake.sources.inputs import read_input, stream_raw
from trackerlake.sources.landing import LandingZone
from trackerlake.sources.raw import RawTables
from trackerlake.streaming.ingest import ingest_zone
from trackerlake.streaming.tallies import maintain_repo_status


def sync_to_status(
    spark: SparkSession, data_dir: str, root: str, batch_end_dates: Sequence[date] = ()
) -> DataFrame:
    """Land new syncs from ``data_dir`` in ``root``, run the streams until caught up, and return the status table.

    A new root is bootstrapped from the raw history in ``data_dir``. Requests before each date in
    ``batch_end_dates`` are processed as a separate batch, and the status is updated after each. Every
    step resumes from persisted state, so a run can be interrupted or repeated at any point.
    """
    raw_tables = RawTables(spark, root)
    zone = LandingZone(spark, f"{root}/landing")
    if not raw_tables.loads():
        history_df = union_issues_and_prs(
            *(read_input(spark, data_dir, f"raw_{kind}") for kind in KINDS)
        )
        raw_tables.append(raw_tables.ledger(), history_df)

    def refresh_status() -> DataFrame:
        return maintain_repo_status(
            *(stream_raw(spark, root, kind) for kind in KINDS), root
        )

    # Process the history first, so that a historical row takes precedence over a synced row on an exact tie.
    status_df = refresh_status()
    requests_df, *page_dfs = (
        read_input(spark, data_dir, name) for name in FETCH_TABLES
    )
    for end_date in (*sorted(batch_end_dates), date.max):
        pending_df = requests_df.filter(
            F.col("requested_at") < midnight(end_date)
        ).join(zone.history(), "sync_id", "left_anti")
        with scratch_scope():
            fetch_result = harvest(pending_df, *page_dfs)
            if not fetch_result.files().isEmpty():
                fetch_result.land(zone)
        ingest_zone(zone, root)
        status_df = refresh_status()
    return status_df
