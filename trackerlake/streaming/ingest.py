"""Streaming ingestion of the tracker's landing files and API page responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.operators.joins import union_issues_and_prs
from trackerlake.operators.landed import split_file_lines
from trackerlake.operators.pages import with_element_count
from trackerlake.plans.load import load_new_files
from trackerlake.scratch import materialize
from trackerlake.sources.batches import KeyedTable
from trackerlake.sources.landing import LandingZone
from trackerlake.sources.raw import RawTables
from trackerlake.streaming.runner import process_available_batches, deduplicate_stream

HTTP_RATE_LIMITED = 403
RESPONSE_KEY = ("kind", "sync_id", "page_no", "attempt")
FETCH_HEALTH_SCHEMA = (
    "kind string, hour_start timestamp, "
    "replies bigint, good_replies bigint, rate_limited bigint, failed bigint, elements bigint"
)


def ingest_files(files: DataFrame, root: str) -> RawTables:
    """Append each file in a stream of landing files to the raw tables under ``root`` exactly once.

    Files already recorded in the raw tables' ledger are skipped. This handles both replayed
    micro-batches and files that are redelivered much later.
    """
    raw_tables = RawTables(files.sparkSession, root)
    process_available_batches(
        files,
        lambda batch_df, _: load_new_files(split_file_lines(batch_df), raw_tables),
        root,
        "ingest",
    )
    return raw_tables


def ingest_zone(zone: LandingZone, root: str) -> RawTables:
    """Stream files from a landing zone, appending each to the raw tables under ``root`` exactly once.

    This includes files whose key was reused by a later sync before the stream processed them.
    """
    raw_tables = RawTables(zone.spark, root)
    process_available_batches(
        zone.arrivals(),
        lambda files, _: load_new_files(zone.lines(files), raw_tables),
        root,
        "ingest_zone",
    )
    return raw_tables


def monitor_fetch_health(
    issue_pages: DataFrame, pr_pages: DataFrame, root: str
) -> DataFrame:
    """Update and return hourly counts of successful, rate-limited and failed responses.

    Spark's state store holds every response key and all hourly counts, so each micro-batch processes
    only its own rows. Response bodies are reduced to an element count before any shuffle.
    """
    responses = with_element_count(union_issues_and_prs(issue_pages, pr_pages))
    unique_responses = deduplicate_stream(responses, RESPONSE_KEY)

    success_count = F.count("elements")
    rate_limited_count = F.count_if(F.col("http_status") == HTTP_RATE_LIMITED)
    hourly_counts = unique_responses.groupBy(
        "kind", F.window("fetched_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        F.count("*").alias("replies"),
        success_count.alias("good_replies"),
        rate_limited_count.alias("rate_limited"),
        (F.count("*") - success_count - rate_limited_count).alias("failed"),
        F.sum(F.zeroifnull("elements")).alias("elements"),
    )
    health_table = KeyedTable(
        responses.sparkSession,
        f"{root}/fetch_health",
        FETCH_HEALTH_SCHEMA,
        ["kind", "hour_start"],
    )
    process_available_batches(
        hourly_counts,
        lambda batch_df, batch_id: health_table.merge(materialize(batch_df), batch_id),
        root,
        "fetch_health",
        "update",
    )
    return health_table.read()
