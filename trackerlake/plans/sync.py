"""Sync repos in bulk, from fetched pages to the landing zone and the raw tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.fields import time_field
from trackerlake.functions.json_values import is_object, quote_numbers, unseal_numbers
from trackerlake.functions.numbers import indicator
from trackerlake.functions.rows import evaluate_once, explode_rows
from trackerlake.operators.joins import union_issues_and_prs
from trackerlake.operators.landed import FILE_KEY
from trackerlake.operators.ordered import BlockedWindow
from trackerlake.operators.pages import (
    get_latest_responses,
    is_pull_request,
    parse_response_elements,
    with_sync_window,
)
from trackerlake.schemas import ISSUES, PRS
from trackerlake.scratch import keep_beyond_scope, materialize, release, scratch_scope
from trackerlake.sources.landing import LandingZone
from trackerlake.sources.raw import RawTables

# Running totals over a listing's pages are computed in window blocks of 2**10 pages.
_PAGE_BLOCK_BITS = 10


@dataclass(frozen=True)
class SyncResults:
    """Results of a set of syncs: one outcome row per sync, and the raw rows of the successful ones."""

    outcomes: DataFrame
    records: DataFrame

    def files(self) -> DataFrame:
        """Return one row for each of a successful sync's two landing files, including empty files."""
        file_per_kind = explode_rows(
            ("kind", "line_count", "bad_lines"),
            (ISSUES, F.col("issues"), 0),
            (PRS, F.col("prs"), 0),
        )
        return self.outcomes.filter(F.col("status") == "ok").select("*", file_per_kind)

    def land(self, zone: LandingZone) -> None:
        """Write the files to the landing zone. On a key collision, keep the most recently requested file."""
        zone.write(self.files(), self.records)


def sync_repos(
    requests: DataFrame, issue_pages: DataFrame, pr_pages: DataFrame, root: str
) -> DataFrame:
    """Land and append the records of every successful sync under ``root``, and return all sync outcomes.

    A failed sync writes nothing and does not block other syncs. Nothing is deduplicated, so syncing
    the same pages again appends duplicates. The append is atomic and runs last, so an interrupted
    run is safe to retry.
    """
    spark = requests.sparkSession
    results = harvest(requests, issue_pages, pr_pages)
    results.land(LandingZone(spark, f"{root}/landing"))
    RawTables(spark, root).append(results.files(), results.records)
    release(results.records)
    return results.outcomes.select("sync_id", "repo", "tag", "status", "issues", "prs")


@scratch_scope()
def harvest(
    requests: DataFrame, issue_pages: DataFrame, pr_pages: DataFrame
) -> SyncResults:
    """Compute the outcome of each sync with pages, and extract its records, numbered by page and position.

    A sync fails if its ``since`` is not a valid date or the latest response for any page is invalid.
    A successful sync keeps all pull requests, and the issues updated at or after its cutoff.
    """
    pages = materialize(
        union_issues_and_prs(
            get_latest_responses(issue_pages), get_latest_responses(pr_pages)
        )
        .join(with_sync_window(requests), "sync_id")
        .withColumn("payloads", evaluate_once(_filtered_payloads()))
        .withColumn("kept", F.array_size("payloads"))
        .drop("response")
    )
    outcomes = keep_beyond_scope(materialize(_summarize_syncs(pages)))
    successful_syncs = outcomes.filter(F.col("status") == "ok").select(
        "sync_id", "landed_at"
    )
    return SyncResults(
        outcomes,
        keep_beyond_scope(
            materialize(_pages_to_raw_rows(pages.join(successful_syncs, "sync_id")))
        ),
    )


def _summarize_syncs(pages: DataFrame) -> DataFrame:
    is_ok = F.bool_and(F.col("kept").isNotNull() & F.col("cutoff").isNotNull())

    def count_records(kind: str) -> Column:
        return F.when(
            is_ok, F.sum(indicator(F.col("kind") == kind) * F.col("kept"))
        ).otherwise(0)

    return pages.groupBy("sync_id", "repo", "tag", "requested_at").agg(
        F.when(is_ok, "ok").otherwise("failed").alias("status"),
        count_records(ISSUES).alias("issues"),
        count_records(PRS).alias("prs"),
        F.current_timestamp().alias("landed_at"),
    )


def _pages_to_raw_rows(pages: DataFrame) -> DataFrame:
    """Explode pages into raw rows. Line numbers use a running total of per-page counts to avoid sorting records."""
    listing_window = BlockedWindow(
        keys=FILE_KEY,
        order=["page_no"],
        block=F.shiftright("page_no", _PAGE_BLOCK_BITS),
    )
    page_offset = F.col("kept_so_far") - F.col("kept")
    return (
        listing_window.running(
            pages.withColumn("kept_so_far", F.col("kept")), kept_so_far=F.sum
        )
        .select("*", F.posexplode("payloads").alias("position", "payload"))
        .withColumn("line_no", (page_offset + F.col("position") + 1).cast("int"))
        .select(*FILE_KEY, "line_no", "repo", "landed_at", "payload")
    )


def _filtered_payloads() -> Column:
    """Return a page's filtered records as JSON strings with numbers verbatim, or null for an invalid response."""

    def should_keep(record: Column) -> Column:
        updated_at = time_field("updated_at").convert(
            F.try_variant_get(record, "$.updated_at", "string")
        )
        is_issue_in_window = ~is_pull_request(record) & (updated_at >= F.col("cutoff"))
        return is_object(record) & ((F.col("kind") == PRS) | is_issue_in_window)

    return F.transform(
        F.filter(
            parse_response_elements(quote_numbers("response", sealed=True)), should_keep
        ),
        unseal_numbers,
    )
