"""Track sync progress by stage, and pull requests across a repo's consecutive listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.envelopes import is_blank, parse_envelope_payload
from trackerlake.functions.times import epoch_hour
from trackerlake.operators.joins import (
    join_splittable,
    union_by_name,
    union_issues_and_prs,
)
from trackerlake.operators.landed import FILE_KEY
from trackerlake.operators.ordered import BlockedWindow, get_last_per_group
from trackerlake.operators.pages import (
    get_latest_responses,
    with_element_count,
    with_sync_window,
)
from trackerlake.operators.versions import RECENCY_ORDER
from trackerlake.schemas import KINDS
from trackerlake.scratch import materialize

# Stages a sync can reach for each record kind, in order of precedence.
STAGES = ("loaded", "rejected", "landed", "fetch_failed", "fetched")
# Consecutive occurrences of a pull request are compared in window blocks of 2**12 listings.
_LISTING_BLOCK_BITS = 12


def compute_sync_outcomes(
    requests: DataFrame,
    issue_pages: DataFrame,
    pr_pages: DataFrame,
    files: DataFrame,
    raw_issues: DataFrame,
    raw_prs: DataFrame,
) -> DataFrame:
    """Return the stage reached by the issues and the pull requests of each sync request.

    With no matching pages, files or raw rows, the stage is ``bad_request`` if ``since`` is not a valid
    date, otherwise ``no_trace``. Every sync lists all pull requests, so a sync is flagged ``half_loaded``
    if it loaded issues but no pull requests while an earlier request for its repo did load some.
    """

    def select_stage_rank(df: DataFrame, stage: Column) -> DataFrame:
        return df.select(
            *FILE_KEY,
            F.array_position(F.lit(list(STAGES)), stage).cast("int").alias("rank")
        )

    has_bad_line = F.exists(
        F.split("content", "\n"),
        lambda line: ~is_blank(line) & parse_envelope_payload(line).isNull(),
    )
    responses = union_issues_and_prs(
        *(
            get_latest_responses(with_element_count(pages))
            for pages in (issue_pages, pr_pages)
        )
    )
    stage_ranks = union_by_name(
        select_stage_rank(union_issues_and_prs(raw_issues, raw_prs), F.lit("loaded")),
        select_stage_rank(files, F.when(has_bad_line, "rejected").otherwise("landed")),
        select_stage_rank(
            responses, F.when(F.isnull("elements"), "fetch_failed").otherwise("fetched")
        ),
    )
    min_ranks = stage_ranks.groupBy("sync_id").pivot("kind", list(KINDS)).min("rank")

    fallback_stage = F.when(F.isnull("cutoff"), "bad_request").otherwise("no_trace")
    stage_columns = (
        F.coalesce(F.get(F.lit(list(STAGES)), F.col(kind) - 1), fallback_stage)
        for kind in KINDS
    )
    sync_stages = materialize(
        with_sync_window(requests)
        .join(min_ranks, "sync_id", "left")
        .select("sync_id", "repo", "requested_at", *stage_columns)
        .toDF("sync_id", "repo", "requested_at", "issues_stage", "prs_stage")
    )

    has_prs = F.col("prs_stage") == "loaded"
    first_pr_loads = (
        sync_stages.filter(has_prs)
        .groupBy("repo")
        .agg(F.min("requested_at").alias("prs_since"))
    )
    is_half_loaded = (
        (F.col("issues_stage") == "loaded")
        & ~has_prs
        & (F.col("prs_since") < F.col("requested_at"))
    )
    return join_splittable(sync_stages, first_pr_loads, ["repo"], "left").select(
        "sync_id",
        "repo",
        "issues_stage",
        "prs_stage",
        is_half_loaded.eqNullSafe(True).alias("half_loaded"),
    )


def find_prs_missing_from_next_listing(
    versions: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row each time a pull request appears in a listing but is missing from the next.

    A listing is the set of pull requests loaded by one request. Listings are numbered per repo, so
    gaps are detected in each pull request's sequence numbers without comparing listings pairwise.
    """
    latest_versions = get_last_per_group(versions, ["sync_id", "pr_id"], RECENCY_ORDER)
    occurrences = materialize(
        latest_versions.select("sync_id", "pr_id", F.col("state").alias("last_state"))
    )
    loaded_requests = materialize(
        requests.join(occurrences.select("sync_id").distinct(), "sync_id")
    )
    repo_window = BlockedWindow(
        keys=["repo"],
        order=["requested_at", "sync_id"],
        block=epoch_hour("requested_at"),
    )
    listings = materialize(
        repo_window.running(
            loaded_requests.withColumn("listing", F.lit(1)), listing=F.sum
        )
    )

    pr_window = BlockedWindow(
        ["repo", "pr_id"], ["listing"], F.shiftright("listing", _LISTING_BLOCK_BITS)
    )
    gaps = (
        pr_window.with_next(
            occurrences.join(listings, "sync_id"), "listing", "requested_at"
        )
        .select(
            "repo",
            "pr_id",
            "last_state",
            "next",
            (F.col("listing") + 1).alias("listing"),
        )
        .filter(~F.col("next.listing").eqNullSafe(F.col("listing")))
    )
    listing_bounds = listings.groupBy("repo").agg((F.max("listing") + 1).alias("end"))
    return gaps.join(
        join_splittable(listings, listing_bounds, ["repo"]), ["repo", "listing"]
    ).select(
        "sync_id",
        "pr_id",
        "repo",
        F.col("requested_at").alias("missing_at"),
        "last_state",
        (F.coalesce("next.listing", "end") - F.col("listing")).alias("listings_missed"),
        F.col("next.requested_at").alias("returned_at"),
    )
