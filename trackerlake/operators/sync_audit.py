"""Sync completeness audits for pagination, listings, landing keys, time coverage and number sequences."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.envelopes import flat_landing_key
from trackerlake.functions.times import epoch_hour, midnight, utc_day, whole_hours
from trackerlake.operators.curate import parse_issues, parse_prs
from trackerlake.operators.joins import union_by_name, union_issues_and_prs
from trackerlake.operators.landed import FILE_KEY, parse_valid_records
from trackerlake.operators.ordered import BlockedWindow
from trackerlake.operators.pages import (
    DEFAULT_SYNC_DAYS,
    PAGE_SIZE,
    get_latest_responses,
    parse_issue_listings,
    explode_page_records,
    with_element_count,
    with_sync_window,
)
from trackerlake.operators.quantiles import (
    MAXIMUM,
    MEDIAN,
    P90,
    compute_exact_quantiles,
)
from trackerlake.schemas import ISSUES

# Gap detection splits issue and pull request numbers into blocks of 2**16.
_NUMBER_BLOCK_BITS = 16


def page_audit(issue_pages: DataFrame, pr_pages: DataFrame) -> DataFrame:
    """Check that each listing is complete: no failed or missing pages, and a last page that is not full."""
    pages = union_issues_and_prs(
        *(
            get_latest_responses(with_element_count(df))
            for df in (issue_pages, pr_pages)
        )
    )
    failed_count = F.count_if(F.col("elements").isNull())
    missing_count = F.greatest(F.max("page_no"), F.lit(0)) - F.count_if(
        F.col("page_no") >= 1
    )
    return pages.groupBy("sync_id", "kind").agg(
        F.count("*").alias("page_count"),
        F.count_if(F.col("attempt") > 1).alias("retried_pages"),
        failed_count.alias("failed_pages"),
        missing_count.alias("missing_pages"),
        F.sum(F.zeroifnull("elements")).alias("elements"),
        (
            (failed_count == 0)
            & (missing_count == 0)
            & (F.max_by("elements", "page_no") < PAGE_SIZE)
        ).alias("is_complete"),
    )


def reconcile_pr_listings(issue_pages: DataFrame, pr_pages: DataFrame) -> DataFrame:
    """Find pull requests listed on a sync's issue pages that are missing or stale on its pull request pages."""
    listed = parse_issue_listings(issue_pages, "issue_number", "updated_at").filter(
        "is_pull_request"
    )
    fetched = parse_prs(explode_page_records(pr_pages), "pr_number", "updated_at")
    combined = union_issues_and_prs(
        listed.withColumnRenamed("issue_number", "pr_number"), fetched
    ).dropna(subset=["pr_number"])

    is_listed = F.col("kind") == ISSUES
    listed_updated_at, fetched_updated_at = (
        F.max(F.when(side, F.col("updated_at"))) for side in (is_listed, ~is_listed)
    )
    reconciled = combined.groupBy("sync_id", "pr_number").agg(
        F.when(F.bool_and(is_listed), "missing")
        .when(fetched_updated_at < listed_updated_at, "stale")
        .alias("problem"),
        listed_updated_at.alias("listed_updated_at"),
        fetched_updated_at.alias("fetched_updated_at"),
    )
    return reconciled.filter(F.col("problem").isNotNull())


def find_landing_key_collisions(requests: DataFrame) -> DataFrame:
    """Find syncs whose issue file is overwritten by the next sync with the same flat landing key."""
    valid_requests = with_sync_window(requests).filter(F.col("cutoff").isNotNull())
    keyed = valid_requests.withColumn("landing_key", flat_landing_key(F.lit(ISSUES)))
    key_window = BlockedWindow(
        keys=["landing_key"],
        order=["requested_at", "sync_id"],
        block=epoch_hour("requested_at"),
    )
    overwritten = key_window.with_next(keyed, "sync_id", "requested_at", "repo").filter(
        F.col("next").isNotNull()
    )
    return overwritten.select(
        "sync_id",
        "repo",
        "landing_key",
        F.col("next.sync_id").alias("overwritten_by"),
        F.col("next.requested_at").alias("overwritten_at"),
        (F.col("next.repo") != F.col("repo")).alias("by_other_repo"),
    )


def find_sync_coverage_gaps(requests: DataFrame) -> DataFrame:
    """Find time ranges between a repo's syncs that no sync window covers.

    Cutoffs fall on midnight, so grouping by cutoff leaves at most one row per day in each window partition.
    """
    valid_requests = with_sync_window(requests).filter(
        F.col("cutoff") <= F.col("requested_at")
    )
    intervals = valid_requests.groupBy("repo", F.col("cutoff").alias("gap_end")).agg(
        F.max("requested_at").alias("until")
    )
    preceding_window = (
        Window.partitionBy("repo")
        .orderBy("gap_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_gaps = intervals.select(
        "repo", F.max("until").over(preceding_window).alias("gap_start"), "gap_end"
    )
    gaps = candidate_gaps.filter(F.col("gap_start") < F.col("gap_end"))
    return gaps.withColumn("gap_hours", whole_hours("gap_start", "gap_end"))


def sync_cursors(requests: DataFrame, raw_issues: DataFrame, as_of: date) -> DataFrame:
    """Compute each repo's next sync cursor and flag repos where the default lookback would leave a gap.

    An ``updated_at`` later than ``landed_at`` indicates clock skew and must not advance the cursor.
    """
    valid_updated_at = F.when(
        F.col("updated_at") <= F.col("landed_at"), F.col("updated_at")
    )
    by_sync = parse_issues(raw_issues, "updated_at").groupBy("sync_id")
    loads = by_sync.agg(
        F.max("landed_at").alias("landed_at"),
        F.max(valid_updated_at).alias("updated_at"),
    )

    default_since = F.lit(as_of - timedelta(DEFAULT_SYNC_DAYS))
    next_since = F.coalesce(utc_day(F.max("updated_at")), default_since)
    by_repo = requests.join(loads, "sync_id", "left").groupBy("repo")
    return by_repo.agg(
        F.count("landed_at").alias("loaded_syncs"),
        F.max("landed_at").alias("last_landed_at"),
        F.max("updated_at").alias("high_water"),
        next_since.alias("next_since"),
        (next_since < default_since).alias("is_behind"),
    )


def find_duplicate_loads(raw_issues: DataFrame, raw_prs: DataFrame) -> DataFrame:
    """Find syncs with lines that were appended more than once, and count the duplicate rows."""
    by_file = union_issues_and_prs(raw_issues, raw_prs).groupBy(*FILE_KEY)
    loads = by_file.agg(
        F.count_distinct("line_no").alias("line_count"), F.count("*").alias("raw_rows")
    )
    return loads.withColumn(
        "surplus_rows", F.col("raw_rows") - F.col("line_count")
    ).filter(F.col("surplus_rows") > 0)


def compute_sync_lag(versions: DataFrame, start: date | None = None) -> DataFrame:
    """Compute per-repo quantiles of the lag in hours between an update and its first landing.

    Updates timestamped after they landed indicate clock skew and are excluded. Pass ``start`` to also
    exclude updates before that date, so that an initial backfill does not distort the metrics.
    """
    valid_versions = versions.filter(F.col("updated_at") <= F.col("landed_at"))
    if start:
        valid_versions = valid_versions.filter(F.col("updated_at") >= midnight(start))
    updates = valid_versions.groupBy("issue_id", "updated_at", "repo").agg(
        F.min("landed_at").alias("landed_at")
    )
    return compute_exact_quantiles(
        updates,
        keys=["repo"],
        value=whole_hours("updated_at", "landed_at"),
        quantiles={"p50_hours": MEDIAN, "p90_hours": P90, "max_hours": MAXIMUM},
        sums={"updates": F.lit(1)},
    )


def find_missing_numbers(issues: DataFrame, prs: DataFrame) -> DataFrame:
    """Find gaps in the number sequence shared by each repo's issues and pull requests."""
    numbers = (
        issues.select("repo", "issue_number")
        .union(prs.select("repo", "pr_number"))
        .toDF("repo", "number")
    )
    valid_numbers = numbers.filter(
        F.col("repo").isNotNull() & (F.col("number") >= 1)
    ).distinct()
    repo_window = BlockedWindow(
        keys=["repo"],
        order=["number"],
        block=F.shiftright("number", _NUMBER_BLOCK_BITS),
    )
    previous_number = F.zeroifnull("previous.number")
    current_number = F.col("number")
    gaps = repo_window.with_previous(valid_numbers, "number").filter(
        current_number - previous_number > 1
    )
    return gaps.select(
        "repo",
        (previous_number + 1).alias("first_missing"),
        (current_number - 1).alias("last_missing"),
        (current_number - previous_number - 1).alias("missing_count"),
    )


def count_issues_by_stage(
    raw: DataFrame, files: DataFrame, issue_pages: DataFrame, requests: DataFrame
) -> DataFrame:
    """Count loaded, landed and fetched issue records per synced repo, including duplicates."""
    fetched = parse_issue_listings(issue_pages, "issue_id").filter(
        ~F.col("is_pull_request")
    )
    stages = {
        "loaded_rows": parse_issues(raw, "issue_id"),
        "landed_rows": parse_issues(
            parse_valid_records(files.dropDuplicates(list(FILE_KEY)), ISSUES),
            "issue_id",
        ),
        "fetched_rows": fetched.join(requests, "sync_id", "left"),
    }
    records = union_by_name(
        *(
            df.select("repo", "issue_id", F.lit(stage).alias("stage"))
            for stage, df in stages.items()
        )
    )
    return records.groupBy("repo").agg(
        *(F.count_if(F.col("stage") == stage).alias(stage) for stage in stages),
        F.count("*").alias("total_rows"),
        F.count_distinct("issue_id").alias("distinct_issues"),
    )
