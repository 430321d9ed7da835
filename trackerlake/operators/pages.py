"""Parse sync requests and their paginated API responses into individual records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.fields import parse_date
from trackerlake.functions.json_values import (
    has_key,
    is_object,
    parse_json_strict,
    quote_numbers,
)
from trackerlake.functions.rows import evaluate_once
from trackerlake.functions.times import midnight, utc_day
from trackerlake.operators.curate import parse_issues, parse_prs
from trackerlake.operators.ordered import get_last_per_group
from trackerlake.schemas import PAGE_JSON_SCHEMA

# Number of records on a full page, and the default sync lookback in days.
PAGE_SIZE = 100
DEFAULT_SYNC_DAYS = 7

RECORD_POSITION_COLUMNS = ("sync_id", "page_no", "element_no")


def is_pull_request(record: Column | str) -> Column:
    """Check whether a record on an issue page is a pull request."""
    return has_key(record, "pull_request")


def with_sync_window(requests: DataFrame) -> DataFrame:
    """Add each sync's landing ``tag`` and ``cutoff``. The cutoff is null if ``since`` is an invalid date."""
    since = F.nullif(F.col("since"), F.lit(""))
    request_date = utc_day("requested_at")
    start_date = F.when(
        since.isNull(), F.date_sub(request_date, DEFAULT_SYNC_DAYS)
    ).otherwise(parse_date(since))
    return requests.withColumns(
        {
            "tag": F.coalesce(since, request_date.cast("string")),
            "cutoff": midnight(start_date),
        }
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses, keeping the latest attempt for each sync and page."""
    return get_last_per_group(responses, ["sync_id", "page_no"], ["attempt"])


def parse_response_elements(response: Column | str = "response") -> Column:
    """Parse a response into its elements. Return null unless it has status 200 and is a single JSON array."""
    return F.when(
        F.col("http_status") == 200, parse_json_strict(response, PAGE_JSON_SCHEMA)
    )


def with_element_count(responses: DataFrame) -> DataFrame:
    """Replace ``response`` with an ``elements`` count, which is null for failed or malformed responses."""
    return responses.withColumn(
        "elements", evaluate_once(F.array_size(parse_response_elements()))
    ).drop("response")


def explode_page_records(responses: DataFrame) -> DataFrame:
    """Explode each page's latest response, if valid, into one ``record`` per object with its 1-based position."""
    elements = parse_response_elements(quote_numbers("response"))
    return (
        get_latest_responses(responses)
        .select(
            "sync_id", "page_no", F.posexplode(elements).alias("position", "record")
        )
        .filter(is_object("record"))
        .select(
            "sync_id", "page_no", (F.col("position") + 1).alias("element_no"), "record"
        )
    )


def parse_issue_listings(responses: DataFrame, *field_names: str) -> DataFrame:
    """Parse issue pages into records with the requested fields and an ``is_pull_request`` flag."""
    return parse_issues(explode_page_records(responses), *field_names).withColumn(
        "is_pull_request", is_pull_request("record")
    )


def read_issue_pages(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Return issue page records, flagging pull requests and records updated since the cutoff."""
    records = parse_issue_listings(
        responses, "issue_id", "issue_number", "state", "updated_at"
    )
    return records.join(with_sync_window(requests), "sync_id", "left").select(
        *RECORD_POSITION_COLUMNS,
        "repo",
        F.col("issue_id").alias("record_id"),
        F.col("issue_number").alias("number"),
        "state",
        "updated_at",
        "is_pull_request",
        F.coalesce(F.col("updated_at") >= F.col("cutoff"), F.lit(False)).alias(
            "in_window"
        ),
    )


def read_pr_pages(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all pull request page records, with the requested ``repo`` and the payload's ``base_repo``."""
    fields = ("pr_id", "pr_number", "state", "updated_at", "merged_at")
    records = parse_prs(
        explode_page_records(responses), "repo", *fields
    ).withColumnRenamed("repo", "base_repo")
    return records.join(requests, "sync_id", "left").select(
        *RECORD_POSITION_COLUMNS, "repo", "base_repo", *fields
    )
