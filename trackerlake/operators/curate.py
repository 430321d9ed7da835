"""Parse raw JSON records into typed rows. Parsing never shuffles, drops rows or fails on invalid values.

Parsing dominates the cost of most jobs, so each job specifies the fields it needs. Each payload is
parsed once, and unrequested keys are skipped.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.fields import Field, integer_field, list_field, time_field
from trackerlake.functions.json_values import JsonTextReader
from trackerlake.functions.labels import BUG, FEATURE, has_label_like
from trackerlake.functions.mentions import (
    BLOCKED_BY_KEYWORDS,
    CLOSING_KEYWORDS,
    DUPLICATE_OF_KEYWORDS,
    mentioned_numbers,
)
from trackerlake.functions.rows import evaluate_once

_BODY = Field("body")
_LABELS = list_field("labels[].name")

# Extract mentions as separate fields so that jobs shuffle a few numbers instead of the full body text.
_SHARED_FIELDS = {
    "title": Field("title"),
    "body": _BODY,
    "state": Field("state"),
    "html_url": Field("html_url"),
    "author": Field("user.login"),
    "created_at": time_field("created_at"),
    "updated_at": time_field("updated_at"),
    "closed_at": time_field("closed_at"),
    "mentions": _BODY.then(mentioned_numbers),
}
ISSUE_FIELDS = {
    "issue_id": integer_field("id"),
    "issue_number": integer_field("number"),
    # Issue listings often omit the repo, so fall back to the repo that was synced.
    "repo": Field("repository.full_name").then(
        lambda payload_repo: F.coalesce(payload_repo, F.col("repo"))
    ),
    **_SHARED_FIELDS,
    "assignee": Field("assignee.login"),
    "labels": _LABELS,
    "is_bug": _LABELS.then(partial(has_label_like, keyword=BUG)),
    "is_feature": _LABELS.then(partial(has_label_like, keyword=FEATURE)),
    "duplicate_of": _BODY.then(
        lambda body: F.get(mentioned_numbers(body, DUPLICATE_OF_KEYWORDS), 0)
    ),
    "blocked_by": _BODY.then(partial(mentioned_numbers, after=BLOCKED_BY_KEYWORDS)),
    "milestone_number": integer_field("milestone.number"),
    "milestone_title": Field("milestone.title"),
    "id_text": Field("id"),
    "number_text": Field("number"),
    "zoned_created_at": time_field("created_at", allow_offset=True),
    "zoned_closed_at": time_field("closed_at", allow_offset=True),
}
PR_FIELDS = {
    "pr_id": integer_field("id"),
    "pr_number": integer_field("number"),
    "repo": Field("base.repo.full_name"),
    **_SHARED_FIELDS,
    "merged_at": time_field("merged_at"),
    "additions": integer_field("additions"),
    "deletions": integer_field("deletions"),
    "changed_files": integer_field("changed_files"),
    "closes": _BODY.then(partial(mentioned_numbers, after=CLOSING_KEYWORDS)),
}

ISSUE_COLUMNS = (
    "repo",
    "issue_number",
    "title",
    "state",
    "created_at",
    "closed_at",
    "labels",
    "author",
    "assignee",
    "is_bug",
    "is_feature",
)
# Maps each column of the basic table to its source field.
BASIC_ISSUE_COLUMNS = {
    "issue_id": "id_text",
    "number": "number_text",
    "state": "state",
    "title": "title",
    "author": "author",
    "html_url": "html_url",
    "created_at": "zoned_created_at",
    "closed_at": "zoned_closed_at",
    "labels": "labels",
}
PR_COLUMNS = (
    "repo",
    "pr_number",
    "title",
    "state",
    "created_at",
    "merged_at",
    "closed_at",
    "author",
    "additions",
    "deletions",
    "changed_files",
)


def with_fields(df: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Add ``fields`` and ``is_object`` from the ``record`` VARIANT column if present, else the ``payload`` text."""
    paths = {field.path for field in fields.values()}
    free_text_paths = {
        field.path for field in fields.values() if not field.checks_spelling
    }
    reader = JsonTextReader(sorted(paths), checked_later=paths - free_text_paths)
    text_values = (
        reader.from_variant("record")
        if "record" in df.columns
        else reader.from_text("payload")
    )

    columns = {
        name: field.convert(F.col("_texts")[field.path])
        for name, field in fields.items()
    }
    decoded = df.withColumn("_texts", evaluate_once(text_values))
    return decoded.withColumns(
        {**columns, "is_object": F.col("_texts").isNotNull()}
    ).drop("_texts")


def prefilter_by_keyword(raw: DataFrame, keyword: str) -> DataFrame:
    """Filter out raw rows that cannot contain ``keyword``, without parsing them.

    Rows with Unicode escapes are kept, since JSON may encode any letter that way. A non-alphabetic
    keyword disables the filter.
    """
    payload = F.col("payload")
    return (
        raw.filter(payload.contains(keyword) | payload.contains("\\u"))
        if keyword.isalpha()
        else raw
    )


def parse_issues(raw: DataFrame, *names: str) -> DataFrame:
    """Add the named ``ISSUE_FIELDS`` (all by default) to raw issue rows."""
    return with_fields(
        raw, {name: ISSUE_FIELDS[name] for name in names or ISSUE_FIELDS}
    )


def parse_prs(raw: DataFrame, *names: str) -> DataFrame:
    """Add the named ``PR_FIELDS`` (all by default) to raw pull request rows."""
    return with_fields(raw, {name: PR_FIELDS[name] for name in names or PR_FIELDS})


def curate_issues(parsed: DataFrame) -> DataFrame:
    """Build the ``issues`` table: one row per parsed issue, with labels and bug and feature flags."""
    return parsed.select(*ISSUE_COLUMNS)


def curate_issues_basic(parsed: DataFrame) -> DataFrame:
    """Build the ``curated_issues`` table: string IDs, URLs, and timestamps parsed with an optional UTC offset."""
    return parsed.select(
        *(F.col(field).alias(column) for column, field in BASIC_ISSUE_COLUMNS.items())
    )


def curate_pull_requests(parsed: DataFrame) -> DataFrame:
    """Build the ``pull_requests`` table. ``linked_issue`` is left null; ``link_prs_to_issues`` computes it."""
    return parsed.select(*PR_COLUMNS, F.lit(None).cast("bigint").alias("linked_issue"))
