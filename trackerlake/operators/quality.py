"""Data quality checks for raw payloads: invalid fields, schema drift and counts inflated by duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.fields import Field
from trackerlake.functions.json_values import json_type, parse_json_strict
from trackerlake.functions.rows import evaluate_once
from trackerlake.operators.curate import (
    ISSUE_FIELDS,
    PR_FIELDS,
    parse_issues,
    parse_prs,
    with_fields,
)
from trackerlake.operators.joins import union_by_name, union_issues_and_prs
from trackerlake.operators.ordered import get_last_per_group
from trackerlake.operators.versions import RECENCY_ORDER, landing_time_bounds
from trackerlake.schemas import ISSUES
from trackerlake.scratch import materialize


def with_defects(raw: DataFrame, kind: str) -> DataFrame:
    """Add ``reasons``, listing defects that curation would silently turn into nulls or incorrect durations."""
    known_fields, prefix = (
        (ISSUE_FIELDS, "issue") if kind == ISSUES else (PR_FIELDS, "pr")
    )
    optional_timestamps = [
        name for name in ("closed_at", "merged_at") if name in known_fields
    ]
    fields = {
        "id": known_fields[f"{prefix}_id"],
        "number": known_fields[f"{prefix}_number"],
        "record_repo": known_fields["repo"],
        **{
            name: known_fields[name]
            for name in ("state", "created_at", "updated_at", *optional_timestamps)
        },
        **{f"{name}_text": Field(name) for name in optional_timestamps},
    }
    checks = {
        **{
            f"bad_{name}": F.col(name).isNull()
            for name in ("id", "number", "created_at", "updated_at")
        },
        "no_repo": F.col("record_repo").isNull(),
        "bad_state": F.col("state").isNull() | ~F.col("state").isin("open", "closed"),
        **{
            f"bad_{name}": F.col(name).isNull() & (F.col(f"{name}_text") != "null")
            for name in optional_timestamps
        },
        "closed_before_created": F.col("closed_at") < F.col("created_at"),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, reason) for reason, condition in checks.items()))
    )
    reasons = F.when(F.col("is_object"), failed_checks).otherwise(F.lit(["not_object"]))
    return with_fields(raw, fields).select(*raw.columns, reasons.alias("reasons"))


def profile_payload_schema(raw_issues: DataFrame, raw_prs: DataFrame) -> DataFrame:
    """Count top-level payload keys by JSON type, with their first and last landing times."""
    # Append a null sentinel entry to each object so that objects are counted in the same pass.
    entries = F.array_append(F.map_entries("members"), F.lit(None))
    counts = materialize(
        union_issues_and_prs(raw_issues, raw_prs)
        .withColumn(
            "members",
            evaluate_once(parse_json_strict("payload", "map<string,variant>")),
        )
        .select("kind", "landed_at", F.inline(entries))
        .groupBy(
            "kind", F.col("key").alias("field"), json_type("value").alias("json_type")
        )
        .agg(F.count("*").alias("row_count"), *landing_time_bounds())
    )
    totals_by_kind = counts.filter(F.col("field").isNull()).select(
        "kind", F.col("row_count").alias("objects")
    )
    return (
        counts.dropna(subset=["field"])
        .join(F.broadcast(totals_by_kind), "kind")
        .withColumn("share", F.col("row_count") / F.col("objects"))
        .select(
            "kind",
            "field",
            "json_type",
            "row_count",
            "share",
            "first_landed_at",
            "last_landed_at",
        )
    )


def measure_duplicate_inflation(raw_issues: DataFrame, raw_prs: DataFrame) -> DataFrame:
    """Compare each repo's closed issue and merged pull request counts before and after deduplication."""

    def to_versions(df: DataFrame, id_col: str, done_at_col: str) -> DataFrame:
        return df.select(
            "repo",
            F.col(id_col).alias("id"),
            F.col(done_at_col).isNotNull().alias("done"),
            *RECENCY_ORDER,
        )

    issues = to_versions(
        parse_issues(raw_issues, "issue_id", "repo", "updated_at", "closed_at"),
        "issue_id",
        "closed_at",
    )
    prs = to_versions(
        parse_prs(raw_prs, "pr_id", "repo", "updated_at", "merged_at"),
        "pr_id",
        "merged_at",
    )
    versions = materialize(union_issues_and_prs(issues, prs))
    latest = get_last_per_group(
        versions.dropna(subset=["id"]), ["id", "kind"], RECENCY_ORDER
    )

    is_raw, is_done = F.col("is_raw"), F.col("done")
    combined = union_by_name(
        versions.withColumn("is_raw", F.lit(True)),
        latest.withColumn("is_raw", F.lit(False)),
    )
    counts = combined.groupBy("kind", "repo").agg(
        F.count_if(is_raw).alias("raw_rows"),
        F.count_if(F.col("id").isNull()).alias("rows_without_id"),
        F.count_if(is_raw & is_done).alias("raw_done"),
        F.count_if(~is_raw).alias("current_records"),
        F.count_if(~is_raw & is_done).alias("current_done"),
    )
    return counts.withColumn("inflation", F.try_divide("raw_done", "current_done"))
