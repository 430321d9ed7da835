"""Weekly reports and digests, fleet-wide and per repo. A stub model is used by default."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.operators import reports
from trackerlake.operators.cohorts import weekly_issue_cohorts
from trackerlake.operators.hotspots import HOTSPOT_FIELDS, bug_hotspots
from trackerlake.operators.reports import (
    Model,
    make_echo_model,
    make_prompt_length_model,
)
from trackerlake.operators.velocity import VELOCITY_COUNTS, weekly_velocity
from trackerlake.plans import digest, weekly_run
from trackerlake.queries.common import (
    AS_OF,
    CALENDAR_START,
    FETCHED_AS_OF,
    issue_rows,
    pr_rows,
    create_scratch_warehouse,
)
from trackerlake.scratch import materialize, new_scratch_path
from trackerlake.sources.warehouse import Warehouse

ECHO = make_echo_model()
RECEIPT = make_prompt_length_model()


def weekly_digest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    root: str | None = None,
    model: Model = RECEIPT,
) -> DataFrame:
    """Write a model-generated digest of last week's velocity and the top hotspots, and return the report entries."""
    velocity, hotspots = _compute_velocity_and_hotspots(spark, data_dir, as_of)
    entries = digest.write_weekly_digest(
        velocity, hotspots, root or new_scratch_path(spark), as_of, model
    )
    return entries.select(
        "section",
        "repo",
        "label",
        "hotspot_rank",
        *VELOCITY_COUNTS,
        "opened_30d",
        "closed_30d",
    )


def digest_report(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Build a single JSON report covering last week's issue cohort and the top 15 bug hotspots."""
    fields = (*HOTSPOT_FIELDS, "state", "zoned_created_at", "zoned_closed_at")
    issues = materialize(issue_rows(spark, data_dir, *fields).select(*fields))
    zoned_issues = issues.withColumns(
        {name: F.col(f"zoned_{name}") for name in ("created_at", "closed_at")}
    )
    return reports.build_fleet_report(
        weekly_issue_cohorts(zoned_issues), bug_hotspots(issues, as_of), as_of
    )


def digest_prompts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a JSON report and a model prompt for every repo."""
    return reports.with_prompt(
        reports.build_repo_reports(
            *_compute_velocity_and_hotspots(spark, data_dir, as_of), as_of
        )
    )


def repo_digests(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    root: str | None = None,
    model: Model = ECHO,
) -> DataFrame:
    """Write a digest for each repo, calling the model only for repos that do not have one yet."""
    prompts = digest_prompts(spark, data_dir, as_of)
    return digest.write_repo_digests(
        prompts, root or new_scratch_path(spark), as_of, model
    )


def sync_to_digest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = FETCHED_AS_OF,
    root: str | None = None,
    model: Model = RECEIPT,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Sync, rebuild the tables from the latest versions, write the digest, and return a weekly summary per repo."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    root = root or new_scratch_path(spark)
    return weekly_run.sync_to_digest(
        warehouse, data_dir, root, CALENDAR_START, as_of, model
    )


def _compute_velocity_and_hotspots(
    spark: SparkSession, data_dir: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Compute velocity (from the report week onward) and hotspots over all raw rows, parsing them only once."""
    issues = materialize(
        issue_rows(spark, data_dir, *HOTSPOT_FIELDS).select(*HOTSPOT_FIELDS)
    )
    prs = pr_rows(spark, data_dir, "repo", "merged_at")
    return weekly_velocity(
        issues, prs, reports.get_report_week_start(as_of), as_of
    ), bug_hotspots(issues, as_of)
