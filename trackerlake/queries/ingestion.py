"""Ingestion of fetched pages and landing files into the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.functions.times import midnight
from trackerlake.operators import pages
from trackerlake.operators.landed import FILE_KEY, split_file_lines
from trackerlake.plans import load, replay, sync
from trackerlake.queries.common import read_inputs
from trackerlake.schemas import FETCH_TABLES, ISSUES
from trackerlake.scratch import new_scratch_path
from trackerlake.sources.inputs import read_input
from trackerlake.sources.landing import LandingZone
from trackerlake.sources.raw import RawTables


def read_issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records from issue pages, flagging pull requests and records within the requested window."""
    return pages.read_issue_pages(
        *read_inputs(spark, data_dir, "issue_pages", "sync_requests")
    )


def read_pr_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records from pull request pages, regardless of age."""
    return pages.read_pr_pages(
        *read_inputs(spark, data_dir, "pr_pages", "sync_requests")
    )


def sync_repos(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land and append the fetched records of every successful sync, and return a per-sync report."""
    return sync.sync_repos(
        *read_inputs(spark, data_dir, *FETCH_TABLES), root or new_scratch_path(spark)
    )


def write_landing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the fetched records to the landing zone, and list its contents by key."""
    landing_zone = LandingZone(spark, f"{root or new_scratch_path(spark)}/landing")
    sync.harvest(*read_inputs(spark, data_dir, *FETCH_TABLES)).land(landing_zone)
    return landing_zone.listing()


def load_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landing files, load the valid ones, and return line and loaded row counts per file."""
    raw_tables = RawTables(spark, new_scratch_path(spark))
    load.load_files(
        split_file_lines(read_input(spark, data_dir, "landing_files")), raw_tables
    )
    return (
        load.count_rows_per_file(raw_tables)
        .drop("landed_at", "load_no")
        .withColumnRenamed("raw_rows", "rows_loaded")
    )


def replay_landing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the raw tables from the files not overwritten under flat landing keys, and report the data loss."""
    lines = split_file_lines(read_input(spark, data_dir, "landing_files"))
    return replay.replay_landing(lines, root or new_scratch_path(spark))


def sync_resume(
    spark: SparkSession, data_dir: str, stopped_on: date = date(2025, 7, 5)
) -> DataFrame:
    """Simulate a restart, and return each landing file's row count and the run that loaded it.

    The first run skips pull request files landed on or after ``stopped_on``. The second resumes from
    persisted state alone and loads the remaining files. The third is a no-op.
    """
    root = new_scratch_path(spark)
    lines = split_file_lines(read_input(spark, data_dir, "landing_files"))
    first_run_filter = (F.col("kind") == ISSUES) | (
        F.col("landed_at") < midnight(stopped_on)
    )

    raw_tables = RawTables(spark, root)
    load.load_new_files(lines.filter(first_run_filter), raw_tables)
    first_run_loads = raw_tables.loads()
    for _restart in range(2):
        load.load_new_files(lines, RawTables(spark, root))

    run_number = F.when(F.col("load_no").isin(first_run_loads), 1).otherwise(2)
    loaded_in_run = F.when(F.col("bad_lines") == 0, run_number)
    return load.count_rows_per_file(raw_tables).select(
        *FILE_KEY, loaded_in_run.alias("loaded_in_run"), "raw_rows"
    )
