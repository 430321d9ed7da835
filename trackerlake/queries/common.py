"""Input readers, default dates and scratch storage shared by the built-in queries."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trackerlake.operators import curate, versions
from trackerlake.schemas import ISSUES, PRS
from trackerlake.scratch import new_scratch_path
from trackerlake.sources.inputs import read_input, read_raw
from trackerlake.sources.warehouse import Warehouse

# Default dates. Queries never read the system clock, so results are reproducible.
CALENDAR_START = date(2025, 1, 1)
SCORE_FROM = date(2025, 5, 1)
AS_OF = date(2025, 6, 30)
LANDED_AS_OF = date(2025, 7, 7)
FETCHED_AS_OF = date(2025, 7, 14)

# The source of current records for an analysis: either a directory of raw tables, which are parsed and
# deduplicated on read, or a warehouse populated by ``store_current_records``.
Source = str | Warehouse


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the given input tables."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw issue and pull request tables."""
    return read_raw(spark, data_dir, ISSUES), read_raw(spark, data_dir, PRS)


def issue_rows(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Parse the given fields from every raw issue row, including duplicates and old versions."""
    return curate.parse_issues(read_raw(spark, data_dir, ISSUES), *fields)


def pr_rows(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Parse the given fields from every raw pull request row, including duplicates and old versions."""
    return curate.parse_prs(read_raw(spark, data_dir, PRS), *fields)


def current_issues(
    spark: SparkSession, source: Source, *fields: str, needed_from: date | None = None
) -> DataFrame:
    """Return the ID and the given fields from the latest version of each issue.

    ``needed_from`` is only a pruning hint: issues created before it may or may not be returned.
    """
    if isinstance(source, Warehouse):
        return source.table("current_issues", from_month_of=needed_from).select(
            "issue_id", *fields
        )
    return versions.current_issues(read_raw(spark, source, ISSUES), *fields)


def current_prs(spark: SparkSession, source: Source, *fields: str) -> DataFrame:
    """Return the ID and the given fields from the latest version of each pull request."""
    if isinstance(source, Warehouse):
        return source.table("current_pull_requests").select("pr_id", *fields)
    return versions.current_prs(read_raw(spark, source, PRS), *fields)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a scratch namespace. A persistent catalog retains its entry, so pass your own warehouse if you use one."""
    return Warehouse(spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark))


def stored(warehouse: Warehouse | None, table_name: str, df: DataFrame) -> DataFrame:
    """Overwrite ``table_name`` with ``df`` and read it back, using a scratch warehouse if none is given."""
    return (warehouse or create_scratch_warehouse(df.sparkSession)).replace(
        table_name, df
    )
