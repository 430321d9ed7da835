"""Result tables registered under qualified names in the Spark catalog."""

import re
import uuid
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.functions.times import utc_day
from trackerlake.session import run_concurrently
from trackerlake.sources import files

# Tables that jobs read only recent rows from, mapped to the column that determines their month partition.
MONTH_PARTITIONED_TABLES = {
    "issues": "created_at",
    "current_issues": "created_at",
    "daily_issue_backlog": "date",
}
MONTH_PARTITION_COLUMN = "partition_month"
_NULL_DATE_PARTITION = 0
_COLUMNS_FILE = "_columns.ddl"


class Warehouse:
    """A namespace of Parquet tables that are fully replaced on each write. It is created if it does not exist.

    Each write goes to a new folder, ``<location>/<table>/<version>``, and the catalog entry is only
    updated once the write completes. A failed or interrupted write therefore leaves the last good
    version in place, and in-flight readers keep their version. This class never deletes old versions;
    all but the latest complete one can be expired.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(
                f"A namespace consists of letters, digits and underscores, unlike {namespace!r}."
            )
        self.spark = spark
        self.namespace = namespace
        # The catalog would resolve a relative location against its own warehouse directory.
        location = location and files.qualify_path(spark, location)
        location_clause = "LOCATION :location" if location else ""
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` {location_clause}",
            {"location": location},
        )
        self._location = unquote(spark.catalog.getDatabase(namespace).locationUri)
        if location and location != self._location:
            raise ValueError(
                f"The namespace {namespace} exists already, at {self._location}."
            )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table with ``df`` and return the stored table. A failed write keeps the previous version."""
        version_number = int((self._newest_version(name) or "0").partition("-")[0]) + 1
        version = f"{version_number:08}-{uuid.uuid4().hex[:8]}"
        folder = f"{self._location}/{name}/{version}"
        if date_column := MONTH_PARTITIONED_TABLES.get(name):
            partitioned_df = df.withColumn(
                MONTH_PARTITION_COLUMN, _month_number(df, date_column)
            ).hint("rebalance", MONTH_PARTITION_COLUMN)
            df = partitioned_df.sortWithinPartitions(
                MONTH_PARTITION_COLUMN, date_column
            )
        # Store the schema separately: an empty partitioned table has no Parquet file to infer it from.
        files.write_text(
            self.spark, f"{folder}/{_COLUMNS_FILE}", df.schema.toNullable().toDDL()
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            folder,
            mode="append",
            partitionBy=MONTH_PARTITION_COLUMN if date_column else None,
        )
        self._register(name, version)
        return self.spark.table(self._qualified(name)).drop(MONTH_PARTITION_COLUMN)

    def replace_all(self, **tables: DataFrame) -> None:
        """Replace several independent tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def table(self, name: str, from_month_of: date | None = None) -> DataFrame:
        """Read a table's latest version, even if it was written by a session with a different catalog.

        For ``MONTH_PARTITIONED_TABLES``, ``from_month_of`` prunes earlier months and rows with a null date.
        """
        version = self._newest_version(name)
        qualified_name = self._qualified(name)
        catalog = self.spark.catalog
        if not version:
            raise FileNotFoundError(
                f"No table {name} has been written to {self._location}."
            )
        if (
            not catalog.tableExists(qualified_name)
            or catalog.getTable(qualified_name).description != version
        ):
            self._register(name, version)
        df = self.spark.table(qualified_name)
        if from_month_of and MONTH_PARTITION_COLUMN in df.columns:
            df = df.filter(
                F.col(MONTH_PARTITION_COLUMN)
                >= 100 * from_month_of.year + from_month_of.month
            )
        return df.drop(MONTH_PARTITION_COLUMN)

    def _newest_version(self, name: str) -> str | None:
        return max(
            files.list_completed_folders(self.spark, f"{self._location}/{name}"),
            default=None,
        )

    def _register(self, name: str, version: str) -> None:
        """Create the catalog entry under a staging name, then swap it in for the existing table."""
        target_table = self._qualified(name)
        staging_table = self._qualified(f"{name}_{uuid.uuid4().hex}")
        partition_clause = (
            f"PARTITIONED BY ({MONTH_PARTITION_COLUMN})"
            if name in MONTH_PARTITIONED_TABLES
            else ""
        )
        folder = f"{self._location}/{name}/{version}"
        schema_ddl = files.read_text(self.spark, f"{folder}/{_COLUMNS_FILE}")
        self.spark.sql(
            f"CREATE TABLE {staging_table} ({schema_ddl}) USING parquet {partition_clause} COMMENT :version LOCATION :folder",
            {"version": version, "folder": folder},
        )
        if partition_clause:
            self.spark.catalog.recoverPartitions(staging_table)
        self.spark.sql(f"DROP TABLE IF EXISTS {target_table}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {target_table}")

    def _qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"


def _month_number(df: DataFrame, column: str) -> Column:
    """Return the month of a date or timestamp column as a ``yyyyMM`` integer, e.g. 202506."""
    day = F.col(column) if dict(df.dtypes)[column] == "date" else utc_day(column)
    return F.coalesce(100 * F.year(day) + F.month(day), F.lit(_NULL_DATE_PARTITION))
