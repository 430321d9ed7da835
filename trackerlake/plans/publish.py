"""Export, backfill and quarantine jobs that publish results for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.functions.json_values import MICROSECONDS_FORMAT, to_json_text
from trackerlake.operators.calendar import Calendar
from trackerlake.operators.hotspots import compute_historical_hotspots
from trackerlake.operators.joins import union_issues_and_prs
from trackerlake.operators.quality import with_defects
from trackerlake.schemas import ISSUES, PRS
from trackerlake.scratch import materialize_and_measure
from trackerlake.sources import files
from trackerlake.sources.warehouse import Warehouse

PAST_HOTSPOTS_SCHEMA = "hotspot_rank int, repo string, label string, opened_30d bigint, closed_30d bigint, as_of date"


def export_json_lines(df: DataFrame, root: str, name: str) -> str:
    """Overwrite the export ``name`` with one JSON object per row, and return its directory under ``root``.

    Nulls are preserved, and timestamps are written in UTC with microsecond precision.
    """
    path = f"{root}/exports/{name}"
    df.select(to_json_text(F.struct(*df.columns), MICROSECONDS_FORMAT)).write.mode(
        "overwrite"
    ).text(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export, returning the columns of ``schema`` and the source ``json_line``."""
    lines = spark.read.schema("json_line string").text(path, lineSep="\n")
    parsed = lines.withColumn(
        "row", F.from_json("json_line", schema, {"mode": "FAILFAST"})
    )
    return parsed.select("row.*", "json_line")


def backfill_hotspots(issues: DataFrame, days: Calendar, root: str) -> DataFrame:
    """Overwrite the top hotspots for ``days`` in ``<root>/past_hotspots``, and return the full table."""
    spark = issues.sparkSession
    path = f"{root}/past_hotspots"
    top_hotspots, days_with_rows = materialize_and_measure(
        compute_historical_hotspots(issues, days), F.collect_set("as_of")
    )
    top_hotspots.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partitionBy="as_of"
    )
    # Dynamic overwrite only replaces partitions that receive rows, so clear the empty days explicitly.
    for day in set(days.dates()) - set(days_with_rows):
        if files.exists(spark, f"{path}/as_of={day}"):
            top_hotspots.drop("as_of").limit(0).write.parquet(
                f"{path}/as_of={day}", "overwrite"
            )
    return (
        spark.read.schema(PAST_HOTSPOTS_SCHEMA)
        .parquet(path)
        .select(*top_hotspots.columns)
    )


def quarantine_records(
    warehouse: Warehouse, raw_issues: DataFrame, raw_prs: DataFrame
) -> DataFrame:
    """Split distinct raw rows into ``quarantined_records``, with failure reasons, and ``sound_records``.

    Valid rows are found by an anti join against the quarantine, so no payload is parsed twice.
    Returns the quarantined rows.
    """
    key_columns = ["sync_id", "line_no", "kind"]
    validation_results = union_issues_and_prs(
        with_defects(raw_issues, ISSUES), with_defects(raw_prs, PRS)
    )
    quarantined = warehouse.replace(
        "quarantined_records",
        validation_results.filter(F.size("reasons") > 0).dropDuplicates(key_columns),
    )
    valid_records = (
        union_issues_and_prs(raw_issues, raw_prs)
        .dropDuplicates(key_columns)
        .join(quarantined.select(*key_columns), key_columns, "left_anti")
    )
    warehouse.replace("sound_records", valid_records)
    return quarantined
