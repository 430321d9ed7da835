"""Batch and streaming readers for the input tables, and a reader for exported page files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.schemas import INPUT_SCHEMAS
from trackerlake.sources import files
from trackerlake.sources.batches import BYTES_PER_MICRO_BATCH
from trackerlake.sources.raw import RawTables
from trackerlake.sources.strays import warn_on_skipped_files


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be one file or a folder of files.

    If a raw table is missing and ``folder`` is a sync or load root, fall back to its ``RawTables``.
    """
    if _should_read_from_loads(spark, folder, name):
        return RawTables(spark, folder).read(name.removeprefix("raw_"))
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Streaming version of ``read_input`` that picks up each new Parquet file."""
    if _should_read_from_loads(spark, folder, name):
        return RawTables(spark, folder).stream(name.removeprefix("raw_"))
    if not files.exists(spark, f"{folder}/{name}.parquet"):
        raise FileNotFoundError(f"{folder}/{name}.parquet")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", BYTES_PER_MICRO_BATCH
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def read_raw(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the raw table for ``kind``, with enough partitions to parse it on all cores."""
    raw_df = read_input(spark, folder, f"raw_{kind}")
    return _repartition_if_few_splits(raw_df, raw_df)


def stream_raw(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Streaming version of ``read_raw``."""
    return _repartition_if_few_splits(
        stream_input(spark, folder, f"raw_{kind}"),
        read_input(spark, folder, f"raw_{kind}"),
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported pages, one JSON array per file, as rows of a page table.

    Files are named ``<folder>/<sync id>/page-<page number>.json``; others are skipped with a warning.
    Each is treated as the first attempt at its page, fetched with HTTP 200 at the file's modification time.
    """
    path = F.col("_metadata.file_path")
    path_pattern = r"/(\d+)/page-(\d+)\.json\z"
    warn_on_skipped_files(
        spark,
        folder,
        lambda paths_df: paths_df.filter(~F.col("path").rlike(path_pattern)),
    )
    pages_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="page-*.json"
    )
    return pages_df.filter(path.rlike(path_pattern)).select(
        F.regexp_extract(path, path_pattern, 1).cast("bigint").alias("sync_id"),
        F.regexp_extract(path, path_pattern, 2).cast("int").alias("page_no"),
        F.lit(1).alias("attempt"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("response"),
    )


def _should_read_from_loads(spark: SparkSession, folder: str, name: str) -> bool:
    is_missing_raw = name.startswith("raw_") and not files.exists(
        spark, f"{folder}/{name}.parquet"
    )
    return is_missing_raw and bool(RawTables(spark, folder).loads())


def _repartition_if_few_splits(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if the input splits of ``source_df`` would leave most cores idle.

    JSON compresses so well that even one or two splits can be expensive to parse. A table with enough
    splits is not shuffled.
    """
    num_cores = source_df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, "sync_id", "line_no")
        if 2 * source_df.rdd.getNumPartitions() < num_cores
        else df
    )
