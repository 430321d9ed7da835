"""The landing zone: fetched records stored as JSON Lines, keyed by repo, kind and tag."""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackerlake.functions.envelopes import (
    flat_landing_key,
    parse_envelope_payload,
    wrap_payload,
)
from trackerlake.functions.numbers import trunc_div
from trackerlake.operators.joins import union_by_name
from trackerlake.operators.landed import FILE_COLUMNS, FILE_KEY
from trackerlake.operators.ordered import BlockedWindow, get_last_per_group
from trackerlake.operators.pages import with_sync_window
from trackerlake.schemas import KINDS
from trackerlake.scratch import materialize, scratch_scope
from trackerlake.session import get_parallelism
from trackerlake.sources.batches import BYTES_PER_MICRO_BATCH, BatchLog
from trackerlake.sources.strays import warn_on_skipped_files

LANDING_KEY = ("repo", "kind", "tag")
INDEX_SCHEMA = (
    "repo string, kind string, tag string, sync_id bigint, requested_at timestamp, landed_at timestamp, "
    "run bigint, shard bigint, first_line bigint, line_count bigint"
)
LINES_PER_PART = 100_000

_PARTITION_COLUMNS = ("run", "shard", "part")


class LandingZone:
    """Landed files, packed into a few large JSON Lines parts per run, with an index to locate them.

    A run writes ``lines/run=<n>/shard=<s>/part=<p>``. Each landed file is a contiguous range of lines
    in one shard, and the run's index records its zero-based ``first_line`` offset and its
    ``line_count``. Shards are split into parts of ``LINES_PER_PART`` lines, so the number of files to
    commit scales with data volume rather than with the number of keys.

    Each key resolves to the latest run that indexed it. The index is written last, so a run replaces
    all its keys atomically. Superseded lines remain in their run until that run is expired.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = f"{root}/lines"
        self._index = BatchLog(spark, f"{root}/index", INDEX_SCHEMA)

    @scratch_scope()
    def write(self, files: DataFrame, records_df: DataFrame) -> None:
        """Write ``files`` and overwrite their keys, even if a file has no records. Other keys are unchanged.

        ``records_df`` has ``sync_id``, ``kind``, ``payload`` and a ``line_no`` from 1 to its file's
        ``line_count``. If several files share a key, the most recently requested takes precedence.
        """
        batch_id = self._index.next_batch()
        # The random suffix avoids collisions with output left by an interrupted attempt at the same batch.
        run_id = batch_id * 10**9 + secrets.randbelow(10**9)
        shard_window = Window.partitionBy("shard").orderBy(*LANDING_KEY, "sync_id")
        index_df = materialize(
            files.withColumn(
                "shard",
                F.pmod(F.xxhash64(*FILE_KEY), F.lit(get_parallelism(self.spark))),
            ).withColumns(
                {
                    "run": F.lit(run_id),
                    "first_line": F.sum("line_count").over(shard_window)
                    - F.col("line_count"),
                }
            )
        )
        sharded_df = (
            records_df.join(
                index_df.select(*FILE_KEY, "shard", "first_line"), list(FILE_KEY)
            )
            .withColumn("place", F.col("first_line") + F.col("line_no") - 1)
            .select(
                "shard",
                _part_number(F.col("place")).alias("part"),
                "place",
                wrap_payload("payload"),
            )
        )
        parts_df = (
            sharded_df.repartition("shard", "part")
            .sortWithinPartitions("shard", "part", "place")
            .drop("place")
        )
        parts_df.write.partitionBy("shard", "part").text(f"{self._folder}/run={run_id}")
        self._index.append(index_df, batch_id)

    def history(self) -> DataFrame:
        """Return the index rows of all landed files, including superseded ones."""
        return self._index.read()

    def arrivals(self) -> DataFrame:
        """Streaming version of ``history``."""
        return self._index.stream()

    def files(self) -> DataFrame:
        """Return the index row of the latest file for each key."""
        return get_last_per_group(
            self.history(), LANDING_KEY, ["run", "requested_at", "sync_id"]
        )

    def listing(self) -> DataFrame:
        """List each key with the sync that wrote it and its number of parseable records."""
        by_key = self.lines().groupBy(
            *LANDING_KEY,
            "sync_id",
            flat_landing_key(F.col("kind")).alias("landing_key"),
        )
        return by_key.agg(
            F.count_if(parse_envelope_payload(F.col("line")).isNotNull()).alias(
                "line_count"
            )
        )

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        """Read the lines for the given index rows (default: latest per key), with file metadata and ``line_no``.

        An empty file yields one blank line, so that every file appears in the result.
        """
        files = self.files() if files is None else files
        non_empty_df = files.filter(F.col("line_count") > 0)
        placeholder_df = files.filter(F.col("line_count") == 0).withColumns(
            {"line_no": F.lit(1), "line": F.lit("")}
        )
        run_ids = [
            run_id for (run_id,) in non_empty_df.select("run").distinct().collect()
        ]
        lines_df = (
            union_by_name(placeholder_df, self._read(non_empty_df, run_ids))
            if run_ids
            else placeholder_df
        )
        return lines_df.select(*FILE_COLUMNS, "line_no", "line")

    def _read(self, files: DataFrame, run_ids: list[int]) -> DataFrame:
        """Read lines and forward-fill their metadata from index rows sorted ahead of them in each part a file spans."""
        reader = self.spark.read.schema(
            "line string, run bigint, shard bigint, part bigint"
        )
        text_df = reader.option("basePath", self._folder).text(
            [f"{self._folder}/run={run_id}" for run_id in run_ids], lineSep="\n"
        )
        part_window = Window.partitionBy(*_PARTITION_COLUMNS)
        shard_offset = (
            F.col("part") * LINES_PER_PART
            + F.row_number().over(part_window.orderBy("split", "position"))
            - 1
        )
        last_line = F.col("first_line") + F.col("line_count") - 1
        headers_df = files.select(
            "run",
            "shard",
            F.explode(
                F.sequence(_part_number(F.col("first_line")), _part_number(last_line))
            ).alias("part"),
            F.col("first_line").alias("place"),
            F.struct(*FILE_COLUMNS, "first_line", "line_count").alias("file"),
        )
        return (
            union_by_name(
                headers_df,
                _with_position(text_df).select(
                    *_PARTITION_COLUMNS, shard_offset.alias("place"), "line"
                ),
            )
            .withColumn(
                "file",
                F.last("file", ignorenulls=True).over(
                    part_window.orderBy("place", F.isnull("file"))
                ),
            )
            .select("file.*", "place", "line")
            .filter(F.col("line").isNotNull() & (F.col("place") <= last_line))
            .withColumn(
                "line_no", (F.col("place") - F.col("first_line") + 1).cast("int")
            )
        )


def read_flat_landing(folder: str, requests_df: DataFrame) -> DataFrame:
    """Read the lines of files named ``<folder>/<owner_name>/<kind>/<tag>.jsonl``, ready to be loaded.

    The path identifies neither the sync nor the exact repo. Both come from the latest request that
    maps to the path, since it overwrote all earlier ones. Files that match no request are skipped
    with a warning.
    """
    text_df = requests_df.sparkSession.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.jsonl"
    )
    matched_df = _with_position(_with_flat_file_metadata(text_df)).join(
        _get_latest_request_per_flat_key(folder, requests_df), "key"
    )
    # Keep the splits of a large file in separate tasks.
    file_window = BlockedWindow(keys=FILE_KEY, order=["position"], block=F.col("split"))
    numbered_df = file_window.running(
        matched_df.withColumn("line_no", F.lit(1)), line_no=F.sum
    )
    return numbered_df.select(
        *FILE_COLUMNS, F.col("line_no").cast("int"), F.col("value").alias("line")
    )


def stream_flat_landing(folder: str, requests_df: DataFrame) -> DataFrame:
    """Stream whole files from a flat landing folder. Spark processes each path once, even if it is overwritten."""
    reader = requests_df.sparkSession.readStream.option(
        "maxBytesPerTrigger", BYTES_PER_MICRO_BATCH
    )
    text_df = reader.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.jsonl"
    )
    matched_df = _with_flat_file_metadata(text_df).join(
        _get_latest_request_per_flat_key(folder, requests_df), "key"
    )
    return matched_df.select(*FILE_COLUMNS, F.col("value").alias("content"))


def _get_latest_request_per_flat_key(folder: str, requests_df: DataFrame) -> DataFrame:
    keyed_df = (
        with_sync_window(requests_df)
        .dropna(subset=["cutoff"])
        .withColumn("kind", F.explode(F.lit(list(KINDS))))
        .withColumn("key", flat_landing_key(F.col("kind")))
    )
    path_matches_key = F.substring_index("path", "/", -3) == F.col("key")
    warn_on_skipped_files(
        requests_df.sparkSession,
        folder,
        lambda paths_df: paths_df.join(keyed_df, path_matches_key, "left_anti"),
    )
    return get_last_per_group(keyed_df, ["key"], ["requested_at", "sync_id"])


def _with_flat_file_metadata(text_df: DataFrame) -> DataFrame:
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    metadata_columns = {
        "key": F.substring_index(path, "/", -3),
        "landed_at": F.col("_metadata.file_modification_time"),
    }
    return text_df.withColumns(metadata_columns)


def _with_position(text_df: DataFrame) -> DataFrame:
    """Add each line's input ``split`` and a ``position`` that orders lines within the split."""
    split = F.struct("_metadata.file_name", "_metadata.file_block_start")
    return text_df.withColumns(
        {"split": split, "position": F.monotonically_increasing_id()}
    )


def _part_number(place: Column) -> Column:
    return trunc_div(place, LINES_PER_PART)
