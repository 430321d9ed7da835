"""Parquet tables that are updated in atomic batches.

Each batch is a ``batch=<n>`` folder, committed once Spark writes its ``_SUCCESS`` marker. An
incomplete batch is invisible to readers and is overwritten on retry. Committed batches are
immutable. Each table supports one writer at a time.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackerlake.operators.joins import join_null_safe
from trackerlake.operators.ordered import get_last_per_group
from trackerlake.scratch import materialize
from trackerlake.sources import files

# Process a large file backlog in micro-batches of this size, so that an interruption loses little work.
BYTES_PER_MICRO_BATCH = 256 << 30
_LOOKUP_RANGES = 32


class BatchLog:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._finished: set[int] = set()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order. They are listed once, then refreshed incrementally."""
        if not self._finished:
            folders = files.list_completed_folders(self.spark, self.path)
            self._finished = {int(name.removeprefix("batch=")) for name in folders}
        while self._finished and files.exists(
            self.spark, f"{self._folder(max(self._finished) + 1)}/_SUCCESS"
        ):
            self._finished.add(max(self._finished) + 1)
        return sorted(self._finished)

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self.batches(), default=0) + 1

    def read(
        self, batch_ids: Sequence[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` column if ``numbered`` is true."""
        folders = [
            self._folder(batch)
            for batch in (self.batches() if batch_ids is None else batch_ids)
        ]
        schema = StructType(list(self.schema)).add("batch", "long")
        if folders:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )
        else:
            df = (
                self.spark.range(1)
                .limit(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        return df if numbered else df.drop("batch")

    def write(self, df: DataFrame, batch: int) -> None:
        """Write a batch, overwriting any output from an earlier attempt."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(batch), mode="overwrite")
        self._finished = {*self.batches(), batch}

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Append a batch and return its stored rows. An already committed batch is left unchanged."""
        batch = self.next_batch() if batch is None else batch
        if batch not in self.batches():
            self.write(df.to(self.schema), batch)
        return self.read([batch])

    def stream(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Stream the given batches, by default all committed so far. Later batches are picked up on restart."""
        batch_pattern = ",".join(
            map(str, self.batches() if batch_ids is None else batch_ids)
        )
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", BYTES_PER_MICRO_BATCH
        )
        return reader.parquet(f"{self.path}/batch={{{batch_pattern}}}")

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"


class KeyedTable:
    """A merge-on-read table with one row per key, where a merge's cost scales with the rows merged.

    A merge writes only the changed rows. Reads apply later changes on top of the latest full snapshot,
    and the table is compacted into a new snapshot every ``copy_every`` merges, so reads do not slow
    down over time. Files are sorted by the first ``sorted_keys`` keys, which must be strings or
    integers, so that lookups can use Parquet statistics for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sorted_keys: int = 1,
        copy_every: int = 16,
    ):
        self.keys = list(keys)
        self._order = self.keys[:sorted_keys]
        self._copy_every = copy_every
        self._copies = BatchLog(spark, f"{path}/copies", schema)
        self._changes = BatchLog(
            spark, f"{path}/changes", f"{schema}, removed boolean, old struct<{schema}>"
        )
        self.columns = self._copies.schema.names

    def exists(self) -> bool:
        """Return whether any merge has been committed."""
        return bool(self._changes.batches())

    def read(self) -> DataFrame:
        """Read the current state of the table. Later merges do not affect the returned DataFrame."""
        return self._read(self._changes.batches(), F.lit(True))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, a cheap-to-compute DataFrame of the sort keys and optional other keys."""
        batch_ids = self._changes.batches()
        stored_df = self._read(
            batch_ids,
            (
                _build_key_range_filter(keys_df.select(*self._order))
                if batch_ids
                else F.lit(False)
            ),
        )
        return join_null_safe(stored_df, keys_df, keys_df.columns, "left_semi")

    def with_old(self, df: DataFrame) -> DataFrame:
        """Add an ``old`` struct column holding the stored row with the same key, or null if there is none."""
        if self.exists():
            df = materialize(df)
        stored_df = self.lookup(df.select(*self.keys)).select(
            *self.keys, F.struct(*self.columns).alias("old")
        )
        return join_null_safe(df, stored_df, self.keys, "left")

    def merge(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and delete the keys where ``removed`` is true.

        Returns the stored rows, including ``old`` if the input had it. Merges are idempotent: reusing
        a committed ``batch`` ID changes nothing and returns the rows stored by that merge.
        """
        stored_df = self._changes.append(self._sorted(df), batch)
        batch_ids = self._changes.batches()
        last_snapshot_id = max(self._copies.batches(), default=batch_ids[0])
        if (
            sum(batch_id > last_snapshot_id for batch_id in batch_ids)
            >= self._copy_every
        ):
            self._copies.write(self._sorted(self.read()), batch_ids[-1])
        return stored_df

    def insert_unseen(self, df: DataFrame, batch: int) -> DataFrame:
        """Insert one row for each key not yet in the table, and return the inserted rows."""
        incoming_df = self.with_old(df.select(*self.columns).dropDuplicates(self.keys))
        return self.merge(incoming_df.filter(F.isnull("old")), batch).select(
            *self.columns
        )

    def _read(self, batch_ids: list[int], key_filter: Column) -> DataFrame:
        snapshot_ids = self._copies.batches()
        base_df = (
            self._copies.read(snapshot_ids[-1:])
            if snapshot_ids
            else self._kept(self._changes.read(batch_ids[:1]))
        )
        delta_ids = (
            [batch for batch in batch_ids if batch > snapshot_ids[-1]]
            if snapshot_ids
            else batch_ids[1:]
        )
        if not delta_ids:
            return base_df.filter(key_filter)
        changes_df = self._changes.read(delta_ids, numbered=True).filter(key_filter)
        unchanged_df = join_null_safe(
            base_df.filter(key_filter),
            changes_df.select(*self.keys),
            self.keys,
            "left_anti",
        )
        return unchanged_df.unionByName(
            self._kept(get_last_per_group(changes_df, self.keys, ["batch"]))
        )

    def _kept(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(~F.col("removed").eqNullSafe(True)).select(
            *self.columns
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)


def _build_key_range_filter(keys: DataFrame) -> Column:
    """Build a predicate that covers all ``keys`` with a fixed number of ranges, for pushdown to Parquet scans."""
    key_columns = keys.columns
    column_stats = (
        F.struct(F.min(name), F.max(name), F.bool_or(F.isnull(name)))
        for name in key_columns
    )
    ranges = (
        keys.repartitionByRange(_LOOKUP_RANGES, *key_columns)
        .groupBy(F.spark_partition_id())
        .agg(*column_stats)
        .collect()
    )

    def is_in_range(name: str, stats: Row) -> Column:
        min_value, max_value, has_null = stats
        return F.col(name).between(min_value, max_value) | (
            F.isnull(name) & F.lit(has_null)
        )

    return reduce(
        or_,
        (
            reduce(and_, map(is_in_range, key_columns, column_stats))
            for _, *column_stats in ranges
        ),
        F.lit(False),
    )
