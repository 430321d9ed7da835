"""Exact deduplication within and across batches, using a persistent index of SHA-256 digests.

The index is a table bucketed and sorted by digest. Each batch is reduced to its distinct digests and
repartitioned to match the buckets, so the sort-merge anti-join that finds new digests never shuffles the
index. Texts are hashed map-side, so finding duplicates does not shuffle them. Everything here runs in the JVM.
"""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.operators.ordered import get_top_k_per_group
from trackerlake.scratch import keep_beyond_scope, materialize, scratch_scope
from trackerlake.session import get_parallelism
from trackerlake.sources import files


class DigestIndex:
    """Persistent index at ``location`` that maps each text's ``digest`` to the ``keep_id`` of its retained document.

    The number of ``buckets`` is fixed on first use and defaults to the session's shuffle partition count.
    Ids must be integers. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        buckets_path = f"{self.location}/buckets.txt"
        if not files.exists(spark, buckets_path):
            files.replace_text(
                spark, buckets_path, str(buckets or get_parallelism(spark))
            )
        self.buckets = int(files.read_text(spark, buckets_path))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"The index at {location} has {self.buckets} buckets, not {buckets}."
            )
        self._name = (
            f"digest_index_{hashlib.sha256(self.location.encode()).hexdigest()[:32]}"
        )

    @contextmanager
    def table(self) -> Iterator[DataFrame]:
        """Yield the index, temporarily registered in the catalog, which is Spark's only source of bucketing metadata."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :folder",
            {"folder": f"{self.location}/digests"},
        )
        try:
            yield self.spark.table(self._name)
        finally:
            # The table is external, so dropping it does not delete its data files.
            self.spark.sql(f"DROP TABLE IF EXISTS {self._name}")

    def add(self, digests_df: DataFrame) -> None:
        """Append the new digests from (``id``, ``digest``) rows, keeping the largest id per digest.

        This is idempotent, so an interrupted run can safely be retried.
        """
        with scratch_scope(), self.table() as index_df:
            self.unseen(digests_df, index_df).write.insertInto(self._name)

    def unseen(self, digests_df: DataFrame, index_df: DataFrame) -> DataFrame:
        """Return the rows that ``add`` would append to ``index_df``, with one partition per bucket."""
        # Materialize first, or Spark may join before aggregating and send all duplicates of a text to one task.
        distinct_df = materialize(
            digests_df.groupBy("digest").agg(F.max("id").alias("keep_id"))
        )
        return distinct_df.repartition(self.buckets, "digest").join(
            index_df.hint("merge"), "digest", "anti"
        )


@scratch_scope()
def deduplicate(
    docs: DataFrame,
    index: DigestIndex,
    steps: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``docs`` to ``index`` and report, for each row, which document is retained for its text.

    Returns the id, ``keep_id``, ``group_size`` (rows in ``docs`` with that text), ``kept`` and the binary
    ``digest``. Only identical texts are duplicates, with null treated as empty. An already indexed text
    retains its existing document; for a new text, the largest id is retained. Duplicate rows are all counted
    and returned, but at most one is marked as kept. Null ids sort lowest, so such a row is kept only if
    its text has no non-null id. Long texts are hashed in full, other columns are ignored, and empty input
    leaves the index unchanged.

    Documents are indexed in ``steps`` appends, in descending id order. The result is the same, but an
    interrupted bulk load loses only one step.
    """
    # The row id distinguishes duplicate rows. It is materialized so that a task retry cannot change it.
    row_id = F.monotonically_increasing_id().alias("place")
    hashed_df = keep_beyond_scope(
        materialize(docs.select(*_id_and_digest(id_column, text_column), row_id))
    )

    quantiles = [step / steps for step in range(1, steps)]
    id_boundaries = (
        hashed_df.agg(F.percentile_approx("id", quantiles)).first()[0]
        if quantiles
        else None
    )
    remaining_df = hashed_df
    for boundary in sorted(set(id_boundaries or ()), reverse=True):
        index.add(remaining_df.filter(F.col("id") > boundary))
        remaining_df = hashed_df.filter(F.isnull("id") | (F.col("id") <= boundary))
    index.add(remaining_df)

    last_row_id = F.max_by("place", F.struct("id", "place"))
    with index.table() as index_df:
        sizes_df = hashed_df.groupBy("digest").agg(
            F.count("*").alias("group_size"), last_row_id.alias("last_place")
        )
        groups_df = keep_beyond_scope(
            materialize(
                sizes_df.repartition(index.buckets, "digest").join(
                    index_df.hint("merge"), "digest"
                )
            )
        )
    is_kept = F.col("id").eqNullSafe(F.col("keep_id")) & (
        F.col("place") == F.col("last_place")
    )
    return hashed_df.join(groups_df, "digest").select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``docs`` to ``index`` and return the rows that ``deduplicate`` keeps, with all their columns."""
    flagged_df = deduplicate(
        docs.select(id_column, text_column).toDF("id", "text"), index, id_column="id"
    )
    kept_keys_df = flagged_df.filter("kept").select(
        F.struct("id", "digest").alias("doc")
    )
    keyed_df = docs.select(
        F.struct(*_id_and_digest(id_column, text_column)).alias("doc"),
        F.struct("*").alias("row"),
    )
    distinct_df = get_top_k_per_group(
        keyed_df, ["doc"], [F.col("doc")], k=1, rank="repeat"
    )
    return distinct_df.join(kept_keys_df, "doc", "semi").select("row.*")


def _id_and_digest(id_column: str, text_column: str) -> tuple[Column, Column]:
    return F.col(id_column).alias("id"), F.unhex(
        F.sha2(F.coalesce(text_column, F.lit("")), 256)
    ).alias("digest")
