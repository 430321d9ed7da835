"""Shared helpers for streaming queries that process all available data and then stop.

Records can be updated at any age, so there are no watermarks and late rows are never dropped.
Handlers tag their writes with the batch ID. When Spark replays a micro-batch after a restart,
completed writes are skipped, so no data is lost or duplicated. A stream's tables and checkpoint
must therefore stay together, and are stored under the same root.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.scratch import scratch_scope

# A foreachBatch callback that takes a micro-batch and its batch ID.
BatchHandler = Callable[[DataFrame, int], object]
_SALT_BUCKETS = 64


def process_available_batches(
    stream: DataFrame,
    handler: BatchHandler,
    root: str,
    name: str,
    output_mode: str = "append",
) -> None:
    """Run ``handler`` on each available micro-batch, resuming from checkpoint ``name`` under ``root``.

    Scratch tables are cleaned up after each micro-batch.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{root}/checkpoints/{name}"
    )
    writer.foreachBatch(scratch_scope()(handler)).trigger(
        availableNow=True
    ).start().awaitTermination()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key across all micro-batches, tracking keys in Spark's state store.

    Streaming deduplication happens only after the shuffle, so rows are salted first to limit skew from hot keys.
    State is committed only when a micro-batch is evaluated, so handlers must evaluate it even on replay.
    """
    salted = stream.withColumn("_salt", F.spark_partition_id() % _SALT_BUCKETS)
    return (
        salted.dropDuplicates([*keys, "_salt"]).dropDuplicates(list(keys)).drop("_salt")
    )
