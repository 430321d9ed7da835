"""Skew-resistant window operations for groups that may be too large for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum group size to sort in a single task without splitting it into blocks.
ROWS_PER_TASK = 1_000_000

Aggregate = Callable[[Column | str], Column]

# Merge a block's running aggregate with the aggregate of all preceding blocks. Either may be null.
_COMBINERS: dict[Aggregate, Callable[[Column, Column], Column]] = {
    F.sum: lambda current, preceding: F.coalesce(
        current + preceding, current, preceding
    ),
    F.max: F.greatest,
    F.min: F.least,
}


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank: str
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in the column named by ``rank``.

    Spark pushes limits of up to 1,000 below the shuffle, so a large group shuffles only ``k``
    rows from each input partition.
    """
    group_window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(group_window)).filter(
        F.col(rank) <= k
    )


def get_last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per group when sorted by ``order`` ascending, with nulls first."""
    return get_top_k_per_group(
        df, keys, [F.desc(name) for name in order], k=1, rank="_rank"
    ).drop("_rank")


@dataclass(frozen=True)
class BlockedWindow:
    """A window partitioned by ``keys`` and sorted by ``order`` that splits each group across tasks.

    ``block`` divides each group into contiguous ranges, such as hours, and must be non-decreasing
    in ``order``. Blocks are processed in parallel, and only per-block summaries go through a
    group-wide window. If ``block`` is None, this is a regular window.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column | None

    def fitted_to(
        self, df: DataFrame, rows_per_task: int = ROWS_PER_TASK
    ) -> "BlockedWindow":
        """Count rows per group and disable blocks, avoiding their shuffles, if every group fits in a task."""
        large_groups = (
            df.groupBy(*self.keys).count().filter(F.col("count") > rows_per_task)
        )
        return replace(self, block=None) if large_groups.isEmpty() else self

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the preceding row's ``columns``; null in a group's first row."""
        return self._with_neighbour(df, "previous", F.struct(*columns), offset=1)

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``next``, a struct of the following row's ``columns``; null in a group's last row."""
        return self._with_neighbour(df, "next", F.struct(*columns), offset=-1)

    def running(self, df: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Replace each named column with its running ``F.sum``, ``F.max`` or ``F.min`` through the current row.

        ``df`` is read twice, so it should be cheap to compute. Aggregates do not carry across
        blocks for groups with a null key.
        """
        if self.block is None:
            return _with_running_aggregates(df, self.keys, self.order, aggregates)

        block_keys = [*self.keys, "_block"]
        block_running = _with_running_aggregates(
            self._shuffled_by_block(df), block_keys, self.order, aggregates
        )
        block_totals = (
            df.withColumn("_block", self.block)
            .groupBy(*block_keys)
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()))
        )
        preceding_totals = _with_running_aggregates(
            block_totals, self.keys, ["_block"], aggregates, up_to=-1
        )
        carryover = preceding_totals.select(
            *block_keys, F.struct(*aggregates).alias("_earlier")
        )

        combined = {
            name: _COMBINERS[agg_fn](F.col(name), F.col("_earlier")[name])
            for name, agg_fn in aggregates.items()
        }
        return (
            block_running.join(carryover, block_keys, "left")
            .withColumns(combined)
            .drop("_block", "_earlier")
        )

    def _with_neighbour(
        self, df: DataFrame, name: str, value: Column, offset: int
    ) -> DataFrame:
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        if self.block is None:
            return df.withColumn(name, F.lag(value, offset).over(group_window))

        block_window = Window.partitionBy(*self.keys, "_block").orderBy(*self.order)
        lagged = (
            self._shuffled_by_block(df)
            .withColumn(name, F.lag(value, offset).over(block_window))
            .withColumn("_looks_outside", F.col(name).isNull())
            .withColumn(
                "_seen_from_outside",
                F.lag(F.lit(True), -offset).over(block_window).isNull(),
            )
        )
        # Only the first and last row of each block go through the group-wide window.
        boundary_rows = (
            lagged.filter(F.col("_looks_outside") | F.col("_seen_from_outside"))
            .withColumn(name, F.lag(value, offset).over(group_window))
            .filter("_looks_outside")
        )
        return (
            lagged.filter(~F.col("_looks_outside"))
            .unionByName(boundary_rows)
            .select(*df.columns, name)
        )

    def _shuffled_by_block(self, df: DataFrame) -> DataFrame:
        """Repartition by keys and block, since a window would reuse an existing partitioning on the keys alone."""
        return df.withColumn("_block", self.block).repartition(*self.keys, "_block")


def _with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Aggregate],
    up_to: int = 0,
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, up_to)
    )
    return df.withColumns(
        {name: agg_fn(name).over(running_window) for name, agg_fn in aggregates.items()}
    )
