"""Join and union helpers shared across operators."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.schemas import ISSUES, PRS


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so that records with a null repo still match."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ),
    )
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def join_splittable(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions of ``rows``.

    AQE only splits a join that has its own shuffles, not one that shares its partitioning with an
    aggregation or window on the same keys. Adding a hash of the keys as a join key prevents that sharing.
    """
    left, right = (df.withColumn("_hash", F.xxhash64(*keys)) for df in (rows, lookup))
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_issues_and_prs(issues: DataFrame, prs: DataFrame) -> DataFrame:
    """Union issues and pull requests, adding a ``kind`` column to distinguish them."""
    return union_by_name(
        issues.withColumn("kind", F.lit(ISSUES)), prs.withColumn("kind", F.lit(PRS))
    )
