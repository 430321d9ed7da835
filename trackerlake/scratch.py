"""Intermediate results, stored in the cluster's shared checkpoint folder to survive executor loss.

A scratch table exists until it is released, its enclosing ``scratch_scope`` exits, or the
application exits. Only folders created by this module are ever deleted.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.sources.files import TemporaryFolder

_folder_by_df: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
# The folders created in each open scope, from outermost to innermost.
_scopes: ContextVar[tuple[list[TemporaryFolder], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused scratch path that all executors can access."""
    return _create_temp_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage and lets Spark plan later joins from the table's actual size instead
    of an estimate.
    """
    folder = _create_temp_folder(rows.sparkSession)
    rows.write.parquet(folder.path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def materialize_and_measure(
    rows: DataFrame, measure: Column | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the result with one aggregate value, by default the row count.

    ``DataFrame.observe`` would save a small job, but in Spark 4.1 a session that has used it can no
    longer apply MLlib models that carry a training summary.
    """
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(F.count("*") if measure is None else measure).collect()[0][
            0
        ],
    )


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by ``materialize`` that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folder_by_df.pop(df, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all scratch data created in this scope, except tables passed to ``keep_beyond_scope``."""
    folders: list[TemporaryFolder] = []
    token = _scopes.set((*_scopes.get(), folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in folders:
            folder.remove()


def keep_beyond_scope(df: DataFrame) -> DataFrame:
    """Detach a scratch table from the innermost scope and return it. The parent scope, if any, takes ownership."""
    *outer_scopes, current_scope = _scopes.get()
    current_scope.remove(_folder_by_df[df])
    if outer_scopes:
        outer_scopes[-1].append(_folder_by_df[df])
    return df


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    if scopes := _scopes.get():
        scopes[-1].append(folder)
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()
