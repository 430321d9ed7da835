"""Tests for table overwrites, appends, merges, and recovery from interrupted writes."""

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.tables import parse_utc, create_df, collect_sorted_rows
from trackerlake.scratch import (
    keep_beyond_scope,
    materialize,
    release,
    new_scratch_path,
    scratch_scope,
)
from trackerlake.sources.batches import BatchLog, KeyedTable
from trackerlake.sources.warehouse import Warehouse

SCHEMA = "key string, value int"


def test_replaced_table_is_readable_from_another_namespace(spark, tmp_path):
    location = str(tmp_path / "it's here")
    warehouse = Warehouse(spark, "replacing", location)
    warehouse.replace("t", create_df(spark, SCHEMA, [("a", 1), ("b", 2)]))
    warehouse.replace("t", create_df(spark, SCHEMA, [("c", 3)]))
    assert collect_sorted_rows(spark.table("replacing.t")) == [("c", 3)]
    assert collect_sorted_rows(Warehouse(spark, "elsewhere", location).table("t")) == [
        ("c", 3)
    ]


def test_task_failure_during_write_preserves_previous_table(spark, tmp_path):
    warehouse = Warehouse(spark, "failing", str(tmp_path))
    original_df = warehouse.replace("t", spark.range(3))
    with pytest.raises(Exception, match="stopped by the test"):
        failing_col = F.when(
            F.col("id") == 90_000, F.raise_error("stopped by the test")
        ).otherwise(F.col("id"))
        warehouse.replace("t", spark.range(100_000).select(failing_col.alias("id")))
    reader = Warehouse(spark, "reader", str(tmp_path))
    assert (
        collect_sorted_rows(spark.table("failing.t"))
        == collect_sorted_rows(reader.table("t"))
        == [*zip(range(3))]
    )

    warehouse.replace("t", create_df(spark, SCHEMA, [("other columns", 1)]))
    assert (
        collect_sorted_rows(spark.table("failing.t"))
        == collect_sorted_rows(reader.table("t"))
        == [("other columns", 1)]
    )
    assert original_df.count() == 3


def test_month_partitioned_table_prunes_earlier_months_and_can_be_empty(
    spark, tmp_path
):
    times = [
        None,
        parse_utc("2025-02-28 23:59"),
        parse_utc("2025-03-01"),
        parse_utc("2031-01-01"),
    ]
    warehouse = Warehouse(spark, "monthly", str(tmp_path))
    assert collect_sorted_rows(
        warehouse.replace(
            "issues", create_df(spark, "created_at timestamp", [*zip(times)])
        )
    ) == [*zip(times)]
    assert collect_sorted_rows(
        warehouse.table("issues", from_month_of=date(2025, 3, 31))
    ) == [*zip(times[2:])]
    warehouse.replace("issues", create_df(spark, "created_at timestamp", []))
    assert Warehouse(spark, "monthly_reader", str(tmp_path)).table("issues").dtypes == [
        ("created_at", "timestamp")
    ]


def test_orphaned_files_do_not_block_table_creation(spark, tmp_path):
    create_df(spark, SCHEMA, [("left over", 0)]).write.parquet(str(tmp_path / "t"))
    warehouse = Warehouse(spark, "after_a_stop", str(tmp_path))
    assert collect_sorted_rows(
        warehouse.replace("t", create_df(spark, SCHEMA, [("a", 1)]))
    ) == [("a", 1)]


def test_relative_location_resolves_against_working_directory(spark, tmp_path):
    Warehouse(spark, "relative", os.path.relpath(tmp_path)).replace("t", spark.range(1))
    assert len(list(tmp_path.glob("t/*/_SUCCESS"))) == 1


def test_rejects_existing_namespace_at_different_location(spark, tmp_path):
    Warehouse(spark, "taken", str(tmp_path / "here"))
    with pytest.raises(ValueError, match="exists already"):
        Warehouse(spark, "taken", str(tmp_path / "there"))


def test_rejects_sql_injection_in_namespace(spark):
    with pytest.raises(ValueError, match="letters, digits"):
        Warehouse(spark, "a` LOCATION '/")


def test_batch_append_is_atomic_and_idempotent_per_batch_id(
    spark, tmp_path, stopped_while_writing
):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA)
    with stopped_while_writing("log"):
        log.append(create_df(spark, SCHEMA, [("lost", 0)]))
    assert collect_sorted_rows(log.read()) == []

    log.append(create_df(spark, SCHEMA, [("a", 1)]))
    assert collect_sorted_rows(
        log.append(create_df(spark, SCHEMA, [("replayed", 2)]), batch=1)
    ) == [("a", 1)]
    log.append(create_df(spark, SCHEMA, [("a", 1)]))
    assert collect_sorted_rows(log.read()) == [("a", 1), ("a", 1)]


def test_inserts_only_new_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.insert_unseen(create_df(spark, SCHEMA, [(None, 1), ("a", 1), ("a", 1)]), 0)
    assert collect_sorted_rows(
        table.insert_unseen(
            create_df(spark, SCHEMA, [(None, 2), ("a", 2), ("b", 2)]), 1
        )
    ) == [("b", 2)]
    assert collect_sorted_rows(table.read()) == [(None, 1), ("a", 1), ("b", 2)]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], copy_every=2)
    batches = [
        {"a": 1, None: 1, "b": 1},
        {"a": 2, "c": 2},
        {"b": None},
        {None: 4, "b": 4},
        {None: None},
        {"a": None},
    ]
    expected = {}
    for batch in batches:
        table.merge(
            create_df(
                spark,
                f"{SCHEMA}, removed boolean",
                [(k, v, v is None) for k, v in batch.items()],
            )
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        actual = collect_sorted_rows(table.read())
        assert dict(actual) == expected and len(actual) == len(expected)
    assert sorted(snapshot.name for snapshot in (tmp_path / "copies").iterdir()) == [
        "batch=3",
        "batch=5",
    ]


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_cleanup_skips_external_tables_and_defers_retained_scratch_tables(
    spark, tmp_path, scratch_tables
):
    spark.range(2).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    with scratch_scope():
        with scratch_scope():
            retained_df = keep_beyond_scope(materialize(materialize(external_df)))
        release(external_df, retained_df.select("id"))
        assert (external_df.count(), retained_df.count(), scratch_tables()) == (2, 2, 1)
    assert scratch_tables() == 0


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))
