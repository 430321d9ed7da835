"""Test physical plan properties that query results alone cannot verify."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.operators.joins import join_splittable
from trackerlake.operators.ordered import BlockedWindow
from trackerlake.queries import audits, curation, metrics, relations
from trackerlake.queries.common import current_issues


@pytest.fixture(scope="module")
def large(spark):
    """Return a session configured to plan small tables as if they were large."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


def max_partition_rows(df: DataFrame) -> int:
    rows = df.withColumn("partition", F.spark_partition_id()).collect()
    return max(Counter(row.partition for row in rows).values())


def test_current_issues_prunes_columns_and_deduplicates_before_shuffle(
    large, sample_dir, final_plan
):
    plan = final_plan(
        current_issues(large, sample_dir, "closed_at").filter("closed_at IS NOT NULL")
    )
    assert "ReadSchema: struct<sync_id:bigint,line_no:int,payload:string>" in plan
    assert "title" not in plan
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    "query, raw_tables",
    [
        (metrics.backlog_as_known, 1),
        (metrics.peak_open_prs, 1),
        (metrics.velocity_trend, 2),
        (curation.label_changes, 1),
        (audits.missing_numbers, 2),
        (relations.link_prs_to_issues, 2),
    ],
)
def test_each_payload_is_parsed_once_in_the_jvm(
    large, sample_dir, final_plan, query, raw_tables
):
    plan = final_plan(query(large, sample_dir))
    assert plan.count("from_json(") == raw_tables
    assert not any(
        operator in plan
        for operator in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_skewed_key_is_split_when_joined_with_its_own_aggregate(large):
    skewed_df = large.range(40_000, numPartitions=8).withColumn(
        "key", F.greatest("id", F.lit(30_000))
    )
    joined_df = join_splittable(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert max_partition_rows(joined_df) < 10_000


def test_blocked_window_redistributes_skewed_group_from_single_partition(large):
    skewed_df = (
        large.range(40_000)
        .withColumn("key", F.greatest("id", F.lit(30_000)))
        .repartition("key")
    )
    window = BlockedWindow(["key"], ["id"], F.shiftright("id", 8))
    assert max_partition_rows(window.with_previous(skewed_df, "id")) < 10_000
    assert (
        max_partition_rows(
            window.running(skewed_df.withColumn("total", F.lit(1)), total=F.sum)
        )
        < 10_000
    )
