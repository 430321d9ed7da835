"""Test that sketch estimates stay within their error bounds on inputs large enough to force approximation."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.tables import assert_same_rows, collect_sorted_rows, run_sql
from trackerlake.functions.times import midnight
from trackerlake.operators import sketches
from trackerlake.queries import bugs, contributors, metrics
from trackerlake.queries.plain_sql import load_ground_truth_sql

START = date(2025, 1, 1)


def test_quantile_rank_error_is_within_half_a_percent(spark):
    n = 100_000
    hours = F.col("id") * 7919 % n + 1
    issues_df = spark.range(n, numPartitions=7).select(
        F.lit(["bug", "bug"]).alias("labels"),
        F.timestamp_seconds(F.lit(0)).alias("created_at"),
        F.timestamp_seconds(hours * 3600).alias("closed_at"),
    )
    expected_quantiles = [
        pytest.approx(math.ceil(p * n), abs=n / 200) for p in (0.5, 0.9, 0.99)
    ]
    assert collect_sorted_rows(sketches.approx_close_time_quantiles(issues_df)) == [
        ("bug", n, *expected_quantiles)
    ]


def test_quantiles_of_small_groups_are_exact(spark, awkward_dir):
    expected = [
        (
            label,
            len(hours),
            *(
                hours[math.ceil(percentile * len(hours) / 100) - 1]
                for percentile in (50, 90, 99)
            ),
        )
        for label, hours in collect_sorted_rows(
            run_sql(awkward_dir, load_ground_truth_sql("close_hours_by_label"))
        )
    ]
    assert (
        collect_sorted_rows(metrics.approx_close_time_quantiles(spark, awkward_dir))
        == expected
    )


def test_active_author_counts_are_within_five_percent_and_zero_for_empty_windows(spark):
    day_offset = (F.col("id") % 10).cast("int")
    activity_df = spark.range(200_000).select(
        F.col("id").cast("string").alias("author"),
        midnight(F.date_add(F.lit(START), day_offset)).alias("created_at"),
    )

    def get_expected_count(offset, window_days):
        return pytest.approx(
            20_000 * sum(0 <= offset - lag < 10 for lag in range(window_days)),
            rel=0.05,
            abs=0,
        )

    counts_df = sketches.approx_active_authors(
        activity_df.union(activity_df), START, START + timedelta(44)
    )
    assert collect_sorted_rows(counts_df) == [
        (
            START + timedelta(offset),
            get_expected_count(offset, 7),
            get_expected_count(offset, 30),
        )
        for offset in range(45)
    ]


def test_active_author_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    expected = run_sql(awkward_dir, load_ground_truth_sql("exact_active_authors"))
    assert_same_rows(contributors.approx_active_authors(spark, awkward_dir), expected)


def test_frequent_labels_are_detected_in_long_tail_distribution(spark):
    n = 200_000
    bucket = F.col("id") % 1000
    label = (
        F.when(bucket < 300, "hot")
        .when(bucket < 305, "just enough")
        .when(bucket < 308, "too rare")
    )
    issues_df = spark.range(n, numPartitions=5).select(
        F.array_repeat(label.otherwise(F.hex("id")), 2).alias("labels")
    )
    assert collect_sorted_rows(sketches.approx_frequent_labels(issues_df)) == [
        ("hot", pytest.approx(0.3 * n, abs=n / 1000), n),
        ("just enough", pytest.approx(0.005 * n, abs=n / 1000), n),
    ]


def test_label_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    expected = run_sql(awkward_dir, load_ground_truth_sql("exact_frequent_labels"))
    assert_same_rows(bugs.approx_frequent_labels(spark, awkward_dir), expected)
