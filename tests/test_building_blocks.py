"""Test the skew-safe operators against brute-force implementations on generated data."""

import math
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.tables import create_df, collect_sorted_rows
from trackerlake.operators.calendar import Calendar, sum_over_spans
from trackerlake.operators.joins import join_null_safe
from trackerlake.operators.ordered import BlockedWindow
from trackerlake.operators.quantiles import compute_exact_quantiles

property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)
groups = st.sampled_from([None, "a", "b"])
days = st.none() | st.dates(date(2025, 2, 20), date(2025, 4, 10))
values = st.none() | st.integers(-5, 5)
fraction_strategy = st.fractions(Fraction(1, 10), 1, max_denominator=10)


def sequence_strategy(key_strategy):
    row_strategy = st.tuples(key_strategy, st.integers(-20, 20), values)
    return st.lists(
        row_strategy, min_size=20, max_size=50, unique_by=lambda row: row[:2]
    )


def make_blocked_window() -> BlockedWindow:
    return BlockedWindow(["key"], ["place"], F.shiftright("place", 2))


@property_test_settings
@given(sequence_strategy(groups))
def test_lag_and_lead_cross_block_boundaries(spark, rows):
    def find_neighbour(key, position, agg_func, direction):
        return agg_func(
            (
                other
                for k, other, _ in rows
                if k == key and (other - position) * direction > 0
            ),
            default=None,
        )

    df = create_df(spark, "key string, place int, value int", rows)
    actual_df = make_blocked_window().with_next(
        make_blocked_window().with_previous(df, "place"), "place"
    )
    expected = [
        (
            key,
            position,
            find_neighbour(key, position, max, -1),
            find_neighbour(key, position, min, 1),
        )
        for key, position, _ in rows
    ]
    assert Counter(
        collect_sorted_rows(
            actual_df.select("key", "place", "previous.place", "next.place")
        )
    ) == Counter(expected)


@property_test_settings
@given(sequence_strategy(st.sampled_from(["a", "b"])))
def test_running_aggregates_cross_block_boundaries(spark, rows):
    def compute_running_aggregates(key, position):
        frame_values = [
            value
            for k, other, value in rows
            if k == key and other <= position and value is not None
        ]
        return (
            (sum(frame_values), min(frame_values), max(frame_values))
            if frame_values
            else (None, None, None)
        )

    df = create_df(spark, "key string, place int, total int", rows)
    df = df.withColumns({"low": F.col("total"), "high": F.col("total")})
    actual_df = make_blocked_window().running(df, total=F.sum, low=F.min, high=F.max)
    assert collect_sorted_rows(actual_df) == sorted(
        (key, position, *compute_running_aggregates(key, position))
        for key, position, _ in rows
    )


def test_blocks_are_used_only_for_large_groups(spark):
    df = create_df(
        spark, "key string, place int", [("a", 1), ("a", 2), ("a", 3), ("b", 1)]
    )
    assert make_blocked_window().fitted_to(df, rows_per_task=3).block is None
    assert make_blocked_window().fitted_to(df, rows_per_task=2).block is not None


@property_test_settings
@given(
    st.lists(
        st.tuples(groups, days, days, st.integers(1, 3)), min_size=20, max_size=40
    ),
    st.sampled_from([1, 7]),
)
def test_spans_are_counted_on_every_day_they_cover(spark, spans, step):
    calendar = Calendar(date(2025, 3, 3), date(2025, 3, 31), step)
    expected = Counter()
    for day in calendar.dates():
        for key, start, stop, weight in spans:
            if start and start <= day < (stop or date.max):
                expected[day, key] += weight

    df = create_df(spark, "key string, start date, stop date, weight int", spans)
    actual_df = sum_over_spans(df, ["key"], calendar, ["weight"])
    assert {
        (day, key): weight for day, key, weight in collect_sorted_rows(actual_df)
    } == expected


@given(st.dates(date(2020, 1, 1), date(2030, 1, 1)), st.integers(-3, 40))
def test_weekly_calendar_lists_mondays_in_date_range(start, offset_days):
    daily_calendar = Calendar(start, start + timedelta(offset_days))
    assert Calendar.mondays(start, daily_calendar.last).dates() == [
        day for day in daily_calendar.dates() if day.weekday() == 0
    ]


@property_test_settings
@given(st.lists(st.tuples(groups, values), min_size=20, max_size=60), fraction_strategy)
def test_exact_quantiles_use_nearest_rank(spark, rows, p):
    def compute_expected(key):
        sorted_values = sorted(
            value for k, value in rows if k == key and value is not None
        )
        return sum(k == key for k, _ in rows), (
            sorted_values[math.ceil(p * len(sorted_values)) - 1]
            if sorted_values
            else None
        )

    df = create_df(spark, "key string, value int", rows)
    actual_df = compute_exact_quantiles(
        df, ["key"], F.col("value"), {"q": p}, {"n": F.lit(1)}
    )
    assert {key: (n, q) for key, n, q in collect_sorted_rows(actual_df)} == {
        key: compute_expected(key) for key, _ in rows
    }


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_df(spark, "key string, a int", [(None, 1), ("left", 2)])
    right_df = create_df(spark, "key string, b int", [(None, 3), ("right", 4)])
    assert collect_sorted_rows(join_null_safe(left_df, right_df, ["key"], "full")) == [
        (None, 1, 3),
        ("left", 2, None),
        ("right", None, 4),
    ]
