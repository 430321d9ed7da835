"""Test the core metrics against hand-calculated results for twelve records."""

import json
from datetime import date

import pytest

from tests.tables import (
    parse_utc,
    issue,
    pull_request,
    create_raw_df,
    collect_sorted_rows,
)
from trackerlake.operators.backlog import daily_issue_backlog
from trackerlake.operators.cohorts import weekly_issue_cohorts
from trackerlake.operators.curate import (
    curate_issues,
    curate_pull_requests,
    parse_issues,
    parse_prs,
)
from trackerlake.operators.hotspots import bug_hotspots
from trackerlake.operators.pull_requests import compute_pr_cycle_times
from trackerlake.operators.reports import build_fleet_report
from trackerlake.operators.velocity import forecast_velocity, weekly_velocity
from trackerlake.scratch import materialize

START, AS_OF = date(2025, 1, 1), date(2025, 3, 10)


@pytest.fixture(scope="module")
def issues(spark):
    issue_specs = [
        ("a/x", ["bug"], "2025-03-03T00:00:00Z", "2025-03-05T12:00:00Z"),
        ("a/x", ["bug", "ui"], "2025-03-03T09:00:00Z", None),
        ("a/x", ["feature"], "2025-03-04T08:00:00Z", "2025-03-04T20:00:00Z"),
        ("a/x", ["Bug"], "2025-03-09T23:00:00Z", "2025-03-10T01:00:00Z"),
        ("a/x", ["bug", "debug"], "2025-01-09T00:00:00Z", "2025-02-08T00:00:00Z"),
        ("a/x", ["bug"], "2024-12-20T10:00:00Z", "2025-03-06T10:00:00Z"),
        ("a/y", [], "garbage", "2025-03-04T00:00:00Z"),
    ]
    records = [
        issue(number, repo, labels, created_at=created_at, closed_at=closed_at)
        for number, (repo, labels, created_at, closed_at) in enumerate(issue_specs, 1)
    ]
    records.append(
        issue(
            8,
            "a/y",
            ["type:bug"],
            created_at="2025-03-05T10:00:00.5Z",
            closed_at="null",
            state="open",
        )
    )
    return materialize(curate_issues(parse_issues(create_raw_df(spark, records))))


@pytest.fixture(scope="module")
def prs(spark):
    records = [
        pull_request(
            11, created_at="2025-03-03T10:59:00Z", merged_at="2025-03-03T11:01:00Z"
        ),
        pull_request(
            12, created_at="2025-03-03T00:00:00Z", merged_at="2025-03-04T12:30:00Z"
        ),
        pull_request(13, created_at="2025-03-04T00:00:00Z", merged_at=None),
        pull_request(
            14,
            "a/z",
            created_at="2025-03-05T00:00:00Z",
            merged_at="2025-03-06T00:00:00Z",
        ),
    ]
    return materialize(curate_pull_requests(parse_prs(create_raw_df(spark, records))))


def test_label_flags_use_case_sensitive_substring_match(issues):
    assert collect_sorted_rows(issues.filter("is_bug").select("issue_number")) == [
        (1,),
        (2,),
        (5,),
        (6,),
        (8,),
    ]
    assert collect_sorted_rows(issues.filter("is_feature").select("issue_number")) == [
        (3,)
    ]


def test_daily_backlog_counts(issues):
    backlog = collect_sorted_rows(daily_issue_backlog(issues, START, AS_OF))

    def format_recent_counts(repo):
        return " ".join(
            "{}/{}/{}".format(*row[2:])
            for row in backlog
            if row[1] == repo and row[0] > date(2025, 3, 1)
        )

    assert len(backlog) == 2 * 69
    assert (
        format_recent_counts("a/x")
        == "0/0/1 2/0/2 1/1/3 0/1/2 0/1/1 0/0/1 0/0/1 1/0/1 0/1/1"
    )
    assert (
        format_recent_counts("a/y")
        == "0/0/0 0/0/0 0/1/0 1/0/0 0/0/1 0/0/1 0/0/1 0/0/1 0/0/1"
    )


def test_backlog_is_empty_when_end_date_precedes_start_date(issues):
    assert daily_issue_backlog(issues, AS_OF, START).isEmpty()


def test_velocity_lists_only_repos_with_issues(issues, prs):
    velocity = collect_sorted_rows(weekly_velocity(issues, prs, START, AS_OF))
    assert len(velocity) == 2 * 11
    assert [row for row in velocity if any(row[2:])] == [
        (date(2025, 2, 3), "a/x", 1, 0),
        (date(2025, 3, 3), "a/x", 3, 2),
        (date(2025, 3, 3), "a/y", 1, 0),
        (date(2025, 3, 10), "a/x", 1, 0),
    ]


def test_forecast_extrapolates_linear_trend_from_two_weeks(issues, prs):
    forecast = collect_sorted_rows(
        forecast_velocity(issues, prs, AS_OF, history_weeks=2, forecast_weeks=2)
    )
    assert forecast[:2] == [
        ("a/x", date(2025, 3, 10), 6.0, 4.0),
        ("a/x", date(2025, 3, 17), 9.0, 6.0),
    ]


def test_weekly_issue_cohorts(issues):
    expected = [
        (parse_utc("2024-12-16"), 0, 0),
        (parse_utc("2025-01-06"), 0, 0),
        (parse_utc("2025-03-03"), 2, 2),
    ]
    assert collect_sorted_rows(weekly_issue_cohorts(issues)) == expected


def test_cycle_times_truncate_to_whole_hours(prs):
    assert collect_sorted_rows(
        compute_pr_cycle_times(prs).select("pr_number", "cycle_days")
    ) == [(11, 0.0), (12, 1.5), (14, 1.0)]


def test_hotspot_cutoffs_are_inclusive(issues):
    expected = [
        ("a/x", "bug", 2, 2, 2),
        ("a/x", "debug", 0, 1, 30),
        ("a/y", "type:bug", 1, 0, None),
    ]
    assert collect_sorted_rows(bug_hotspots(issues, AS_OF)) == expected


def test_hotspots_support_custom_windows_and_keywords(issues):
    assert collect_sorted_rows(
        bug_hotspots(issues, AS_OF, lookback_days=90, window_days=4)
    )[0] == ("a/x", "bug", 0, 1, 30)
    assert collect_sorted_rows(bug_hotspots(issues, AS_OF, keyword="Bug")) == [
        ("a/x", "Bug", 1, 1, 0)
    ]


def test_report_contains_previous_week_velocity_and_top_hotspots(issues, prs):
    report_df = build_fleet_report(
        weekly_velocity(issues, prs, START, AS_OF),
        bug_hotspots(issues, AS_OF),
        AS_OF,
        top=2,
    )
    assert json.loads(report_df.first().json_report) == {
        "weekly_velocity": [
            {
                "week_start": "2025-03-03",
                "repo": "a/x",
                "issues_closed": 3,
                "prs_merged": 2,
            },
            {
                "week_start": "2025-03-03",
                "repo": "a/y",
                "issues_closed": 1,
                "prs_merged": 0,
            },
        ],
        "bug_hotspots": [
            {
                "repo": "a/x",
                "label": "bug",
                "opened_30d": 2,
                "closed_30d": 2,
                "median_close_days": 2,
            },
            {
                "repo": "a/y",
                "label": "type:bug",
                "opened_30d": 1,
                "closed_30d": 0,
                "median_close_days": None,
            },
        ],
    }


def test_report_sections_are_null_when_no_rows_match(issues):
    later_date = date(2026, 1, 5)
    report_df = build_fleet_report(
        weekly_issue_cohorts(issues), bug_hotspots(issues, later_date), later_date
    )
    assert collect_sorted_rows(report_df) == [
        ('{"weekly_velocity":null,"bug_hotspots":null}',)
    ]
