"""Boundary-case tests for the analyses, using small inputs and hand-computed expected results."""

import json
from datetime import date

import pytest

from tests.tables import (
    parse_utc,
    to_envelope_jsonl,
    issue,
    pull_request,
    raw_rows,
    collect_sorted_rows,
    write_tables,
)
from trackerlake.queries import audits, bugs, contributors, curation, metrics, relations


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on records from a single sync, plus any additional tables."""

    def run_query(query, issues=(), prs=(), **tables):
        tables = {"raw_issues": raw_rows(issues), "raw_prs": raw_rows(prs), **tables}
        return collect_sorted_rows(query(spark, write_tables(tmp_path, **tables)))

    return run_query


def iso_timestamp(time: str) -> str:
    """Format a time in 2025, such as "03-04 09:00", in the tracker's ISO 8601 format."""
    return f"{utc_datetime(time).isoformat()}Z"


def utc_datetime(time: str):
    return parse_utc(f"2025-{time}")


def make_raw_rows(sync_id: int, time: str, *records) -> list[tuple]:
    return [
        (sync_id, line_no, "a/x", utc_datetime(time), json.dumps(record))
        for line_no, record in enumerate(records, 1)
    ]


def make_user(login: str) -> dict:
    return {"login": login}


def test_known_backlog_ignores_closure_landed_exactly_at_monday_cutoff(run):
    created = issue(
        1, created_at=iso_timestamp("06-09"), updated_at=iso_timestamp("06-09")
    )
    closed = created | {
        "closed_at": iso_timestamp("06-17"),
        "updated_at": iso_timestamp("06-17"),
    }
    assert run(
        metrics.backlog_as_known,
        raw_issues=make_raw_rows(1, "06-10", created)
        + make_raw_rows(2, "06-23", closed),
    ) == [
        (date(2025, 6, 9), "a/x", 0, 1, 1),
        (date(2025, 6, 16), "a/x", 1, 1, 0),
        (date(2025, 6, 23), "a/x", 1, 0, -1),
    ]


def test_survival_includes_open_issues_in_risk_set(run):
    intervals = [
        ("06-01", "06-02 23:59"),
        ("06-01", "06-04"),
        ("06-28", "06-30"),
        ("06-01", None),
        ("06-05", "06-04"),
    ]
    issues = [
        issue(n, created_at=iso_timestamp(start), closed_at=end and iso_timestamp(end))
        for n, (start, end) in enumerate(intervals)
    ]
    assert run(metrics.issue_survival, issues) == [
        ("a/x", False, 1, 4, 1, 0.75),
        ("a/x", False, 3, 2, 1, 0.375),
    ]


def test_adjacent_pr_intervals_do_not_overlap(run):
    prs = [
        pull_request(
            1,
            created_at=iso_timestamp("03-01"),
            merged_at=iso_timestamp("03-02"),
            closed_at=iso_timestamp("03-09"),
        ),
        pull_request(
            2, created_at=iso_timestamp("03-02"), closed_at=iso_timestamp("03-04")
        ),
        pull_request(3, created_at=iso_timestamp("03-03")),
        pull_request(4, created_at=iso_timestamp("03-04")),
        pull_request(
            5, created_at=iso_timestamp("03-03"), closed_at=iso_timestamp("03-03")
        ),
    ]
    assert run(metrics.peak_open_prs, prs=prs) == [("a/x", 4, 2, utc_datetime("03-03"))]


def test_merge_lookback_window_includes_both_bounds(run):
    merge_times = ["03-02 23:59:59", "03-03", "03-10", "03-10", "03-10 00:00:01"]
    prs = [
        pull_request(n, merged_at=iso_timestamp(time))
        for n, time in enumerate(merge_times)
    ]
    issues = [
        issue(n, repo, ["bug"], created_at=iso_timestamp("03-10"))
        for n, repo in enumerate(["a/x", "a/y"])
    ]
    assert run(relations.bugs_after_merge, issues, prs) == [
        (0, "a/x", 3, 3, 0),
        (1, "a/y", 0, None, None),
    ]


def test_lead_time_uses_first_merge_at_or_after_issue_creation(run):
    intervals = [
        ("03-01", "03-03 08:59"),
        ("03-03 07:30", "03-04 09:59"),
        ("03-03 10:00", "03-05"),
    ]
    prs = [
        pull_request(
            n,
            body="fixes #1",
            created_at=iso_timestamp(start),
            merged_at=iso_timestamp(end),
        )
        for n, (start, end) in enumerate(intervals, 7)
    ]
    assert run(relations.issue_lead_times, [issue(1)], prs) == [
        (1, "a/x", 2, 8, 24, -1, 26)
    ]


def test_label_lift_includes_unlabelled_issues_and_deduplicates_labels(run):
    label_lists = [
        ["bug", "ui", "ui"],
        ["ui", "bug", "debug"],
        ["bug", "docs"],
        ["bug"],
        ["ui"],
        [],
        [],
        [],
        [],
    ]
    issues = [issue(n, labels=labels) for n, labels in enumerate(label_lists)]
    assert run(bugs.label_pairs, issues) == [("a/x", "bug", "ui", 2, 0.5, 1.5)]


def test_sync_coverage_merges_adjacent_intervals_and_ignores_invalid_requests(run):
    sync_windows = [
        (None, "03-08"),
        ("2025-03-08", "03-09 10:30"),
        ("2025-3-1", "03-15"),
        ("", "03-18 06:00"),
    ]
    requests = [
        (n, "a/x", since, utc_datetime(time))
        for n, (since, time) in enumerate(sync_windows)
    ]
    assert run(audits.sync_coverage_gaps, sync_requests=requests) == [
        ("a/x", utc_datetime("03-09 10:30"), utc_datetime("03-11"), 37)
    ]


def test_concentration_80_percent_threshold_is_inclusive_and_ties_sort_uppercase_first(
    run,
):
    prs = [
        pull_request(n, user=make_user(login), merged_at=iso_timestamp("03-05"))
        for n, login in enumerate("aaaaBBBBcd")
    ]
    assert run(contributors.contributor_concentration, prs=prs) == [
        ("a/x", 10, 4, "B", 0.4, 2, 2)
    ]


def test_load_audit_reports_surplus_rows_from_duplicate_load(run):
    rows = make_raw_rows(1, "03-10", issue(1), issue(1))
    assert run(audits.load_audit, raw_issues=rows + rows[:1], raw_prs=rows) == [
        (1, "issues", 2, 3, 1)
    ]


def test_sync_lag_uses_first_landing_time_and_includes_old_updates(run):
    update_times = [
        "2024-12-31T00:00:00Z",
        iso_timestamp("01-01 22:30"),
        iso_timestamp("01-02 00:00:01"),
    ]
    first_sync = make_raw_rows(
        1, "01-02", *(issue(n, updated_at=time) for n, time in enumerate(update_times))
    )
    second_sync = make_raw_rows(2, "01-09", issue(1, updated_at=update_times[1]))
    assert run(audits.sync_lag, raw_issues=first_sync + second_sync) == [
        ("a/x", 2, 1, 48, 48)
    ]


def test_reverted_repo_rename_is_ignored(run):
    syncs = [
        ("03-01", "a/old", "a/old"),
        ("03-02", "a/new", "a/new"),
        ("03-03", "a/new", "a/old"),
    ]
    rows = [
        row
        for n, (time, repo1, repo2) in enumerate(syncs)
        for row in make_raw_rows(n, time, issue(1, repo1), issue(2, repo2))
    ]
    assert run(audits.repo_renames, raw_issues=rows) == [
        ("a/old", "a/new", 1, utc_datetime("03-03"))
    ]


def test_capitalised_bug_label_counts_as_missed_only_without_lowercase_label(run):
    matched_issue = issue(3, labels=["Bug", "bug"])
    issues = [
        issue(1, labels=["Bug", "Bug"]),
        issue(2, labels=["Bug"], state="closed"),
        matched_issue,
    ]
    assert run(bugs.missed_bug_labels, issues) == [("a/x", "Bug", 2, 1)]


def test_open_issue_with_invalid_created_at_counts_as_fixed(run):
    issues = [
        issue(1, created_at="unknown"),
        issue(2, created_at=iso_timestamp("03-06")),
        issue(3, state="closed"),
    ]
    fix_pr = pull_request(
        9, body="Fixes #1, fixes #2, fixes #3", merged_at=iso_timestamp("03-05")
    )
    assert run(relations.fixed_but_open, issues, [fix_pr]) == [
        (1, "a/x", 1, 9, utc_datetime("03-05"))
    ]


def test_pr_backlog_prefers_merged_at_over_later_closed_at(run):
    prs = [
        pull_request(
            1,
            created_at=iso_timestamp("06-27"),
            merged_at=iso_timestamp("06-28 10:00"),
            closed_at=iso_timestamp("06-29"),
        ),
        pull_request(
            2,
            created_at=iso_timestamp("06-27 00:00:01"),
            closed_at=iso_timestamp("06-30 23:59"),
        ),
        pull_request(
            3, created_at=iso_timestamp("06-30"), merged_at=iso_timestamp("06-29")
        ),
    ]
    backlog = run(metrics.daily_pr_backlog, prs=prs)
    last_days = [(2, 0, 0, 1), (0, 1, 0, 1), (0, 1, 0, 1), (1, 0, 1, 0)]
    assert [row[2:] for row in backlog] == [(0, 0, 0, 0)] * 177 + last_days


def test_milestone_days_to_completion_are_rounded_up(run):
    close_times = [
        iso_timestamp("05-30 23:59"),
        *[iso_timestamp("05-31")] * 7,
        iso_timestamp("06-30"),
        None,
    ]
    issues = [
        issue(n, closed_at=time, milestone={"number": 1, "title": f"v{n}"})
        for n, time in enumerate(close_times)
    ]
    issues += [
        issue(20, labels=["bug"], milestone={"number": "2"}),
        issue(21, milestone={"number": 2.5}),
    ]
    assert run(metrics.milestone_progress, issues) == [
        ("a/x", 1, "v9", 10, 2, 0, 0.8, 7, 9),
        ("a/x", 2, None, 1, 1, 1, 0.0, 0, None),
    ]


def test_time_to_assignment_is_bounded_by_snapshots(run):
    snapshots = [
        (1, "03-05", "bo"),
        (1, "03-04 09:59", "ada"),
        (1, "03-03 12:00", None),
    ]
    snapshots += [(2, "03-04", None), (3, "03-04", "c")]
    issues = [
        issue(n, updated_at=iso_timestamp(time), assignee=login and make_user(login))
        for n, time, login in snapshots
    ]
    assert [row[3:] for row in run(curation.time_to_assignment, issues)] == [
        ("ada", utc_datetime("03-04 09:59"), 3, 24),
        (None, None, 15, None),
        ("c", utc_datetime("03-04"), 0, 15),
    ]


def test_partial_load_is_flagged_only_if_repo_previously_had_prs(run):
    requests = [
        (n, "a/x", "never" if n == 7 else None, utc_datetime(f"03-0{n}"))
        for n in range(1, 8)
    ]
    files = [
        (4, "issues", "a/x", "tag", utc_datetime("03-04"), ""),
        (4, "prs", "a/x", "tag", utc_datetime("03-04"), to_envelope_jsonl([{}]) + "x"),
    ]
    outcomes = run(
        audits.sync_outcomes,
        sync_requests=requests,
        raw_issues=[row for n in (1, 2, 3) for row in make_raw_rows(n, "03-10", None)],
        raw_prs=make_raw_rows(2, "03-10", None),
        landing_files=files,
        issue_pages=[
            (5, 1, 1, utc_datetime("03-05"), 403, "slow down"),
            (5, 1, 2, utc_datetime("03-05"), 200, "[]"),
        ],
        pr_pages=[(5, 1, 1, utc_datetime("03-05"), None, None)],
    )
    assert [row[2:] for row in outcomes] == [
        ("loaded", "no_trace", False),
        ("loaded", "loaded", False),
        ("loaded", "no_trace", True),
        ("landed", "rejected", False),
        ("fetched", "fetch_failed", False),
        ("no_trace", "no_trace", False),
        ("bad_request", "bad_request", False),
    ]


def test_missing_pr_is_reported_per_occurrence_and_empty_syncs_are_ignored(run):
    listings = {1: [1, 2], 2: [1], 3: [], 4: [1], 5: [1, 2], 6: [1]}
    rows = [
        row
        for n, ids in listings.items()
        for row in make_raw_rows(n, "03-10", *map(pull_request, ids))
    ]
    assert run(
        audits.vanished_prs,
        raw_prs=rows,
        sync_requests=[(n, "a/y", None, utc_datetime(f"03-0{n}")) for n in listings],
    ) == [
        (2, 2, "a/y", utc_datetime("03-02"), "open", 2, utc_datetime("03-05")),
        (6, 2, "a/y", utc_datetime("03-06"), "open", 1, None),
    ]


def test_retention_combines_issues_and_prs_by_utc_month(run):
    issues = [
        issue(1, user=make_user("a"), created_at=iso_timestamp("01-31 23:59")),
        issue(2, user=make_user("A"), created_at=iso_timestamp("01-01")),
    ]
    prs = [
        pull_request(n, user=make_user("a"), created_at=iso_timestamp(time))
        for n, time in enumerate(["03-01", "03-02", "07-01"])
    ]
    january = date(2025, 1, 1)
    assert run(contributors.contributor_retention, issues, prs) == [
        (january, 0, 2, 2, 1),
        (january, 2, 2, 1, 0.5),
    ]


def test_closure_at_monday_midnight_counts_in_next_week(run):
    close_times = [
        iso_timestamp("06-22 23:59"),
        iso_timestamp("06-23"),
        iso_timestamp("06-30"),
        iso_timestamp("06-01"),
    ]
    issues = [
        issue(n, created_at=iso_timestamp("06-16"), closed_at=time)
        for n, time in enumerate(close_times)
    ]
    curve = run(metrics.cohort_closure_curve, issues)
    assert curve == [
        (date(2025, 6, 16), 0, 4, 2, 0.5),
        (date(2025, 6, 16), 1, 4, 3, 0.75),
    ]


def test_label_changes_use_event_time_not_arrival_order(run):
    issues = [
        issue(1, labels=["b", "c"], updated_at=iso_timestamp("03-06")),
        issue(1, labels=["b", "a"], updated_at=iso_timestamp("03-05")),
    ]
    assert run(curation.label_changes, issues) == [
        (1, utc_datetime("03-06"), "a", "removed", utc_datetime("03-05"), "a/x"),
        (1, utc_datetime("03-06"), "c", "added", utc_datetime("03-05"), "a/x"),
    ]


def test_issues_and_prs_share_number_sequence(run):
    gaps = run(
        audits.missing_numbers, [issue(3), issue(10**12), issue(0)], [pull_request(4)]
    )
    assert gaps == [("a/x", 1, 2, 2), ("a/x", 5, 10**12 - 1, 10**12 - 5)]


def test_detects_spike_at_exactly_five_times_mean(run):
    days = ["03-01"] * 18 + ["03-31"] * 3 + ["05-01"] * 2
    spikes = run(
        bugs.bug_spikes,
        [
            issue(n, labels=["bug"], created_at=iso_timestamp(day))
            for n, day in enumerate(days)
        ],
    )
    assert spikes == [
        ("a/x", date(2025, 3, 1), 18, 0, None),
        ("a/x", date(2025, 3, 31), 3, 18, 5),
    ]


def test_future_dated_update_does_not_advance_cursor(run):
    rows = make_raw_rows(
        1,
        "06-25",
        issue(1, updated_at=iso_timestamp("06-22 23:59")),
        issue(2, updated_at=iso_timestamp("06-25 00:00:01")),
    )
    requests = [
        (1, "a/x", None, utc_datetime("06-25")),
        (2, "a/y", None, utc_datetime("06-25")),
    ]
    assert run(audits.sync_cursors, raw_issues=rows, sync_requests=requests) == [
        (
            "a/x",
            1,
            utc_datetime("06-25"),
            utc_datetime("06-22 23:59"),
            date(2025, 6, 22),
            True,
        ),
        ("a/y", 0, None, None, date(2025, 6, 23), False),
    ]


def test_pagination_is_incomplete_when_last_page_is_full(run):
    responses = [
        (1, 1, 1, 403, ""),
        (1, 1, 2, 200, "[]"),
        (2, 1, 1, 200, json.dumps([None] * 100)),
        (3, 3, 1, 200, "{}"),
    ]
    assert run(
        audits.page_audit,
        pr_pages=[
            (*response[:3], utc_datetime("03-01"), *response[3:])
            for response in responses
        ],
    ) == [
        (1, "prs", 1, 1, 0, 0, 0, True),
        (2, "prs", 1, 0, 0, 0, 100, False),
        (3, "prs", 1, 0, 1, 2, 0, False),
    ]


def test_duplicate_roots_resolves_chains_and_detects_cycles(run):
    duplicate_of = {1: 1, 2: 1, 3: 2, 4: 5, 5: 4, 6: 99}
    assert run(
        relations.duplicate_roots,
        [
            issue(n, body=f"Duplicate of #{target}")
            for n, target in duplicate_of.items()
        ],
    ) == [
        (2, "a/x", 1, 1, 1, False),
        (3, "a/x", 2, 1, 2, False),
        (4, "a/x", 5, None, None, True),
        (5, "a/x", 4, None, None, True),
    ]


def test_equal_workloads_share_a_rank(run):
    assignments = [
        ("a", iso_timestamp("07-01")),
        ("b", None),
        ("c", iso_timestamp("06-30 23:59")),
        ("c", iso_timestamp("05-30 23:59")),
    ]
    issues = [
        issue(n, labels=["bug"], assignee=make_user(login), closed_at=time)
        for n, (login, time) in enumerate(assignments)
    ]
    workloads = run(contributors.assignee_workload, issues)
    assert workloads == [
        ("a", 1, 1, 1, 1, 1),
        ("b", 1, 1, 1, 0, 1),
        ("c", 0, 0, 0, 1, 3),
    ]


def test_pr_size_bucket_boundaries(run):
    sizes = [(9, 0), (5, 5), (500, 499), (2**63 - 1, 2**63 - 1), (999, 1), (-1, 5)]
    prs = [
        pull_request(n, additions=added, deletions=deleted)
        for n, (added, deleted) in enumerate(sizes)
    ]
    counts = {row[0]: row[1] for row in run(metrics.pr_size_outcomes, prs=prs)}
    assert counts == {"xs": 1, "s": 1, "m": 1, "l": 2, "unknown": 1}


def test_pr_link_uses_first_closing_reference_to_existing_issue(run):
    fix_pr = pull_request(
        9, body="prefixes #1, closes #8, FIXES #3, resolves #2, fix #3"
    )
    assert run(relations.link_prs_to_issues, map(issue, (1, 2, 3)), [fix_pr]) == [
        (9, "a/x", 9, 3, 3, 3)
    ]


def test_detects_landing_key_collisions_across_repos(run):
    requests = [
        (2, "a/b_c", "2025-03-01", utc_datetime("03-01")),
        (1, "a_b/c", None, utc_datetime("03-01")),
        (3, "A/b_c", "", utc_datetime("03-01")),
    ]
    collisions = run(audits.landing_key_collisions, sync_requests=requests)
    assert collisions == [
        (1, "a_b/c", "a_b_c/issues/2025-03-01.jsonl", 2, utc_datetime("03-01"), True)
    ]


def test_owner_rollup_counts_distinct_authors_across_repos(run):
    issues = [issue(1, "a/x", ["bugfeature"], user=make_user("z"))]
    prs = [pull_request(2, "a/y", user=make_user("z"))]
    totals = run(metrics.owner_rollup, issues, prs)
    assert [row[1:] for row in totals] == [
        ("all", None, None, 1, 1, 1, 1, 1),
        ("owner", "a", None, 1, 1, 1, 1, 1),
        ("repo", "a", "a/x", 1, 1, 1, 0, 1),
        ("repo", "a", "a/y", 0, 0, 0, 1, 1),
    ]


def test_duplicate_inflation_counts_rows_with_null_id(run):
    closed = issue(1, closed_at=iso_timestamp("03-04"))
    inflation = run(audits.duplicate_inflation, [closed, closed, closed | {"id": None}])
    assert inflation == [("issues", "a/x", 3, 1, 3, 1, 1, 3)]


def test_pr_cycle_percentiles_are_not_interpolated(run):
    prs = [
        pull_request(
            n,
            created_at=iso_timestamp("03-01"),
            merged_at=iso_timestamp(f"03-{n + 1:02} 00:59"),
        )
        for n in range(1, 11)
    ]
    assert run(metrics.pr_cycle_percentiles, prs=prs) == [
        ("a/x", date(2025, 3, 1), 10, 5, 9, 5.5)
    ]
