"""Tests that incremental upserts match a full rebuild, including after an interrupted write."""

from datetime import date

import pytest

from tests.tables import (
    assert_same_rows,
    issue,
    pull_request,
    create_raw_df,
    collect_sorted_rows,
)
from trackerlake.operators.backlog import BACKLOG_FIELDS, daily_issue_backlog
from trackerlake.operators.history import build_issue_history
from trackerlake.operators.versions import (
    deduplicate_raw,
    current_issues,
    current_prs,
    parse_issue_versions,
)
from trackerlake.plans.upsert import CurrentIssues, CurrentPullRequests, StoredBacklog
from trackerlake.queries import curation
from trackerlake.sources.inputs import read_input

EARLIER = "2025-03-01T00:00:00Z"
LATER = "2025-03-08T00:00:00Z"


def test_issues_are_never_overwritten_by_older_versions(
    spark, tmp_path, stopped_while_writing
):
    target = CurrentIssues(spark, str(tmp_path / "issues"))
    target.upsert(
        create_raw_df(spark, [issue(1, closed_at=EARLIER), issue(2), issue(3)])
    )
    batch_df = create_raw_df(
        spark,
        [
            issue(1, updated_at=LATER),
            issue(2, state="closed", updated_at=None),
            issue("4"),
        ],
        2,
    )

    with stopped_while_writing("issues"):
        target.upsert(batch_df)
    assert collect_sorted_rows(target.table.read().select("issue_id", "state")) == [
        (1, "closed"),
        (2, "open"),
        (3, "open"),
    ]

    assert collect_sorted_rows(target.upsert(batch_df)) == [
        (1, "updated"),
        (2, "stale"),
        (4, "inserted"),
    ]
    assert collect_sorted_rows(target.upsert(batch_df)) == [
        (1, "stale"),
        (2, "stale"),
        (4, "stale"),
    ]
    final_df = target.table.read().select("issue_id", "state", "closed_at")
    assert collect_sorted_rows(final_df) == [(n, "open", None) for n in (1, 2, 3, 4)]


def test_pr_upsert_reports_changes_only_for_newer_versions(spark, tmp_path):
    target = CurrentPullRequests(spark, str(tmp_path))
    target.upsert(create_raw_df(spark, [pull_request(1), pull_request(2)]))
    batch_df = create_raw_df(
        spark,
        [
            pull_request(1, state="closed"),
            pull_request(2, state="closed", updated_at=LATER),
        ],
        2,
    )
    changes_df = target.upsert(batch_df).select(
        "pr_id", "action", "old_state", "new_state"
    )
    assert collect_sorted_rows(changes_df) == [(2, "updated", "open", "closed")]
    assert target.upsert(batch_df).isEmpty()


@pytest.mark.parametrize("table", ["daily_issue_backlog", "backlog_issues"])
def test_incremental_backlog_refresh_matches_full_rebuild(
    spark, tmp_path, stopped_while_writing, table
):
    start, as_of = date(2025, 3, 1), date(2025, 3, 12)
    history_df = create_raw_df(
        spark,
        [
            issue(1),
            issue(2, "a/old"),
            issue(3, "a/idle", closed_at="2025-03-11T10:00:00Z"),
        ],
    )
    batch_df = create_raw_df(
        spark, [issue(1, closed_at="2025-03-05T10:00:00Z"), issue(2, "a/new")], 2
    )
    target = StoredBacklog(spark, str(tmp_path), start)
    target.refresh(history_df, date(2025, 3, 10))

    with stopped_while_writing(table):
        target.refresh(batch_df, as_of)
    target.refresh(batch_df, as_of)

    rebuilt_df = daily_issue_backlog(
        current_issues(history_df.union(batch_df), *BACKLOG_FIELDS), start, as_of
    )
    assert_same_rows(target.backlog.read(), rebuilt_df)
    assert target.refresh(batch_df, as_of).isEmpty()
    with pytest.raises(ValueError, match="cannot go back"):
        target.refresh(batch_df, start)


def test_upserted_rows_persist_without_raw_history(
    spark, tmp_path, awkward_dir, empty_dir
):
    first_df = curation.upsert_issues(spark, awkward_dir, str(tmp_path))
    second_df = curation.upsert_issues(spark, empty_dir, str(tmp_path))
    assert collect_sorted_rows(second_df.select("action").distinct()) == [
        ("untouched",)
    ]
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))


def test_deduplication_accounts_for_all_rows_and_preserves_current_versions(
    spark, awkward_dir
):
    raw_df = read_input(spark, awkward_dir, "raw_prs")
    deduped_df = deduplicate_raw(raw_df)
    assert (
        deduped_df.count()
        < deduped_df.groupBy().sum("copies").first()[0]
        == raw_df.count()
    )
    assert_same_rows(
        *(current_prs(df, "repo", "title", "updated_at") for df in (deduped_df, raw_df))
    )


def test_history_is_unchanged_when_issue_exceeds_rows_per_task(spark, awkward_dir):
    versions_df = parse_issue_versions(
        read_input(spark, awkward_dir, "raw_issues"), "state", "assignee", "labels"
    )
    assert_same_rows(
        build_issue_history(versions_df, rows_per_task=5),
        build_issue_history(versions_df),
    )
