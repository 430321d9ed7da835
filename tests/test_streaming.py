"""Tests that streams match their batch results despite out-of-order delivery, duplicates and restarts."""

import random

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.tables import (
    assert_same_rows,
    parse_utc,
    to_envelope_jsonl,
    create_df,
    issue,
    pull_request,
    raw_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from trackerlake.operators.versions import current_issues
from trackerlake.queries import ingestion, streams
from trackerlake.queries.plain_sql import load_statements, load_ground_truth_sql
from trackerlake.schemas import ISSUES, REQUESTS_SCHEMA
from trackerlake.sources.landing import stream_flat_landing
from trackerlake.sources.raw import RawTables
from trackerlake.streaming.ingest import ingest_files

# The last table each stream writes. A failure during that write leaves its other tables one batch ahead.
FINAL_TABLE_BY_STREAM = {
    streams.ingest_incremental: "ledger",
    streams.stream_fetch_health: "fetch_health",
    streams.stream_current_issues: "repo_counts",
    streams.stream_weekly_velocity: "weekly_velocity",
    streams.stream_bug_windows: "bug_alerts",
    streams.stream_reopened_issues: "reopened_issues",
    streams.stream_fix_links: "fix_links",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the input tables, run a stream until it has caught up, and return its result."""
    return lambda stream, **tables: stream(
        spark, write_tables(tmp_path / "in", **tables), str(tmp_path / "out")
    )


@pytest.fixture
def after_a_rough_ride(deliver, stopped_while_writing):
    """Return a stream's result after shuffled, overlapping batches of edge-case rows and an interrupted write."""

    def run(stream, table):
        shuffled = {
            name: random.Random(2).sample(rows, len(rows))
            for name, rows in generate_edge_case_tables().items()
        }
        deliver(
            stream, **{name: rows[: len(rows) // 2] for name, rows in shuffled.items()}
        )
        with stopped_while_writing(table):
            deliver(
                stream,
                **{name: rows[len(rows) // 3 :] for name, rows in shuffled.items()},
            )
        return deliver(stream, **{name: rows[::5] for name, rows in shuffled.items()})

    return run


@pytest.mark.parametrize("stream", FINAL_TABLE_BY_STREAM)
def test_stream_matches_batch_result(after_a_rough_ride, awkward_dir, stream):
    expected = run_sql(awkward_dir, load_statements()[stream.__name__])
    assert_same_rows(
        after_a_rough_ride(stream, FINAL_TABLE_BY_STREAM[stream]), expected
    )


def test_merge_feed_emits_exactly_one_source_row_per_merge(
    after_a_rough_ride, awkward_dir
):
    merges = collect_sorted_rows(
        run_sql(awkward_dir, load_ground_truth_sql("merge_sightings"))
    )
    feed = collect_sorted_rows(
        after_a_rough_ride(streams.stream_merge_feed, "merge_feed")
    )
    assert set(feed) <= set(merges)
    assert [row[:2] for row in feed] == sorted({row[:2] for row in merges})


def test_reopened_issue_is_removed_from_weekly_velocity(deliver):
    closed = issue(1, closed_at="2025-03-04T09:00:00Z")
    assert (
        deliver(streams.stream_weekly_velocity, raw_issues=raw_rows([closed])).count()
        == 1
    )
    assert deliver(
        streams.stream_weekly_velocity, raw_issues=raw_rows([issue(1)], sync_id=2)
    ).isEmpty()


def test_corrected_snapshot_retracts_reopen_event(deliver):
    original = issue(1, state="closed", updated_at="2025-03-03T10:00:00Z")
    assert (
        deliver(
            streams.stream_reopened_issues, raw_issues=raw_rows([issue(1), original])
        ).count()
        == 1
    )
    corrected = original | {"state": "open"}
    assert deliver(
        streams.stream_reopened_issues, raw_issues=raw_rows([corrected], sync_id=2)
    ).isEmpty()


def test_repo_rename_does_not_duplicate_fix_links(deliver):
    def make_fix_tables(repo):
        fix_pr = pull_request(
            2, repo, body="Fixes #1", merged_at="2025-05-02T09:00:00Z"
        )
        return {"raw_issues": raw_rows([issue(1, repo)]), "raw_prs": raw_rows([fix_pr])}

    deliver(streams.stream_fix_links, **make_fix_tables("a/old"))
    links_df = deliver(streams.stream_fix_links, **make_fix_tables("a/new"))
    assert collect_sorted_rows(links_df.select("issue_id", "pr_id", "lead_hours")) == [
        (1, 2, 1440)
    ]


def test_small_batch_avoids_full_table_scan(
    spark, tmp_path, deliver, bytes_read, scratch_tables
):
    payload = F.to_json(
        F.struct("id", F.sha2(F.col("id").cast("string"), 512).alias("title"))
    )
    history_df = (
        spark.range(400_000)
        .select("id", F.lit(1), payload)
        .toDF("sync_id", "line_no", "payload")
    )
    history_df.write.parquet(str(tmp_path / "in/raw_issues.parquet"))
    deliver(streams.stream_current_issues)
    stored_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("out/live_issues/**/*.parquet")
    )

    new_rows = raw_rows([issue(5), issue(399_000), issue(500_000)], sync_id=500_000)
    assert (
        bytes_read(lambda: deliver(streams.stream_current_issues, raw_issues=new_rows))
        < stored_bytes / 5
    )
    assert collect_sorted_rows(
        deliver(streams.stream_current_issues).select("repo", "issues")
    ) == [(None, 399_998), ("a/x", 3)]
    assert scratch_tables() == 0


def test_stream_reads_only_committed_sync_batches_from_shared_root(
    spark, tmp_path, awkward_dir, stopped_while_writing
):
    root = str(tmp_path)
    ingestion.sync_repos(spark, awkward_dir, root)
    with stopped_while_writing("ledger"):
        ingestion.replay_landing(spark, awkward_dir, str(tmp_path / "unfinished"))
    (tmp_path / "unfinished/raw_issues/batch=1").rename(tmp_path / "raw_issues/batch=2")

    expected_df = (
        current_issues(RawTables(spark, root).read(ISSUES), "repo")
        .groupBy("repo")
        .count()
    )
    assert_same_rows(
        streams.stream_current_issues(spark, root, root).select("repo", "issues"),
        expected_df,
    )


def test_ingests_jsonl_directory_incrementally(spark, tmp_path):
    requests_df = create_df(
        spark,
        REQUESTS_SCHEMA,
        [(n, f"a/{n}", None, parse_utc("2025-03-10")) for n in (1, 2)],
    )
    for n in (1, 2, 2):
        (tmp_path / f"flat/a_{n}/issues").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"flat/a_{n}/issues/2025-03-10.jsonl").write_text(
            to_envelope_jsonl([issue(n)] * 2)
        )
        raw = ingest_files(
            stream_flat_landing(str(tmp_path / "flat"), requests_df),
            str(tmp_path / "lake"),
        )
    assert collect_sorted_rows(raw.read(ISSUES).select("sync_id", "line_no")) == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]


def test_sync_to_status_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, awkward_dir, stopped_while_writing
):
    with stopped_while_writing("index"):
        streams.stream_sync_to_status(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        status_df = streams.stream_sync_to_status(
            spark, awkward_dir, str(tmp_path), deliveries_end=()
        )
        assert_same_rows(
            status_df, run_sql(awkward_dir, load_statements()["stream_sync_to_status"])
        )
