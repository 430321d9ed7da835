"""Test the CLI end to end, from API pages and landing files to stored digests."""

import json

import pytest

from tests.tables import (
    assert_same_rows,
    parse_utc,
    to_envelope_jsonl,
    issue,
    pull_request,
    collect_sorted_rows,
    write_tables,
)
from trackerlake.cli import main, get_builtin_queries
from trackerlake.queries.digests import sync_to_digest
from trackerlake.sources.raw import RawTables

NOW = parse_utc("2025-03-10 06:00")


@pytest.fixture
def data_dir(tmp_path):
    closed_bug = issue(1, labels=["bug"], closed_at="2025-03-05T12:00:00Z")
    merged_pr = pull_request(2, merged_at="2025-03-05T12:00:00Z")
    return write_tables(
        tmp_path / "in",
        sync_requests=[(1, "a/x", None, NOW)],
        issue_pages=[(1, 1, 1, NOW, 200, json.dumps([closed_bug, closed_bug]))],
        landing_files=[
            (2, "prs", "a/x", "2025-03-09", NOW, to_envelope_jsonl([merged_pr]))
        ],
    )


def test_runs_end_to_end_from_pages_to_digests(spark, tmp_path, data_dir):
    root_args = ["--root", str(tmp_path / "lake")]
    table_args = [*root_args, "--namespace", "from_cli"]
    main(["sync", "--data", data_dir, *root_args])
    main(["load", "--data", data_dir, *root_args])
    main(["aggregate", *table_args])
    assert collect_sorted_rows(spark.table("from_cli.weekly_issue_cohorts")) == [
        (parse_utc("2025-03-03"), 0, 2)
    ]

    main(["refresh", *table_args, "--as-of", "2025-03-10", "--newest-only"])
    main(
        [
            "digest",
            *table_args,
            "--as-of",
            "2025-03-10",
            "--model",
            "builtins:str.upper",
        ]
    )
    main(["digest", *table_args, "--as-of", "2025-03-10", "--per-repo"])
    assert (
        '"REPO":"A/X","ISSUES_CLOSED":1,"PRS_MERGED":1'
        in (tmp_path / "lake/digests/2025-03-10.md").read_text()
    )
    assert (
        spark.read.parquet(str(tmp_path / "lake/repo_digests/2025-03-10")).first().repo
        == "a/x"
    )

    main(
        [
            "query",
            "repo_scorecard",
            "--data",
            root_args[1],
            "--as-of",
            "2025-03-10",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")).select("closed_30d", "merged_30d")
    ) == [(1, 1)]

    main(["analyse", *table_args, "--as-of", "2025-03-10"])
    stored_query_args = [
        "--data",
        root_args[1],
        "--stored",
        "--namespace",
        "from_cli",
        "--output",
        str(tmp_path / "again"),
    ]
    main(["query", "repo_scorecard", "--as-of", "2025-03-10", *stored_query_args])
    for output_dir in ("out", "again"):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / output_dir)),
            spark.table("from_cli.repo_scorecard"),
        )


def test_file_ingestion_commands_produce_same_raw_rows(spark, tmp_path, data_dir):
    file_contents = {
        "pages/issues/1/page-1.json": json.dumps([issue(1)]),
        "pages/prs/1/page-1.json": json.dumps([pull_request(2)]),
        "flat/a_x/issues/2025-03-10.jsonl": to_envelope_jsonl([issue(1)]),
        "flat/a_x/prs/2025-03-10.jsonl": to_envelope_jsonl([pull_request(2)]),
    }
    for name, content in file_contents.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(content)

    def run_and_collect_raw_rows(command, option, source_dir, root):
        main(
            [
                command,
                "--data",
                data_dir,
                option,
                str(tmp_path / source_dir),
                "--root",
                str(tmp_path / root),
            ]
        )
        rows = collect_sorted_rows(
            RawTables(spark, str(tmp_path / root))
            .read_both()
            .select("kind", "*")
            .drop("landed_at")
        )
        return [(*metadata, json.loads(payload)) for *metadata, payload, _ in rows]

    synced_rows = run_and_collect_raw_rows("sync", "--page-files", "pages", "synced")
    assert len(synced_rows) == 2
    assert (
        run_and_collect_raw_rows("load", "--landing-zone", "synced/landing", "replayed")
        == synced_rows
    )
    assert (
        run_and_collect_raw_rows("load", "--flat-landing", "flat", "loaded")
        == synced_rows
    )
    assert (
        run_and_collect_raw_rows("replay", "--flat-landing", "flat", "rebuilt")
        == synced_rows
    )
    assert (
        run_and_collect_raw_rows(
            "ingest", "--landing-zone", "synced/landing", "streamed"
        )
        == synced_rows
    )


def test_pipeline_is_idempotent(spark, tmp_path, data_dir):
    first_df, second_df = (
        sync_to_digest(spark, data_dir, NOW.date(), str(tmp_path / "lake"))
        for _ in range(2)
    )
    assert collect_sorted_rows(first_df) == [("a/x", 1, 0, 0, 1)]
    assert_same_rows(second_df, first_df)


def test_query_accepts_only_supported_options(spark, tmp_path, data_dir):
    storage_args = [
        "--root",
        str(tmp_path / "lake"),
        "--namespace",
        "cursors",
        "--output",
        str(tmp_path / "out"),
    ]
    main(
        [
            "query",
            "sync_cursors",
            "--data",
            data_dir,
            "--as-of",
            "2025-03-17",
            *storage_args,
        ]
    )
    assert spark.table("cursors.sync_cursors").first().next_since == NOW.date()
    assert spark.read.parquet(str(tmp_path / "out")).first().next_since == NOW.date()
    with pytest.raises(SystemExit, match="does not take: as_of"):
        main(["query", "page_audit", "--data", data_dir, "--as-of", "2025-03-17"])


def test_lists_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_builtin_queries().keys()
