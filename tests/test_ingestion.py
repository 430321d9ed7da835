"""Test syncing, the landing zone and loading by checking their on-disk output."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import FORMAT_SENSITIVE_NUMBERS
from tests.tables import (
    assert_same_rows,
    parse_utc,
    to_envelope_jsonl,
    create_df,
    issue,
    pull_request,
    collect_sorted_rows,
)
from trackerlake.operators.landed import split_file_lines
from trackerlake.operators.pages import read_issue_pages
from trackerlake.operators.versions import current_issues
from trackerlake.plans.load import load_files, load_new_files
from trackerlake.plans.replay import replay_landing
from trackerlake.plans.sync import harvest, sync_repos
from trackerlake.schemas import FILES_SCHEMA, ISSUES, PAGES_SCHEMA, PRS, REQUESTS_SCHEMA
from trackerlake.sources import landing
from trackerlake.sources.inputs import read_page_files
from trackerlake.sources.landing import LandingZone, read_flat_landing
from trackerlake.sources.raw import RawTables
from trackerlake.sources.strays import SkippedFilesWarning

NOW = parse_utc("2025-03-10 12:00")


def create_fetch_tables(spark, *syncs):
    """Create the request and page tables from (sync id, repo, issue pages, pull request pages) tuples."""

    def create_pages_df(field_index):
        pages = [
            (sync[0], page_no, page)
            for sync in syncs
            for page_no, page in enumerate(sync[field_index], 1)
        ]
        return create_df(
            spark,
            PAGES_SCHEMA,
            [(*key, 1, NOW, 200, json.dumps(page)) for *key, page in pages],
        )

    return (
        create_df(spark, REQUESTS_SCHEMA, [(*sync[:2], None, NOW) for sync in syncs]),
        create_pages_df(2),
        create_pages_df(3),
    )


def read_landed_records(
    spark, zone_dir: Path, repo: str, kind: str
) -> list[list[dict]]:
    """Return the records for each landing key of a repo and kind, reading the indexed part files without Spark."""

    def read_lines(entry) -> list[bytes]:
        parts = sorted(
            zone_dir.glob(f"lines/run={entry.run}/shard={entry.shard}/part=*/part-*")
        )
        return b"".join(part.read_bytes() for part in parts).split(b"\n")[
            entry.first_line :
        ][: entry.line_count]

    entries = LandingZone(spark, str(zone_dir)).files().collect()
    return [
        list(map(json.loads, read_lines(entry)))
        for entry in entries
        if (entry.repo, entry.kind) == (repo, kind)
    ]


def collect_payloads(raw: RawTables, kind: str) -> list[tuple]:
    rows = collect_sorted_rows(
        raw.read(kind).select("sync_id", "line_no", "repo", "payload")
    )
    return [(*metadata, json.loads(payload)) for *metadata, payload in rows]


def test_sync_lands_and_appends_only_accepted_records(spark, tmp_path):
    accepted = [issue(n, title='größe "x"\n', big=10**45) for n in range(1, 151)]
    skipped = [
        issue(900, pull_request=None),
        issue(901, updated_at="2025-03-02T23:59:59Z"),
        None,
    ]
    old_pr = pull_request(5, updated_at="2020-01-01T00:00:00Z")
    tables = create_fetch_tables(
        spark,
        (1, "a/x", [skipped + accepted[:97], accepted[97:]], [[old_pr, old_pr]]),
        (2, "a/failed", [[issue(902)]], [{"message": "not an array"}]),
    )
    outcomes_df = sync_repos(*tables, str(tmp_path))
    assert collect_sorted_rows(outcomes_df) == [
        (1, "a/x", "2025-03-10", "ok", 150, 2),
        (2, "a/failed", "2025-03-10", "failed", 0, 0),
    ]

    raw = RawTables(spark, str(tmp_path))
    assert collect_payloads(raw, ISSUES) == [
        (1, line_no, "a/x", record) for line_no, record in enumerate(accepted, 1)
    ]
    assert collect_payloads(raw, PRS) == [(1, 1, "a/x", old_pr), (1, 2, "a/x", old_pr)]
    assert read_landed_records(spark, tmp_path / "landing", "a/x", ISSUES) == [
        [{"payload": record} for record in accepted]
    ]
    assert read_landed_records(spark, tmp_path / "landing", "a/failed", ISSUES) == []

    replayed = RawTables(spark, str(tmp_path / "replayed"))
    load_files(LandingZone(spark, str(tmp_path / "landing")).lines(), replayed)
    assert_same_rows(replayed.read_both(), raw.read_both())

    sync_repos(*tables, str(tmp_path))
    assert (raw.read(ISSUES).count(), current_issues(raw.read(ISSUES)).count()) == (
        300,
        150,
    )


def test_landing_existing_key_overwrites_only_that_key(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    harvest(
        *create_fetch_tables(
            spark, (1, "a_b/c", [[issue(1)]], []), (2, "a/b_c", [[issue(2)]], [])
        )
    ).land(zone)
    harvest(*create_fetch_tables(spark, (3, "a_b/c", [[]], []))).land(zone)

    assert collect_sorted_rows(
        zone.listing()
        .filter("kind = 'issues'")
        .select("repo", "sync_id", "landing_key", "line_count")
    ) == [
        ("a/b_c", 2, "a_b_c/issues/2025-03-10.jsonl", 1),
        ("a_b/c", 3, "a_b_c/issues/2025-03-10.jsonl", 0),
    ]
    assert read_landed_records(spark, tmp_path, "a_b/c", ISSUES) == [[]]
    assert read_landed_records(spark, tmp_path, "a/b_c", ISSUES) == [
        [{"payload": issue(2)}]
    ]


def test_interrupted_landing_preserves_existing_keys(
    spark, tmp_path, stopped_while_writing
):
    zone = LandingZone(spark, str(tmp_path))
    harvest(*create_fetch_tables(spark, (1, "a/x", [[issue(1)]], []))).land(zone)
    next_batch = harvest(*create_fetch_tables(spark, (2, "a/x", [[issue(2)]], [])))
    with stopped_while_writing("index"):
        next_batch.land(zone)
    assert read_landed_records(spark, tmp_path, "a/x", ISSUES) == [
        [{"payload": issue(1)}]
    ]
    next_batch.land(zone)
    assert read_landed_records(spark, tmp_path, "a/x", ISSUES) == [
        [{"payload": issue(2)}]
    ]


def test_landing_compacts_small_keys_and_splits_large_keys_across_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "LINES_PER_PART", 200)
    syncs = [
        (n, f"a/{n}", [], [[pull_request(k) for k in range(n % 3 if n else 900)]])
        for n in range(1000)
    ]
    batch = harvest(*create_fetch_tables(spark, *syncs))
    zone = LandingZone(spark, str(tmp_path / "zone"))
    batch.land(zone)
    assert len(list(tmp_path.glob("zone/lines/**/part-*"))) < 20

    raw = RawTables(spark, str(tmp_path))
    load_files(zone.lines(zone.files().filter("sync_id % 5 = 0")), raw)
    assert_same_rows(
        raw.read_both(),
        batch.records.filter("sync_id % 5 = 0").select(*raw.read_both().columns),
    )


def test_number_formatting_is_preserved_through_landing_and_raw_table(spark, tmp_path):
    page = f'[{{"id": 1, "sizes": [{", ".join(FORMAT_SENSITIVE_NUMBERS)}], "title": "1.50"}}]'
    requests_df, empty_pages_df, _ = create_fetch_tables(spark, (1, "a/x", [], []))
    sync_repos(
        requests_df,
        empty_pages_df,
        create_df(spark, PAGES_SCHEMA, [(1, 1, 1, NOW, 200, page)]),
        str(tmp_path),
    )
    load_files(
        LandingZone(spark, str(tmp_path / "landing")).lines(),
        RawTables(spark, str(tmp_path)),
    )

    parse_preserving_numbers = partial(
        json.loads,
        parse_int=lambda digits: [digits],
        parse_float=lambda digits: [digits],
    )
    stored_rows = RawTables(spark, str(tmp_path)).read(PRS).collect()
    assert [
        parse_preserving_numbers(row.payload) for row in stored_rows
    ] == parse_preserving_numbers(page) * 2


def test_load_scans_landed_files_once(spark, tmp_path):
    scan_count = spark.sparkContext.accumulator(0)
    count_scans_udf = F.udf(lambda content: scan_count.add(1) or content)
    files_df = create_df(
        spark,
        FILES_SCHEMA,
        [
            (1, kind, "a/x", "tag", NOW, to_envelope_jsonl([{}]))
            for kind in (ISSUES, PRS)
        ],
    )
    load_files(
        split_file_lines(files_df.withColumn("content", count_scans_udf("content"))),
        RawTables(spark, str(tmp_path)),
    )
    assert scan_count.value == 2


def test_replay_recovers_latest_file_per_landing_key_and_is_idempotent(spark, tmp_path):
    contents = {
        1: (
            "a_b/c",
            to_envelope_jsonl(
                [issue(1), issue(2), issue(2), issue(2, updated_at=None)]
            ),
        ),
        2: ("a/b_c", to_envelope_jsonl([issue(1), None])),
        3: (
            "a/x",
            to_envelope_jsonl([issue(1), issue(3)]) + "\ncut off, made up for the test",
        ),
    }
    files_df = create_df(
        spark,
        FILES_SCHEMA,
        [(n, ISSUES, repo, "tag", NOW, text) for n, (repo, text) in contents.items()],
    )
    for _ in range(2):
        report_df = replay_landing(split_file_lines(files_df), str(tmp_path)).drop(
            "kind", "repo", "landing_key"
        )
        assert collect_sorted_rows(report_df) == [
            (1, "overwritten", 0, 4, 2),
            (2, "recovered", 2, 0, 0),
            (3, "rejected", 0, 3, 1),
        ]
    with pytest.raises(ValueError, match="new root"):
        replay_landing(split_file_lines(files_df.filter("sync_id = 1")), str(tmp_path))


def test_page_files_yield_same_rows_as_page_table(spark, tmp_path):
    pages = [[issue(1), None, issue(2, pull_request={})], [issue(3)]]
    (tmp_path / "7").mkdir()
    for page_no, page in enumerate(pages, 1):
        (tmp_path / "7" / f"page-{page_no}.json").write_text(json.dumps(page, indent=2))
    (tmp_path / "7" / "notes.txt").write_text("not a page")

    requests_df, pages_df, _ = create_fetch_tables(spark, (7, "a/x", pages, []))
    with pytest.warns(SkippedFilesWarning, match="Skipping 1 .*notes.txt"):
        from_files_df = read_issue_pages(
            read_page_files(spark, str(tmp_path)), requests_df
        )
    assert from_files_df.count() == 3
    assert_same_rows(from_files_df, read_issue_pages(pages_df, requests_df))


def test_flat_landing_numbers_lines_across_splits_and_rejects_malformed_files(
    spark, tmp_path
):
    records = [issue(n) for n in range(1, 201)]
    # The truncated last line is synthetic test data.
    contents = {
        ISSUES: "\r\n" + to_envelope_jsonl(records),
        PRS: to_envelope_jsonl(records) + '\n{"payload": {"id',
    }
    for kind, content in contents.items():
        (tmp_path / "flat" / "a_x+ y" / kind).mkdir(parents=True)
        (tmp_path / "flat" / "a_x+ y" / kind / "2025-03-10.jsonl").write_bytes(
            content.encode()
        )

    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    requests_df = create_df(
        small_split_session,
        REQUESTS_SCHEMA,
        [(1, "a/x+ y", None, parse_utc("2025-03-10")), (2, "a/x+ y", "", NOW)],
    )
    raw = RawTables(small_split_session, str(tmp_path))
    (tmp_path / "flat" / "a_x+ y" / ISSUES / "never-requested.jsonl").write_text(
        to_envelope_jsonl(records)
    )
    with pytest.warns(SkippedFilesWarning, match="Skipping 1 .*never-requested"):
        validation_df = load_files(
            read_flat_landing(str(tmp_path / "flat"), requests_df), raw
        )

    assert collect_sorted_rows(
        validation_df.select("kind", "line_count", "first_bad_line")
    ) == [(ISSUES, 200, None), (PRS, 201, 201)]
    assert collect_payloads(raw, ISSUES) == [
        (2, line_no, "a/x+ y", record) for line_no, record in enumerate(records, 2)
    ]
    assert collect_payloads(raw, PRS) == []


@pytest.mark.parametrize("table", ["raw_prs", "ledger"])
def test_interrupted_load_does_not_lose_or_duplicate_rows(
    spark, tmp_path, stopped_while_writing, table
):
    files = [
        (n, kind, "a/x", "2025-03-10", NOW, to_envelope_jsonl([{"id": n}] * 2))
        for n in (1, 2)
        for kind in (ISSUES, PRS)
    ]
    lines_df = split_file_lines(create_df(spark, FILES_SCHEMA, files))
    raw = RawTables(spark, str(tmp_path))
    load_new_files(lines_df.filter("sync_id = 1"), raw)

    with stopped_while_writing(table):
        load_new_files(lines_df, raw)
    assert raw.read_both().count() == 4

    assert load_new_files(lines_df, RawTables(spark, str(tmp_path))).count() == 2
    assert load_new_files(lines_df, RawTables(spark, str(tmp_path))).isEmpty()
    expected = [(n, line_no, "a/x", {"id": n}) for n in (1, 2) for line_no in (1, 2)]
    assert collect_payloads(raw, ISSUES) == collect_payloads(raw, PRS) == expected
