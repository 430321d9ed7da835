"""Test digests, exports, backfills and quarantining by checking their stored output."""

import json
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.tables import (
    assert_same_rows,
    create_df,
    issue,
    create_raw_df,
    collect_sorted_rows,
)
from trackerlake.operators.calendar import Calendar
from trackerlake.operators.curate import ISSUE_COLUMNS
from trackerlake.operators.hotspots import HOTSPOT_FIELDS
from trackerlake.operators.joins import union_issues_and_prs
from trackerlake.operators.versions import current_issues
from trackerlake.plans.digest import write_repo_digests, write_weekly_digest
from trackerlake.plans.publish import (
    backfill_hotspots,
    export_json_lines,
    quarantine_records,
    read_json_lines,
)
from trackerlake.queries.common import read_raw_tables, create_scratch_warehouse

LAST_MONDAY = date(2025, 3, 10)
MONDAY = date(2025, 3, 17)


@pytest.fixture
def asked(tmp_path_factory):
    """Return the directory where ``model`` writes one prompt file per call."""
    return tmp_path_factory.mktemp("asked")


@pytest.fixture
def model(asked):
    def record_and_respond(prompt: str) -> str:
        (asked / uuid.uuid4().hex).write_bytes(prompt.encode())
        return f"größe\r\n{prompt}"

    return record_and_respond


def create_weekly_tables(spark, num_repos: int):
    velocity_df = create_df(
        spark,
        "week_start date, repo string",
        [(LAST_MONDAY, f"a/{n}") for n in range(num_repos)],
    )
    return velocity_df, create_df(
        spark, "repo string, label string, opened_30d int", [("a/0", "bug", 1)]
    )


def test_weekly_digest_calls_model_once_and_overwrites_only_its_date(
    spark, tmp_path, model, asked
):
    for day in (LAST_MONDAY, MONDAY):
        write_weekly_digest(
            *create_weekly_tables(spark, 1),
            str(tmp_path),
            day,
            lambda prompt: "an earlier answer",
        )
    write_weekly_digest(
        *create_weekly_tables(spark, 3), str(tmp_path), MONDAY, model
    ).collect()

    (prompt,) = (file.read_bytes() for file in asked.iterdir())
    assert (
        b"3-5 sentence summary + 3 risks + 3 priorities" in prompt
        and b'"repo":"a/2"' in prompt
    )
    assert {
        file.name: file.read_bytes() for file in (tmp_path / "digests").glob("[!.]*")
    } == {
        "2025-03-10.md": b"an earlier answer",
        "2025-03-17.md": "größe\r\n".encode() + prompt,
    }
    assert spark.read.text(str(tmp_path / "digests"), wholetext=True).collect()


def test_weekly_digest_for_many_repos_uses_one_report_one_model_call_and_one_file(
    spark, tmp_path, model, asked
):
    velocity_df = (
        spark.range(600_000)
        .select(F.lit(LAST_MONDAY), F.col("id").cast("string"))
        .toDF("week_start", "repo")
    )
    entries_df = write_weekly_digest(
        velocity_df,
        create_weekly_tables(spark, 1)[1],
        str(tmp_path),
        MONDAY,
        lambda text: model(text)[:5],
    )

    (prompt,) = (file.read_text() for file in asked.iterdir())
    assert (
        len(json.loads(prompt.partition("JSON data:")[2])["weekly_velocity"]) == 600_000
    )
    assert [file.name for file in tmp_path.glob("digests/*.md")] == ["2025-03-17.md"]
    assert collect_sorted_rows(entries_df.groupBy("section").count()) == [
        ("bug_hotspots", 1),
        ("weekly_velocity", 600_000),
    ]


def test_repo_digests_respect_batch_size_regardless_of_batch_count(spark, tmp_path):
    prompts_df = create_df(
        spark, "repo string, prompt string", [(f"a/{n}", "") for n in range(67)]
    )
    write_repo_digests(prompts_df, str(tmp_path), MONDAY, str.upper, repos_per_step=2)
    batch_sizes_df = (
        spark.read.parquet(str(tmp_path / f"repo_digests/{MONDAY}"))
        .groupBy("batch")
        .count()
    )
    assert collect_sorted_rows(batch_sizes_df.select("count")) == [(1,)] + [(2,)] * 33


def test_repo_digests_resume_after_interruption(
    spark, tmp_path, model, asked, stopped_while_writing
):
    root = str(tmp_path)
    prompts_df = create_df(
        spark,
        "repo string, prompt string",
        [(f"a/{n}", f"about\n{n}") for n in range(9)],
    )
    write_repo_digests(
        prompts_df, root, LAST_MONDAY, lambda prompt: "an earlier answer"
    )
    write_repo_digests(prompts_df.filter("repo < 'a/3'"), root, MONDAY, model)
    with stopped_while_writing("repo_digests"):
        write_repo_digests(prompts_df, root, MONDAY, lambda prompt: "never finished")

    digests_df = write_repo_digests(prompts_df, root, MONDAY, model, repos_per_step=3)
    assert collect_sorted_rows(digests_df) == [
        (MONDAY, f"a/{n}", f"größe\r\nabout\n{n}") for n in range(9)
    ]
    previous_digests_df = write_repo_digests(prompts_df, root, LAST_MONDAY, model)
    assert (
        collect_sorted_rows(previous_digests_df.select("digest"))
        == [("an earlier answer",)] * 9
    )
    assert len(list(asked.iterdir())) == 9


def test_export_overwrites_previous_output_and_round_trips(
    spark, tmp_path, awkward_dir
):
    issues_df = current_issues(read_raw_tables(spark, awkward_dir)[0], *ISSUE_COLUMNS)
    export_json_lines(spark.range(3), str(tmp_path), "issues")
    export_dir = export_json_lines(issues_df, str(tmp_path), "issues")
    assert_same_rows(
        read_json_lines(spark, export_dir, issues_df.schema.toDDL()).drop("json_line"),
        issues_df,
    )


def test_backfill_overwrites_only_requested_dates_even_when_result_is_empty(
    spark, tmp_path
):
    def run_backfill(label, start_date):
        issues_df = current_issues(
            create_raw_df(spark, [issue(1, labels=[label])]), *HOTSPOT_FIELDS
        )
        return collect_sorted_rows(
            backfill_hotspots(
                issues_df, Calendar.mondays(start_date, MONDAY), str(tmp_path)
            ).select("as_of", "label")
        )

    assert run_backfill("bug", LAST_MONDAY) == [(LAST_MONDAY, "bug"), (MONDAY, "bug")]
    assert run_backfill("debug", MONDAY) == [(LAST_MONDAY, "bug"), (MONDAY, "debug")]
    assert run_backfill("docs", MONDAY) == [(LAST_MONDAY, "bug")]


def test_every_distinct_raw_row_is_stored_unchanged_as_valid_or_quarantined(
    spark, awkward_dir
):
    warehouse = create_scratch_warehouse(spark)
    raw_dfs = read_raw_tables(spark, awkward_dir)
    quarantined_df = quarantine_records(warehouse, *raw_dfs)
    valid_df = warehouse.table("sound_records")
    assert not quarantined_df.isEmpty() and not valid_df.isEmpty()
    combined_df = valid_df.unionByName(quarantined_df.drop("reasons"))
    assert_same_rows(
        combined_df, union_issues_and_prs(*raw_dfs).distinct().select(*valid_df.columns)
    )
