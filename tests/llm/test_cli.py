"""Tests for the corpus jobs CLI."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import create_documents_df
from tests.tables import create_df, collect_sorted_rows
from trackerlake.llm import cli


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_batches_share_dedup_index_and_clean_up_scratch_tables(
    spark, tmp_path, scratch_tables
):
    for name, rows in {
        "first": [(1, "old")],
        "second": [(2, "old"), (3, "new")],
    }.items():
        batch_dir = tmp_path / name
        create_documents_df(spark, rows).write.parquet(f"{batch_dir}/documents.parquet")
        cli.main(
            [
                "exact_duplicates",
                str(batch_dir),
                f"{batch_dir}/verdicts",
                "--index-dir",
                f"{tmp_path}/index",
            ],
            spark,
        )
    result = spark.read.parquet(f"{tmp_path}/second/verdicts")
    assert collect_sorted_rows(result.select("doc_id", "keep_id", "kept")) == [
        (2, 1, False),
        (3, 3, True),
    ]
    assert scratch_tables() == 0


def test_does_not_overwrite_existing_output_dir(spark, tmp_path):
    pages_path = f"{tmp_path}/pages.parquet"
    rows = [(1, "https://example.org/")]
    create_df(spark, "page_id bigint, url string", rows).write.parquet(pages_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(["url_verdicts", str(tmp_path), pages_path], spark)
    assert collect_sorted_rows(spark.read.parquet(pages_path)) == rows
