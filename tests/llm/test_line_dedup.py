"""Tests for boilerplate removal on handwritten documents, and for HyperLogLog estimates against exact counts."""

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
)
from tests.tables import assert_same_rows, create_df, collect_sorted_rows
from trackerlake.llm.line_dedup import remove_boilerplate, widespread_lines

SCHEMA = "doc_id bigint, text string, source string"


def test_removes_only_lines_meeting_distinct_site_threshold(spark):
    numbered_lines = "\n".join(f"line {n}" for n in range(50_000))
    cases = [
        (
            1,
            "Home\nown text\n\non two sites\n  Home\r",
            "a",
            "own text\n\non two sites",
        ),
        (2, "on two sites\n\nHome\n", "b", "on two sites\n\n"),
        (3, "Home", "c", ""),
        (3, "Home", "c", ""),
        (4, "home\n\nslogan\nslogan\nslogan", "c", "home\n\nslogan\nslogan\nslogan"),
        (None, "on two sites\nHome", None, "on two sites"),
        (1, "the same id\nanother text\nHome", "a", "the same id\nanother text"),
        (5, numbered_lines.replace("\n", "\nHome\n"), "a", numbered_lines),
        *((doc_id, text, "a", text) for doc_id, text in EDGE_CASE_ROWS),
    ]
    docs = create_documents_df(spark, cases, SCHEMA)
    result = remove_boilerplate(docs, min_sites=3)
    expected = create_df(
        spark,
        SCHEMA,
        [(doc_id, expected_text, site) for doc_id, _, site, expected_text in cases],
    )
    assert_same_rows(result.select("doc_id", "text", "source"), expected)
    assert_extra_columns_preserved(result, docs)


def test_exact_counts_correct_low_precision_hll_errors(spark):
    line_hash = F.col("id").alias("line_hash")
    site = F.explode(F.sequence(F.col("id") * 1000 + 1, F.col("id") * 1001)).alias(
        "site"
    )
    lines = spark.range(1, 700).select(line_hash, site)
    approx_site_count = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), 7))
    error_flags = lines.groupBy("line_hash").agg(
        ((approx_site_count >= 300) != (F.col("line_hash") >= 300)).alias("wrong")
    )
    assert error_flags.filter("wrong").count() > 0
    assert collect_sorted_rows(
        widespread_lines(lines.union(lines), 300, sketch_bits=7)
    ) == [(n,) for n in range(300, 700)]
