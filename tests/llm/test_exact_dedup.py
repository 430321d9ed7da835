"""Tests for the digest index: deduplication within a batch and across batches and sessions, and its query plan."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
)
from tests.tables import collect_sorted_rows
from trackerlake.llm.exact_dedup import DigestIndex, deduplicate, drop_exact_duplicates


@pytest.mark.parametrize("steps", [1, 3])
def test_keeps_largest_id_among_identical_texts(spark, tmp_path, steps):
    docs = create_documents_df(
        spark,
        [
            (1, "Text"),
            (2, "text"),
            (3, "text "),
            (4, "text"),
            (5, EDGE_CASE_ROWS[-1][1]),
            *EDGE_CASE_ROWS,
        ],
    )
    result = deduplicate(docs, DigestIndex(spark, str(tmp_path), buckets=3), steps)
    assert collect_sorted_rows(result.drop("digest")) == [
        (None, None, 1, True),
        (None, 9002, 3, False),
        (1, 1, 1, True),
        (2, 4, 2, False),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (5, 9007, 2, False),
        (9001, 9002, 3, False),
        (9002, 9002, 3, True),
        (9003, 9003, 1, True),
        (9004, 9005, 3, False),
        (9004, 9005, 3, False),
        (9005, 9005, 3, True),
        (9006, 9006, 1, True),
        (9006, 9006, 1, True),
        (9007, 9007, 2, True),
    ]
    assert result.filter("doc_id = 9001").first().digest == hashlib.sha256().digest()


def test_reports_all_duplicate_rows_and_marks_one_as_kept(spark, tmp_path):
    docs = create_documents_df(
        spark, [(1, "text"), *[(2, "text")] * 3, *[(None, "other")] * 2]
    )
    result = deduplicate(docs, DigestIndex(spark, str(tmp_path), buckets=3))
    assert collect_sorted_rows(result.drop("digest")) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (1, 2, 4, False),
        (2, 2, 4, False),
        (2, 2, 4, False),
        (2, 2, 4, True),
    ]


def test_keeps_one_row_per_new_text_and_preserves_columns(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    deduplicate(create_documents_df(spark, [(1, "old")]), index)
    docs = create_documents_df(
        spark,
        [
            (2, "old"),
            (3, "new"),
            (4, "new"),
            (4, "new"),
            (5, ""),
            (6, None),
            (None, "no id"),
        ],
    )
    result = drop_exact_duplicates(docs, index)
    assert collect_sorted_rows(result.select("doc_id", "text")) == [
        (None, "no id"),
        (4, "new"),
        (6, None),
    ]
    assert_extra_columns_preserved(result, docs)


def test_incremental_deduplication_against_index_is_idempotent(spark, tmp_path):
    deduplicate(
        create_documents_df(spark, [(1, "old")]),
        DigestIndex(spark, str(tmp_path), buckets=3),
    )
    for _ in range(2):
        index = DigestIndex(spark, str(tmp_path))
        result = deduplicate(
            create_documents_df(spark, [(2, "old"), (3, "new"), (4, "new")]), index
        )
        assert collect_sorted_rows(result.select("doc_id", "keep_id", "kept")) == [
            (2, 1, False),
            (3, 4, False),
            (4, 4, True),
        ]
    with index.table() as index_df:
        assert collect_sorted_rows(index_df.select("keep_id")) == [(1,), (4,)]
    with pytest.raises(ValueError, match="has 3 buckets"):
        DigestIndex(spark, str(tmp_path), buckets=4)


def test_index_is_bucketed_sorted_and_not_shuffled(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    digests = spark.range(500).withColumn(
        "digest", F.unhex(F.sha2(F.col("id").cast("string"), 256))
    )
    index.add(digests)
    buckets = [
        [row.digest for row in spark.read.parquet(str(path)).collect()]
        for path in tmp_path.glob("*/part-*")
    ]
    assert len(buckets) == 3 and all(bucket == sorted(bucket) for bucket in buckets)

    with index.table() as index_df:
        index.unseen(digests, index_df).explain()
    plan = capsys.readouterr().out
    index_subplan = plan[plan.rindex("+- Sort") :]
    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    assert "Bucketed: true" in index_subplan and "Exchange" not in index_subplan
