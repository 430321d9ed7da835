"""Test the toxicity model's accuracy on held-out data. The toxic terms here are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
)
from tests.tables import create_df, collect_sorted_rows
from trackerlake.llm import queries
from trackerlake.llm.toxicity import (
    drop_toxic,
    score_documents,
    train_from_document_labels,
    train_toxicity_model,
)

TOXIC_TERMS = ["vexhead", "Zwonk", "utter quibwit"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    return f"{generate_text(seed, 40)} {rng.choice(TOXIC_TERMS)}, {generate_text(-seed, 60)} 𝒵 {rng.choice(TOXIC_TERMS)}!"


def find_toxic_spans(text: str) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer("|".join(TOXIC_TERMS), text)]


TRAINING = [
    (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 100))
    for n in range(1, 240)
]
HELD_OUT = [
    (n, generate_toxic_text(n) if n % 2 else generate_text(n, 100))
    for n in range(1000, 1030)
]


def test_spans_are_learned_from_labelled_spans(spark):
    labelled_rows = [(text, find_toxic_spans(text) or None) for _, text in TRAINING] + [
        (None, None),
        ("", []),
    ]
    model = train_toxicity_model(
        spark.createDataFrame(
            labelled_rows, "text string, spans array<struct<start int, end int>>"
        )
    )
    scored_by_id = {
        row.doc_id: row
        for row in score_documents(
            create_documents_df(spark, HELD_OUT), model
        ).collect()
    }
    for doc_id, text in HELD_OUT:
        assert scored_by_id[doc_id].spans == find_toxic_spans(text)
        assert scored_by_id[doc_id].score == pytest.approx(doc_id % 2, abs=0.1)


def test_trains_on_document_labels_and_preserves_edge_case_rows(spark):
    edge_case_labels = [
        (None, 1),
        (9001, 1),
        (9002, 0),
        (9004, 0),
        (9004, 0),
        (9005, None),
        (9007, 0),
        (77_777, 1),
        (4, 0),
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 4 == 0)) for n, _ in TRAINING] + edge_case_labels,
    )
    model = train_from_document_labels(
        create_documents_df(spark, TRAINING + EDGE_CASE_ROWS), labels_df
    )

    toxic_suffix_doc = (
        5000,
        f"{generate_text(5, 100_000)} vexhead {generate_text(6, 9)} zwonk",
    )
    docs_df = create_documents_df(spark, [*HELD_OUT, toxic_suffix_doc, *EDGE_CASE_ROWS])
    filtered_df = drop_toxic(docs_df, model)
    assert collect_sorted_rows(filtered_df.select("doc_id")) == collect_sorted_rows(
        create_documents_df(spark, HELD_OUT[::2] + EDGE_CASE_ROWS).select("doc_id")
    )
    assert_extra_columns_preserved(filtered_df, docs_df)
    blank_doc_scores_df = score_documents(
        docs_df.filter("doc_id BETWEEN 9001 AND 9003"), model
    )
    assert collect_sorted_rows(blank_doc_scores_df) == [
        (doc_id, 0, ()) for doc_id in (9001, 9002, 9003)
    ]


def test_keeps_all_documents_when_trained_without_toxic_labels(spark):
    model = train_from_document_labels(
        create_documents_df(spark, TRAINING),
        create_df(spark, LABELS_SCHEMA, [(1, 0), (2, 0)]),
    )
    assert drop_toxic(create_documents_df(spark, HELD_OUT), model).count() == len(
        HELD_OUT
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores_df = queries.toxicity_scores(spark, sample_dir)
    held_out_rows = scores_df.join(labels_df, "doc_id").filter("held_out").collect()
    true_positives = sum(row.toxic and row.predicted for row in held_out_rows)
    assert (
        2 * true_positives / sum(row.toxic + row.predicted for row in held_out_rows)
        >= 0.85
    )

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df.select("doc_id", "text").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert dict(
        collect_sorted_rows(rescored_df.select("doc_id", "score"))
    ) == pytest.approx(dict(collect_sorted_rows(scores_df.select("doc_id", "score"))))
