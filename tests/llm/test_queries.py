"""Test the corpus queries and pipeline end to end on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.tables import assert_same_rows, create_df, collect_sorted_rows
from trackerlake.llm import plain_sql, queries
from trackerlake.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}
NOTICE = "All rights reserved."
ORIGINAL = generate_text(1, 2000)
# This item appears on enough sites that its middle line is removed as boilerplate.
BENCHMARK_ITEM = f"{generate_text(2, 8)}\n{generate_text(3, 24)}\n{generate_text(4, 8)}"


def write_input_tables(spark, folder: Path, **tables) -> str:
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        df = (
            create_documents_df(spark, rows, schema)
            if name == "documents"
            else create_df(spark, schema, rows)
        )
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write clean documents (IDs 100 to 159) plus cases for each stage to catch. The toxic terms are synthetic."""
    texts = [
        *(
            (n, f"{generate_text(n, 50)} vexhead {generate_text(n + 500, 50)} zwonk")
            for n in range(20, 40)
        ),
        *((n, f"{generate_text(n, 100)}\n{NOTICE}") for n in range(100, 160)),
        (200, ORIGINAL),
        (201, f"{NOTICE}\n{ORIGINAL}"),
        (202, f"{ORIGINAL} indeed"),
        *(
            (n, f"{generate_text(n, 80)} {BENCHMARK_ITEM} {generate_text(n + 500, 9)}")
            for n in range(300, 312)
        ),
        *EDGE_CASE_ROWS,
    ]
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("planted"),
        documents=[
            (n, text, n and f"site{n % 12}", None if text is None else len(text))
            for n, text in texts
        ],
        labels=[(n, int(n < 100)) for n in (*range(20, 35), *range(100, 150))],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "planted_dir"])
@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.exact_duplicates, plain_sql.EXACT_DUPLICATES_SQL, id="exact"
        ),
        pytest.param(
            queries.texts_without_boilerplate,
            plain_sql.TEXTS_WITHOUT_BOILERPLATE_SQL,
            id="lines",
        ),
    ],
)
def test_query_matches_reference_sql(request, spark, folder, query, statement):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        connection.register(
            "documents", queries.read_table(spark, data_dir, "documents").toArrow()
        )
        expected = connection.sql(statement).to_arrow_table()
    actual_df = query(spark, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def test_each_stage_removes_only_expected_documents(spark, planted_dir, scratch_tables):
    docs_df = input_df = queries.read_table(spark, planted_dir, "documents")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, planted_dir))
        removed_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
            )
        ]
        assert docs_df.dtypes == input_df.dtypes
    assert removed_ids == {
        "toxicity": list(range(20, 40)),
        "line_dedup": [],
        "near_dedup": [None, 201, 202, 9002, 9003, 9004, 9005],
        "decontamination": list(range(300, 312)),
    }
    assert collect_sorted_rows(
        docs_df.filter("doc_id = 100").select("text", "n_chars")
    ) == [(generate_text(100, 100), len(generate_text(100, 100)))]

    initial_table_count = scratch_tables()
    pieces_df = corpus_pipeline.run(spark, planted_dir)
    assert_same_rows(
        pieces_df.filter("start = 0").select("doc_id"), docs_df.select("doc_id")
    )
    assert scratch_tables() == initial_table_count + 1


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_input_tables(spark, tmp_path)
    all_queries = [
        corpus_pipeline.run,
        queries.benchmark_contamination,
        queries.main_texts,
        queries.packed_pieces,
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.secret_findings,
        queries.chat_examples,
        queries.near_duplicates,
        queries.texts_without_boilerplate,
        queries.exact_duplicates,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda query: query(spark, data_dir).collect(), all_queries)
        ) == [[]] * len(all_queries)
