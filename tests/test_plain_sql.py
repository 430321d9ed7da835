"""Compare queries with their plain SQL equivalents on sample and edge-case tables, and run them on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.tables import assert_same_rows, run_sql
from trackerlake.cli import get_builtin_queries
from trackerlake.queries.plain_sql import load_statements

QUERIES = get_builtin_queries()
STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries, run concurrently as each uses only one core on tables this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                lambda query, data_dir: query(spark, data_dir).toArrow(),
                QUERIES[case["name"]],
                request.getfixturevalue(case["tables"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_plain_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), STATEMENTS[name])
    actual = results[name, tables].result()
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(results, name, tables):
    expected_row_counts = {
        "digest_report": 1,
        "refresh_tables": 8,
        "approx_active_authors": 181,
    }
    assert results[name, tables].result().num_rows == expected_row_counts.get(name, 0)
