"""Tests that analyses on stored typed tables match the raw-table results without parsing JSON."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.tables import assert_same_rows, run_sql
from trackerlake.cli import get_builtin_queries
from trackerlake.plans.analyses import store_current_records
from trackerlake.queries import bugs, curation
from trackerlake.queries.common import read_raw_tables, create_scratch_warehouse
from trackerlake.queries.plain_sql import load_statements

STATEMENTS = load_statements()
ANALYSES = {
    name: query
    for name, query in get_builtin_queries().items()
    if "source" in inspect.signature(query).parameters and name in STATEMENTS
}


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark)
    store_current_records(warehouse, *read_raw_tables(spark, awkward_dir))
    return warehouse


@pytest.fixture(scope="module")
def results(spark, warehouse):
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                ANALYSES,
                pool.map(
                    lambda query: query(spark, warehouse).toArrow(), ANALYSES.values()
                ),
            )
        )


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_on_stored_tables_matches_reference_sql_on_raw_tables(
    results, awkward_dir, name
):
    assert_same_rows(results[name], run_sql(awkward_dir, STATEMENTS[name]))


def test_plan_prunes_month_partitions_and_skips_json_parsing(spark, warehouse, capsys):
    bugs.bug_spikes(spark, warehouse).explain("formatted")
    plan = capsys.readouterr().out
    (partition_filters,) = (
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert ">= 202412" in partition_filters
    assert "json" not in plan and "body" not in plan


@pytest.mark.parametrize(
    "query, table",
    [
        (curation.latest_issues, "current_issues"),
        (curation.latest_pull_requests, "current_pull_requests"),
    ],
)
def test_storing_latest_versions_does_not_overwrite_analysis_inputs(
    spark, warehouse, awkward_dir, query, table
):
    files_before = sorted(warehouse.table(table).inputFiles())
    query(spark, awkward_dir, warehouse)
    assert sorted(warehouse.table(table).inputFiles()) == files_before
    assert warehouse.table(query.__name__).count() == warehouse.table(table).count()
