"""Test helpers for building small input tables and comparing results."""

import json
import uuid
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trackerlake.schemas import INPUT_SCHEMAS, RAW_SCHEMA

ARROW_TYPES = {
    "bigint": pa.int64(),
    "array<bigint>": pa.list_(pa.int64()),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    """Parse a UTC timestamp with no offset into a naive datetime, matching ``collect_sorted_rows`` output."""
    return datetime.fromisoformat(text)


def issue(issue_id, repo="a/x", labels=(), **fields) -> dict:
    """Build an issue record in the tracker's API format."""
    return {
        "id": issue_id,
        "number": issue_id,
        "state": "closed" if fields.get("closed_at") else "open",
        "created_at": "2025-03-03T09:00:00Z",
        "updated_at": "2025-03-04T09:00:00Z",
        "repository": {"full_name": repo},
        "labels": [{"name": name} for name in labels],
        **fields,
    }


def pull_request(pr_id, repo="a/x", **fields) -> dict:
    """Build a pull request record in the tracker's API format."""
    return {
        "id": pr_id,
        "number": pr_id,
        "state": "open",
        "created_at": "2025-03-03T00:00:00Z",
        "updated_at": "2025-03-04T09:00:00Z",
        "base": {"repo": {"full_name": repo}},
        **fields,
    }


def raw_rows(records, sync_id=1) -> list[tuple]:
    """Build raw table rows for a single sync."""
    return [
        (sync_id, line_number, "a/x", parse_utc("2025-03-10"), json.dumps(record))
        for line_number, record in enumerate(records, 1)
    ]


def create_raw_df(spark: SparkSession, records, sync_id=1) -> DataFrame:
    """Create a DataFrame of raw rows for a single sync."""
    return create_df(spark, RAW_SCHEMA, raw_rows(records, sync_id))


def to_envelope_jsonl(records) -> str:
    """Serialize records as landing file content, with one JSON envelope per line."""
    return "\n".join(json.dumps({"payload": record}) for record in records)


def create_arrow_table(schema: str, rows) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(columns)
        }
    )


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(folder: Path, **tables) -> str:
    """Append one Parquet file to each input table under ``folder``. Omitted tables get a file with no rows."""
    for name, schema in INPUT_SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        part_file = folder / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(create_arrow_table(schema, tables.get(name, [])), part_file)
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as plain tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(
            [_to_hashable(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same rows in any order, reporting a sample of the differences."""
    actual_counts = Counter(collect_sorted_rows(actual))
    expected_counts = Counter(collect_sorted_rows(expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value
