"""Helpers for building small synthetic document DataFrames in tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Output and intermediate column names used by the operators, plus one name containing a dot.
CONFLICTING_COLUMN_NAMES = (
    "block count coverage digest doc excerpt fingerprint hits host id item_id keep_id kept length line lines offset "
    "part path place pool range removed repeat row rule score site spans speaker start toxic verdict a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text from a vocabulary large enough to avoid accidental phrase overlap between texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdfgklmnprst", k=2)) + rng.choice("aeiouä") + "n"
        for _ in range(num_words)
    )


# Null and empty texts, a duplicate row, one text under two ids, null ids, one id with two texts, and a very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "twice the same row"),
    (9004, "twice the same row"),
    (9005, "twice the same row"),
    (None, "a row without an id"),
    (None, None),
    (9006, "𝒵 Größe İ 文書\u00a0e\u0301 \x00 <|endoftext|> ~"),
    (9006, "another text under the same id"),
    (9007, generate_text(9007, 150_000)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns to test for name collisions."""
    return with_conflicting_columns(create_df(spark, schema, rows).repartition(3))


def assert_extra_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.columns == docs.columns
    extra_values = result.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES)
    ).first()
    assert list(extra_values) == [f"own {name}" for name in CONFLICTING_COLUMN_NAMES]
