"""Document table helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Python workers process this many bytes of text at a time, plus one document, regardless of Spark's batch size.
CHUNK_BYTES = 1 << 18


def sanitize_text(column: Column | str) -> Column:
    """Prepare text for Python workers: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key struct of ``id`` and text hash, which distinguishes documents with null or duplicate ids."""
    text_hash = F.xxhash64(F.coalesce(text_column, F.lit("")))
    return F.struct(F.col(id_column).alias("id"), text_hash.alias("text_hash"))


def wrap_rows_with_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its ``doc`` key to avoid collisions with internal column names."""
    return docs.select(
        document_key(id_column, text_column).alias("doc"), F.struct("*").alias("row")
    )


def bounded_sample(df: DataFrame, key: Column, limit: int) -> DataFrame:
    """Return a deterministic sample for model fitting: the ``limit`` rows with the smallest hash of ``key``.

    Rows are counted first and pre-filtered within each partition, so few reach the final sort task.
    """
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.where(normalized_hash <= fraction).orderBy(normalized_hash).limit(limit)


def split_into_chunks(values: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Split ``values`` into consecutive slices whose ``sizes`` sum to about ``CHUNK_BYTES``."""
    chunk_ids = (
        np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK_BYTES
    )
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def map_texts(
    func: Callable[[list[str]], Iterable], text: Column | str, returns: str
) -> Column:
    """Apply ``func`` to a text column in chunks. It must produce one value of type ``returns`` per input text."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        results = (
            list(func(chunk.to_pylist()))
            for chunk in split_into_chunks(texts, pc.binary_length(texts))
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return _nondeterministic_udf(apply_to_chunks, returns)(sanitize_text(text))


def map_rows(func: Callable, *columns: Column | str, returns: str) -> Column:
    """Apply ``func`` to the values of ``columns`` in each row. Rows are sent to Python in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply_to_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*arrays)],
            arrow_type,
        )

    return _nondeterministic_udf(apply_to_rows, returns)(*columns)


def _nondeterministic_udf(func: Callable, returns: str) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic, so Spark does not re-evaluate it in every filter on its result."""
    return F.arrow_udf(func, returns).asNondeterministic()
