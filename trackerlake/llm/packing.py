"""Pack tokenized documents into training windows of near-equal length using Karmarkar-Karp differencing.

Documents are hash-partitioned into pools of a few hundred windows, which also mixes their sources. A
task tokenizes a pool and bin-packs its pieces into as few windows as the heuristic allows. Texts are
shuffled once and token ids are never shuffled. The result does not depend on how the input is partitioned.
"""

import heapq
import math
from bisect import insort
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from trackerlake.llm.tables import split_into_chunks, sanitize_text
from trackerlake.llm.tokenizing import WordwiseEncoder, encode

CAPACITY = 4096
POOL_BYTES = 4 << 20

# Per-row overhead added to the text size, so that a pool of empty texts is also bounded.
_ROW_BYTES = 16
_ID_BYTES = 4
_PIECE_SCHEMA = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    capacity: int = CAPACITY,
    wordwise: bool = False,
    pool_bytes: int = POOL_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are split. Returns one row per piece: the document id, the piece's
    ``start`` within the document, its ``length``, its token ``ids`` as little-endian 32-bit integers, the
    document's total ``doc_tokens``, a ``sequence_id``, and the ``offset`` in that sequence, which
    has no gaps. Sequence ids are not consecutive. Set ``wordwise`` to use the ``WordwiseEncoder``.

    A null or empty text yields only ``eos_id``. Duplicate rows are each packed, and document ids may be null.
    Ties between pieces of equal length are broken by document hash. Other columns are
    ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    total_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length(text_column)) + _ROW_BYTES)).first()[
            0
        ]
        or 1
    )
    doc_hash = F.xxhash64("id", "text")
    pooled_df = (
        docs.select(
            F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
        )
        .select(
            F.pmod(doc_hash, F.lit(math.ceil(total_bytes / pool_bytes))).alias("pool"),
            "id",
            "text",
            doc_hash.alias("draw"),
        )
        .repartition("pool")
        .sortWithinPartitions("pool", "draw", "id")
        .drop("draw")
    )
    schema = StructType([pooled_df.schema["id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordwiseEncoder(tokenizer) if wordwise else partial(encode, tokenizer)
        for pool_id, rows in groupby(_rows(batches), itemgetter(0)):
            sequence_id = pool_id << 32
            for doc_ids, texts in _split_into_batches(rows, 2 * pool_bytes):
                pieces = list(
                    _pieces(
                        doc_ids, encoder(pa.array(texts, pa.string())), eos_id, capacity
                    )
                )
                packed_rows = []
                for window in fit_windows([piece[2] for piece in pieces], capacity):
                    offset = 0
                    for index in window:
                        packed_rows.append((*pieces[index], sequence_id, offset))
                        offset += pieces[index][2]
                    sequence_id += 1
                yield pa.record_batch(
                    [list(column) for column in zip(*packed_rows)], schema=arrow_schema
                )
        # The Python worker is reused across tasks, so release memory that Arrow would otherwise retain.
        pa.default_memory_pool().release_unused()

    return pooled_df.mapInArrow(pack_partition, schema).withColumnRenamed(
        "id", id_column
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate the pieces into one row per ``sequence_id``, ready for training.

    ``ids`` is right-padded to ``capacity`` with ``padding`` copies of ``pad_id``, unless its length is a power
    of two. ``offsets`` holds the start of each piece, for masking attention between documents.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("length"),
    )
    padding = F.when(F.bit_count("length") == 1, 0).otherwise(
        capacity - F.col("length")
    )
    token_bytes = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_size = (_ID_BYTES * (F.col("length") + padding)).cast("int")
    return sequences_df.select(
        "sequence_id",
        F.rpad(
            token_bytes, padded_size, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
        ).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
        "length",
        padding.alias("padding"),
    )


def fit_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack pieces no longer than ``capacity`` into windows of that size, returning each window's piece indices.

    Full-length pieces get their own window. For the rest, the window count starts at a lower bound
    and grows in proportion to the overflow until differencing leaves no window over capacity.
    """
    full_windows = [
        [index] for index, length in enumerate(lengths) if length == capacity
    ]
    partial_pieces = {
        index: length for index, length in enumerate(lengths) if length < capacity
    }
    num_large_pieces = sum(2 * length > capacity for length in partial_pieces.values())
    num_windows = max(
        math.ceil(sum(partial_pieces.values()) / capacity), num_large_pieces
    )
    while True:
        windows = karmarkar_karp(partial_pieces, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return full_windows + [sorted(indices) for _, indices in windows]
        num_windows += math.ceil(overflow / capacity)


def karmarkar_karp(
    lengths: dict[int, int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition pieces into at most ``num_windows`` balanced windows, returning (load, piece indices) by ascending load.

    Each piece starts as its own partial partition, whose other windows are empty and not
    stored. The two most unbalanced partitions are repeatedly merged, pairing the fullest window of one
    with the emptiest of the other, until a single partition remains.
    """
    partitions = [
        (-length, index, [(length, [index])]) for index, length in lengths.items()
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, index, first), (_, _, second) = heapq.heappop(partitions), heapq.heappop(
            partitions
        )
        windows, other_windows = (
            (first, second) if len(first) >= len(second) else (second, first)
        )
        # Pair the fullest of other_windows with implicit empty windows, and the rest with the emptiest stored ones.
        num_pairs = max(len(windows) + len(other_windows) - num_windows, 0)
        pairs = zip(windows[:num_pairs], reversed(other_windows[:num_pairs]))
        merged = [
            (load + other_load, pieces + other_pieces)
            for (load, pieces), (other_load, other_pieces) in pairs
        ]
        del windows[:num_pairs]
        for window in merged + other_windows[num_pairs:]:
            insort(windows, window)
        imbalance = windows[-1][0] - (
            windows[0][0] if len(windows) == num_windows else 0
        )
        heapq.heappush(partitions, (-imbalance, index, windows))
    return partitions[0][2] if partitions else []


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk in split_into_chunks(batch, pc.binary_length(batch["text"])):
            yield from zip(*chunk.to_pydict().values())


def _split_into_batches(
    rows: Iterable[tuple], max_size: int
) -> Iterator[tuple[list, list[str]]]:
    """Yield a pool's document ids and texts, in several batches if skew from duplicate rows pushes it over ``max_size``."""
    doc_ids, texts, size = [], [], 0
    for _, doc_id, text in rows:
        if size > max_size:
            yield doc_ids, texts
            doc_ids, texts, size = [], [], 0
        doc_ids.append(doc_id)
        texts.append(text)
        size += len(text) + _ROW_BYTES
    yield doc_ids, texts


def _pieces(
    doc_ids: list, encoded: pa.ListArray, eos_id: int, capacity: int
) -> Iterator[tuple]:
    """Split documents into pieces, yielding (document id, start, length, token ids, document length) for each."""
    for doc_id, token_ids in zip(doc_ids, encoded):
        token_bytes = token_ids.values.to_numpy().astype(
            "<u4"
        ).tobytes() + eos_id.to_bytes(_ID_BYTES, "little")
        num_tokens = len(token_ids) + 1
        for start in range(0, num_tokens, capacity):
            piece = token_bytes[_ID_BYTES * start : _ID_BYTES * (start + capacity)]
            yield doc_id, start, len(piece) // _ID_BYTES, piece, num_tokens
