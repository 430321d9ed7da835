"""Group near-duplicate documents by 64-bit SimHash fingerprint, using deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one
segment differs by at most one bit. Treating that bit as a wildcard makes the two segments equal, so an
equi-join on single-wildcard variants finds every matching pair.

Duplicates never cause quadratic row growth. Identical fingerprints are deduplicated first. Fingerprints
that share a segment value form a bucket (the ``cell`` column), and only buckets are joined, so each
variant has at most one match. Large buckets are verified in blocks, and each block pair emits only
the edges needed to preserve connectivity.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.llm.tables import document_key, wrap_rows_with_key, map_texts
from trackerlake.operators.graph import connected_components
from trackerlake.operators.joins import join_splittable
from trackerlake.operators.ordered import get_top_k_per_group
from trackerlake.scratch import keep_beyond_scope, materialize, scratch_scope

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 1024

_SEED = 42
# Number of shingle hashes whose bits are counted per batch, which bounds memory use on long texts.
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle
    is treated as a single shingle. Null text or text without words has fingerprint zero.
    """
    return map_texts(
        partial(map, partial(_compute_simhash, shingle_words)), text, "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, so all texts
    without words form one group. Duplicate rows are preserved. Rows with a null id are matched like
    any other, and a group with only null ids has a null ``component_id``. Long texts are hashed in
    full, other columns are ignored, and empty input returns no rows.
    """
    return _assign_representatives(
        docs, shingle_words, max_distance, id_column, text_column
    ).select(
        F.col("doc.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, unchanged, choosing the smallest id (nulls last)."""
    groups = _assign_representatives(
        docs, shingle_words, max_distance, id_column, text_column
    )
    duplicate_keys = groups.filter(F.col("doc") != F.col("leader")).select("doc")
    # The materialized key has nullable fields. An implicit cast in the join would reshuffle the texts after the window.
    join_key = F.col("doc").cast(duplicate_keys.schema["doc"].dataType)
    keyed = wrap_rows_with_key(docs, id_column, text_column).withColumn("doc", join_key)
    deduplicated = get_top_k_per_group(
        keyed, ["doc"], [F.col("doc")], k=1, rank="repeat"
    )
    return deduplicated.join(duplicate_keys, "doc", "anti").select("row.*")


@scratch_scope()
def spanning_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints that span each component of the match graph."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    segment_count = max_distance // 2 + 1
    bounds = [64 * i // segment_count for i in range(segment_count + 1)]
    bucket_keys = (
        _segment_bucket(F.col("fingerprint"), low, high)
        for low, high in zip(bounds, bounds[1:])
    )
    members = fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("cell")
    )
    buckets = materialize(
        members.groupBy("cell").agg(
            F.ceil(F.count("*") / block_size).cast("int").alias("blocks"),
            F.bit_and("fingerprint").alias("in_all"),
            F.bit_or("fingerprint").alias("in_any"),
        )
    )
    blocks = materialize(
        join_splittable(members, buckets, ["cell"])
        .groupBy("cell", F.pmod(F.hash("fingerprint"), "blocks").alias("block"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("fingerprints"))
    )
    block_pairs = (
        _find_candidate_bucket_pairs(buckets, max_distance)
        .withColumn(
            "left_block", F.explode(F.sequence(F.lit(0), F.col("left_blocks") - 1))
        )
        .join(
            blocks.toDF("left_cell", "left_block", "left"), ["left_cell", "left_block"]
        )
        .withColumn(
            "right_block", F.explode(F.sequence(F.lit(0), F.col("right_blocks") - 1))
        )
        .filter(
            (F.col("left_cell") != F.col("right_cell"))
            | (F.col("left_block") <= F.col("right_block"))
        )
        .join(
            blocks.toDF("right_cell", "right_block", "right"),
            ["right_cell", "right_block"],
        )
    )
    edges = block_pairs.select("left", "right").mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "a bigint, b bigint"
    )
    return keep_beyond_scope(materialize(edges))


@scratch_scope()
def _assign_representatives(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's key (``doc``), its ``fingerprint`` and the key of its group's representative (``leader``)."""
    key = document_key(id_column, text_column)
    fingerprint_col = fingerprint(text_column, shingle_words)
    fingerprinted = keep_beyond_scope(
        materialize(docs.select(key.alias("doc"), fingerprint_col.alias("fingerprint")))
    )
    min_key = F.min_by("doc", F.struct(F.isnull("doc.id"), "doc"))
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(min_key.alias("doc"))
    )

    edges = spanning_links(distinct_fingerprints, max_distance)
    roots = connected_components(edges.withColumn("repo", F.lit(0))).select(
        F.col("node").alias("fingerprint"), "root"
    )
    with_root = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_representative = join_splittable(
        with_root, with_root.groupBy("root").agg(min_key.alias("leader")), ["root"]
    )
    return fingerprinted.join(
        keep_beyond_scope(
            materialize(with_representative.select("fingerprint", "leader"))
        ),
        "fingerprint",
    )


def _segment_bucket(fingerprints: Column, low: int, high: int) -> Column:
    """Build a bucket key from a segment's bit range and its masked, unshifted bits."""
    mask = int(np.uint64((1 << high) - (1 << low)).view(np.int64))
    bits = fingerprints.bitwiseAND(F.lit(mask).cast("bigint"))
    return F.struct(
        bits.alias("bits"), F.lit(low).alias("low"), F.lit(high).alias("high")
    )


def _find_candidate_bucket_pairs(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return bucket pairs that may contain a match: a bucket with itself, and buckets that share a variant."""
    variants = buckets.select(
        "*", F.explode(F.sequence("cell.low", F.col("cell.high") - 1)).alias("wildcard")
    )
    wildcard_bit = F.expr("shiftleft(1L, wildcard)")
    variants = variants.withColumn(
        "variant", F.col("cell.bits").bitwiseOR(wildcard_bit)
    )
    is_bit_set = F.col("variant") == F.col("cell.bits")
    # Count the bits set in every fingerprint of one bucket and none of the other. Exact for singleton buckets.
    distance_lower_bound = F.expr(
        "bit_count(l.in_all & ~r.in_any | r.in_all & ~l.in_any)"
    )
    cross_bucket_pairs = (
        variants.filter(~is_bit_set)
        .alias("l")
        .join(
            variants.filter(is_bit_set).alias("r").hint("merge"),
            ["variant", "wildcard"],
        )
        .filter(distance_lower_bound <= max_distance)
        .select("l.cell", "l.blocks", "r.cell", "r.blocks")
    )
    self_pairs = buckets.filter(F.col("in_all") != F.col("in_any")).select(
        "cell", "blocks", "cell", "blocks"
    )
    column_names = "left_cell", "left_blocks", "right_cell", "right_blocks"
    return cross_bucket_pairs.toDF(*column_names).union(self_pairs.toDF(*column_names))


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.zeros((2, 0), np.int64)]
        for left, right in zip(batch["left"], batch["right"]):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            adjacency = (
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            if adjacency.any():
                edges.extend(_build_star_edges(left, right, adjacency))
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), names=["a", "b"])


def _build_star_edges(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> Iterator[np.ndarray]:
    """For each connected component of a bipartite graph, yield edges from its smallest fingerprint to the rest."""
    left_unvisited = adjacency.any(axis=1)
    right_unvisited = np.ones(len(right), bool)
    for start in np.flatnonzero(
        left_unvisited & (adjacency & (left[:, None] != right)).any(axis=1)
    ):
        if not left_unvisited[start]:
            continue
        visited, frontier = [], [start]
        while len(frontier):
            left_unvisited[frontier] = False
            neighbors = np.flatnonzero(
                adjacency[frontier].any(axis=0) & right_unvisited
            )
            right_unvisited[neighbors] = False
            visited += [left[frontier], right[neighbors]]
            frontier = np.flatnonzero(
                adjacency[:, neighbors].any(axis=1) & left_unvisited
            )
        component = np.unique(np.concatenate(visited))
        yield np.stack(np.broadcast_arrays(component[0], component[1:]))


def _compute_simhash(shingle_words: int, text: str) -> int:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
