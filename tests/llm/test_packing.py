"""Tests for lossless sequence packing, and for Karmarkar-Karp partitioning against a reference implementation."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.tables import assert_same_rows
from trackerlake.llm import queries, tokenizing
from trackerlake.llm.packing import (
    assemble_sequences,
    fit_windows,
    karmarkar_karp,
    pack_documents,
)
from trackerlake.llm.tokenizing import WordwiseEncoder, load_tokenizer

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\u00a0\u0301~'.,!*1aZßÉΣİ文😀",
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(queries.PACKING_TOKENIZER)


def encode_document(tokenizer, text) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    pieces_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        pieces_by_sequence[piece.sequence_id].append(piece)
    for sequence_pieces in pieces_by_sequence.values():
        assert [piece.offset for piece in sequence_pieces] == [
            0,
            *accumulate(piece.length for piece in sequence_pieces[:-1]),
        ]
    return [
        sum(piece.length for piece in sequence_pieces)
        for sequence_pieces in pieces_by_sequence.values()
    ]


def test_karmarkar_karp_outperforms_greedy_partitioning_on_textbook_example():
    assert [
        load for load, _ in karmarkar_karp(dict(enumerate([8, 7, 6, 5, 4])), 2)
    ] == [14, 16]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 20])
def test_karmarkar_karp_matches_dense_reference_implementation(count):
    lengths = random.Random(count).sample(range(1, 10**9), 60)
    partitions = [[length] + [0] * (count - 1) for length in lengths]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda loads: max(loads) - min(loads)
        )
        partitions.append(
            [a + b for a, b in zip(sorted(first), sorted(second, reverse=True))]
        )
    assert [
        load for load, _ in karmarkar_karp(dict(enumerate(lengths)), count)
    ] == sorted(partitions[0])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_assigns_each_piece_to_one_window_within_capacity(lengths):
    windows = fit_windows(lengths, 50)
    assert sorted(index for window in windows for index in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[index] for index in window) <= 50 for window in windows)


def test_adds_windows_when_minimum_window_count_is_insufficient():
    assert len(fit_windows([4] * 5, 10)) == 3


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_wordwise_encoder_matches_tokenizer_with_small_cache(tokenizer, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_WORDS", 5)
        encoder = WordwiseEncoder(tokenizer)
        for batch in (texts, texts[::-1]):
            assert encoder(pa.array(batch)).to_pylist() == [
                encode_document(tokenizer, text)[:-1] for text in batch
            ]


def test_wordwise_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordwiseEncoder(load_tokenizer(queries.CHAT_TOKENIZER))


@pytest.mark.parametrize(
    "name, wordwise",
    [(queries.PACKING_TOKENIZER, True), (queries.CHAT_TOKENIZER, False)],
)
def test_edge_case_rows_round_trip_through_packing(spark, name, wordwise):
    tokenizer = load_tokenizer(name)
    doc_rows = [*((n, generate_text(n, 3 * n)) for n in range(60)), *EDGE_CASE_ROWS]
    packed = pack_documents(
        create_documents_df(spark, doc_rows),
        tokenizer,
        2,
        128,
        wordwise,
        pool_bytes=200_000,
    )
    pieces = packed.collect()
    assert max(sequence_lengths(pieces)) == 128

    expected = Counter(
        (doc_id, start, len(ids), *ids[start : start + 128])
        for doc_id, ids in (
            (doc_id, encode_document(tokenizer, text)) for doc_id, text in doc_rows
        )
        for start in range(0, len(ids), 128)
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, pad_id=7, capacity=128).collect()
    }
    ids = {
        sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for sequence_id, row in sequences.items()
    }
    actual = (
        (
            p.doc_id,
            p.start,
            p.doc_tokens,
            *ids[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in pieces
    )
    assert Counter(actual) == expected
    for sequence_id, row in sequences.items():
        assert ids[sequence_id][row.length :] == [7] * (
            0 if row.length.bit_count() == 1 else 128 - row.length
        )


def test_packing_is_independent_of_partitioning_with_many_duplicate_rows(
    spark, tokenizer
):
    docs = create_documents_df(
        spark,
        [(0, generate_text(0, 20))] * 300
        + [(n, generate_text(n, n)) for n in range(1, 90)],
    )
    single_partition_result, multi_partition_result = (
        pack_documents(docs.repartition(n), tokenizer, 2, 256, pool_bytes=4000)
        for n in (1, 7)
    )
    assert_same_rows(single_partition_result, multi_partition_result)
    assert (
        max(sequence_lengths(single_partition_result.collect())) <= 256
        and single_partition_result.filter("doc_id = 0").count() == 300
    )


def test_packs_sample_documents_with_high_utilization(spark, sample_dir, tokenizer):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    ids = {
        doc.doc_id: np.array(encode_document(tokenizer, doc.text), "<u4")
        for doc in docs
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        for p in pieces
    )
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, ids.values())) > 0.98 * 4096 * len(lengths)
