"""Tests for greedy string tiling against brute force, and for benchmark contamination in synthetic documents."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
)
from tests.tables import create_df, collect_sorted_rows
from trackerlake.llm import decontamination
from trackerlake.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    greedy_tiles,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEM_WORDS = generate_text(1, 40).split()


def tiles_by_brute_force(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def get_match_length(i, t):
        length = 0
        while (
            i + length < len(item)
            and t + length < len(text)
            and None is not item[i + length] == text[t + length]
        ):
            length += 1
        return length

    while item and text:
        i, t = max(
            product(range(len(item)), range(len(text))),
            key=lambda offsets: get_match_length(*offsets),
        )
        if (length := get_match_length(i, t)) < min_match:
            break
        tiles.append((i, t, length))
        item[i : i + length] = text[t : t + length] = [None] * length
    return sorted(tiles)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_karp_rabin_greedy_tiling_matches_brute_force(item, text, min_match):
    assert greedy_tiles(item, text, min_match) == tiles_by_brute_force(
        item, text, min_match
    )


def test_detects_reordered_and_reformatted_passages_among_edge_case_rows(spark):
    chunks = [
        " ".join(BENCHMARK_ITEM_WORDS[start : start + 8]) for start in range(0, 40, 8)
    ]
    texts_by_id = {
        1: f"{generate_text(2, 30)} 𝒵 {', '.join(BENCHMARK_ITEM_WORDS).upper()}! {generate_text(3, 30)}",
        2: f" {generate_text(4, 5)} ".join(reversed(chunks)),
        3: f"{generate_text(5, 120_000)} {' '.join(BENCHMARK_ITEM_WORDS[:20])}",
        4: " ".join(BENCHMARK_ITEM_WORDS[:19]),
        5: " and again ".join([chunks[0]] * 9),
        6: " so ".join(
            " ".join(BENCHMARK_ITEM_WORDS[start : start + 3])
            for start in range(0, 40, 3)
        ),
    }
    docs = create_documents_df(
        spark,
        [
            *texts_by_id.items(),
            (1, texts_by_id[1]),
            (None, texts_by_id[2]),
            *EDGE_CASE_ROWS,
        ],
    )
    items = [
        (8, " ".join(BENCHMARK_ITEM_WORDS)),
        (7, " ".join(BENCHMARK_ITEM_WORDS)),
        (7, " ".join(BENCHMARK_ITEM_WORDS)),
        (9, None),
        (None, ""),
        (10, "same row"),
    ]
    benchmark = create_df(spark, BENCHMARK_SCHEMA, items)

    flags = flag_contaminated(docs, benchmark, min_coverage=0.5).collect()
    leaks = [
        (row.doc_id or 0, row.leaked_items, row.item_id, row.coverage, len(row.tiles))
        for row in flags
        if row[1]
    ]
    assert len(flags) == docs.count()
    assert sorted(leaks) == [
        (0, 2, 7, 1, 5),
        (1, 2, 7, 1, 1),
        (1, 2, 7, 1, 1),
        (2, 2, 7, 1, 5),
        (3, 2, 7, 0.5, 1),
    ]
    assert all(row[2:] == (0, None, 0, []) for row in flags if not row.contaminated)
    (tile,) = next(row.tiles for row in flags if row.doc_id == 1)
    assert (
        texts_by_id[1][tile.start : tile.end] == ", ".join(BENCHMARK_ITEM_WORDS).upper()
    )

    result = drop_contaminated(docs, benchmark, min_coverage=0.5)
    expected = create_documents_df(
        spark, [*list(texts_by_id.items())[3:], *EDGE_CASE_ROWS]
    )
    assert collect_sorted_rows(result.select("doc_id", "text")) == collect_sorted_rows(
        expected.select("doc_id", "text")
    )
    assert_extra_columns_preserved(result, docs)


@pytest.mark.parametrize("filter_cells", [1, 1 << 22])
def test_no_false_negatives_with_shared_phrases_or_saturated_filter(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(filter_cells)
    phrases = [generate_text(seed, rng.randint(2, 6)) for seed in range(14)]
    items, texts = (
        [" ".join(rng.choices(phrases, range(1, 15), k=k)) for _ in range(25)]
        for k in (4, 5)
    )

    def iter_leak_coverages(text):
        for item in items:
            covered_words = sum(
                length
                for *_, length in tiles_by_brute_force(item.split(), text.split(), 3)
            )
            if 10 * covered_words >= 7 * len(item.split()):
                yield covered_words / len(item.split())

    docs = create_documents_df(spark, [*enumerate(texts)])
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [*enumerate(items)])
    result = flag_contaminated(docs, benchmark, min_match=3, min_coverage=0.7)
    expected = [
        (len(coverages), pytest.approx(max(coverages, default=0)))
        for coverages in map(list, map(iter_leak_coverages, texts))
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result.select("doc_id", "leaked_items", "coverage")
        )
    ] == expected
    assert len({count for count, _ in expected}) > 2


def test_handles_empty_tables(spark):
    assert drop_contaminated(
        create_documents_df(spark, EDGE_CASE_ROWS),
        create_df(spark, BENCHMARK_SCHEMA, []),
    ).count() == len(EDGE_CASE_ROWS)
    assert flag_contaminated(
        create_documents_df(spark, []),
        create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(BENCHMARK_ITEM_WORDS))]),
    ).isEmpty()
