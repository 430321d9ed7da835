"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
)
from tests.tables import create_df, collect_sorted_rows
from trackerlake.llm import queries
from trackerlake.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    spanning_links,
)


def simhash(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def all_links(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return component_by_node


def groups_by_brute_force(docs) -> Counter:
    hashed_docs = [(doc_id, simhash(text)) for doc_id, text in docs]
    fingerprints = [value for _, value in hashed_docs]
    groups = components(fingerprints, all_links(fingerprints))
    docs_with_ids = [
        (doc_id, value) for doc_id, value in hashed_docs if doc_id is not None
    ]
    min_doc_ids = {
        fingerprint: min(
            (doc_id for doc_id, value in docs_with_ids if value in groups[fingerprint]),
            default=None,
        )
        for fingerprint in groups
    }
    return Counter(
        (doc_id, fingerprint, min_doc_ids[fingerprint])
        for doc_id, fingerprint in hashed_docs
    )


def test_groups_near_duplicates_and_edge_case_rows(spark):
    original_words = generate_text(1, 3000).split()
    near_duplicates = [(n, " ".join(original_words[20 * n :])) for n in range(12)]
    normalization_cases = [
        (20, "Short  TEXT"),
        (21, "short\ttext\n"),
        (22, "É"),
        (23, "é"),
        (24, "short\u00a0text"),
    ]
    docs_df = create_documents_df(
        spark, near_duplicates + normalization_cases + EDGE_CASE_ROWS
    )
    expected = groups_by_brute_force(
        near_duplicates + normalization_cases + EDGE_CASE_ROWS
    )
    actual = Counter(
        (doc_id, value % 2**64, group)
        for doc_id, value, group in near_duplicate_groups(docs_df).collect()
    )
    assert actual == expected
    assert len({value for _, value, group in expected if group == 0}) > 2

    deduplicated_df = drop_near_duplicates(docs_df)
    # ID 9006 has two different texts, so it is the representative of two groups.
    representative_ids = Counter([*{group for *_, group in expected}, 9006])
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted_rows(deduplicated_df.select("doc_id"))
        )
        == representative_ids
    )
    assert_extra_columns_preserved(deduplicated_df, docs_df)


def test_deduplication_shuffles_text_once(spark, capsys):
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [
        (1, "one text"),
        (1, "one text"),
        (2, "One text"),
        (None, "one text"),
        (3, None),
        (None, "another"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(no_broadcast_spark, "doc_id bigint, text string", texts)
    )
    assert Counter(deduplicated_df.collect()) == Counter(
        [(1, "one text"), (3, None), (None, "another")]
    )

    deduplicated_df.explain("formatted")
    plan = capsys.readouterr().out
    final_exchange_ids = re.findall(
        r"Exchange \((\d+)\)", plan.split("== Initial Plan ==")[0]
    )
    exchange_inputs = dict(re.findall(r"\((\d+)\) Exchange\nInput (.*)", plan))
    assert (
        sum(
            bool(re.search(r"\b(row|text)#", exchange_inputs.get(exchange_id, "")))
            for exchange_id in final_exchange_ids
        )
        == 1
    )


@pytest.mark.parametrize(
    "distance, block_size", [(4, 1024), (4, 16), (0, 16), (1, 16), (3, 16), (7, 16)]
)
def test_connected_components_match_brute_force(spark, distance, block_size):
    rng = random.Random(distance)

    def generate_neighbours(centre, count, flip_counts):
        return {
            centre
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice(flip_counts)))
            for _ in range(count)
        }

    unsigned = generate_neighbours(rng.getrandbits(64), 700, range(6))
    for _ in range(150):
        unsigned |= generate_neighbours(
            rng.getrandbits(64), 4, [0, distance, distance + 1]
        )
    fingerprints = [value - 2**63 for value in unsigned]

    edges = collect_sorted_rows(
        spanning_links(
            create_df(spark, "fingerprint bigint", [*zip(fingerprints)]),
            distance,
            block_size,
        )
    )
    assert components(fingerprints, edges) == components(
        fingerprints, all_links(fingerprints, distance)
    )


def test_dense_group_produces_far_fewer_edges_than_pairs(spark):
    fingerprints_df = spark.range(4096).toDF("fingerprint")
    edges = collect_sorted_rows(spanning_links(fingerprints_df, 4))
    assert len(components(range(4096), set(edges))[0]) == 4096
    assert len(edges) < 20 * 4096


def test_near_duplicates_match_brute_force_on_sample_data(spark, sample_dir):
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in groups_by_brute_force(docs)
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_dir)) == sorted(
        expected
    )
