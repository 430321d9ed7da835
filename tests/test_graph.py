"""Test graph algorithms against brute-force results on long chains, cycles and hubs."""

import random
from collections import Counter

import pytest
from pyarrow.dataset import dataset
from pyspark.sql import DataFrameWriter

from tests.tables import create_df, collect_sorted_rows
from trackerlake.operators.blockers import blocker_reach
from trackerlake.operators.graph import (
    connected_components,
    find_roots,
    run_multi_source_bfs,
)
from trackerlake.operators.people import rank_maintainers

BLOCKED_ISSUES_SCHEMA = "issue_id bigint, repo string, issue_number bigint, state string, blocked_by array<bigint>"


def shortest_path_lengths(edges, source) -> dict:
    """Return the shortest path length from ``source`` to every other reachable node."""
    distances, frontier, depth = {source: 0}, {source}, 0
    while frontier:
        frontier, depth = {
            dst for src, dst in edges if src in frontier
        } - distances.keys(), depth + 1
        distances |= dict.fromkeys(frontier, depth)
    del distances[source]
    return distances


def reach_by_brute_force(issues) -> list[tuple]:
    """Compute the expected ``blocker_reach`` rows for the issues of a single repo."""
    edges = [
        (a[0], b[0]) for a in issues for b in issues if a[2] in b[4] and a is not b
    ]
    repo = issues[0][1]
    open_ids = {issue[0] for issue in issues if issue[3] == "open"}
    return [
        (
            i,
            repo,
            list(depths.values()).count(1),
            len(depths),
            len(open_ids & depths.keys()),
            max(depths.values()),
        )
        for i in sorted(open_ids)
        if (depths := shortest_path_lengths(edges, i))
    ]


def create_single_repo_df(spark, columns_ddl: str, rows):
    return create_df(
        spark, f"repo string, {columns_ddl}", [("a/x", *row) for row in rows]
    )


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 1001)]
    cycle_with_tail = [(2000, 2001), (2001, 2002), (2002, 2000)] + [
        (node, node - 1) for node in range(2003, 2100)
    ]
    roots_df = find_roots(
        create_single_repo_df(
            spark, "node bigint, parent bigint", chain + cycle_with_tail
        )
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycle_with_tail
    ]
    assert collect_sorted_rows(roots_df.select("node", "root", "depth")) == expected


def test_connected_components_on_shuffled_path_and_hub(spark):
    path = random.Random(3).sample(range(200), 200)
    hub = [(999, leaf) for leaf in range(500, 600)]
    edges = [*zip(path, path[1:]), *hub, *hub, (700, 700)]
    components_df = connected_components(
        create_single_repo_df(spark, "a bigint, b bigint", edges)
    )
    assert collect_sorted_rows(components_df.drop("repo")) == [
        (n, 0) for n in range(1, 200)
    ] + [(n, 500) for n in [*range(501, 600), 999]]


def test_multi_source_bfs_on_random_graph_with_long_chain(spark):
    random_node = random.Random(4).randrange
    edges = [(random_node(60), random_node(60)) for _ in range(150)] + [
        (node, node + 1) for node in range(60, 80)
    ]
    sources_df = spark.range(81).selectExpr(
        "'a/x' repo", "id node", "id div 64 block", "shiftleft(1L, int(id % 64)) bits"
    )
    edges_df = create_single_repo_df(
        spark, "node bigint, target bigint, length int", [(*edge, 1) for edge in edges]
    )
    actual = [
        (64 * block + bit, node, distance)
        for frontier_df in run_multi_source_bfs(sources_df, edges_df)
        for block, _, node, distance, bitmask in collect_sorted_rows(frontier_df)
        for bit in range(64)
        if distance and bitmask >> bit & 1
    ]
    assert sorted(actual) == sorted(
        (src, dst, distance)
        for src in range(81)
        for dst, distance in shortest_path_lengths(edges, src).items()
    )


@pytest.mark.parametrize("numbers, most_blockers", [(60, 2), (150, 2), (200, 1)])
def test_blocker_reach_with_duplicate_issue_numbers_and_cycles(
    spark, numbers, most_blockers
):
    rng = random.Random(numbers)
    issues = [
        (
            i,
            "a/x",
            rng.choice([None, *range(numbers)]),
            rng.choice(["open", "open", "closed", None]),
            blocked_by,
        )
        for i in range(150)
        for blocked_by in [
            rng.sample(
                range(numbers), min(most_blockers, rng.choice([0, 1, 1, 1, 1, 2]))
            )
        ]
    ]
    # Add a deep tree with two converging branches, and a cycle with a tail.
    issues += [
        (i, "a/x", i, "open", [i - rng.randint(1, 3)] if i != 1020 else [1015, 1019])
        for i in range(1000, 1060)
    ]
    issues += [
        (i, "a/x", i, "open", [i - 1 if i != 2000 else 2004]) for i in range(2000, 2010)
    ]
    assert collect_sorted_rows(
        blocker_reach(create_df(spark, BLOCKED_ISSUES_SCHEMA, issues))
    ) == reach_by_brute_force(issues)


def test_blocker_reach_on_many_small_repos_with_chains_and_cycles(spark):
    rng = random.Random(7)

    def generate_repo_issues(first_id: int) -> list[tuple]:
        size = rng.randint(1, 9)
        numbers = [*range(size), *rng.choices([None, *range(size)], k=rng.randrange(4))]
        blocker_sets = [
            {((n or 0) - 1) % size, *rng.choices(range(size), k=rng.random() < 0.2)}
            for n in numbers
        ]
        return [
            (
                first_id + i,
                str(first_id),
                n,
                rng.choice(["open", "open", "closed"]),
                [*blockers][rng.random() < 0.07 :],
            )
            for i, (n, blockers) in enumerate(zip(numbers, blocker_sets))
        ]

    repos = [generate_repo_issues(20 * repo_index) for repo_index in range(1500)]
    reach_df = blocker_reach(
        create_df(
            spark,
            BLOCKED_ISSUES_SCHEMA,
            [issue for issues in repos for issue in issues],
        )
    )
    assert collect_sorted_rows(reach_df) == [
        row for issues in repos for row in reach_by_brute_force(issues)
    ]


def test_blocker_reach_uses_linear_space_on_long_chains_merges_and_cycles(
    spark, monkeypatch
):
    n = 20_000
    chain = [(i, [i - 1]) for i in range(n)]
    graphs = {
        "chain": chain,
        "cycle": [(0, [n - 1]), *chain[1:]],
        "merge": [*chain, (n, [n - 1]), (n + 1, [n - 1]), (n + 2, [n, n + 1])],
    }
    issues = [
        (i, repo, i, "open", blockers)
        for repo, graph in graphs.items()
        for i, blockers in graph
    ]
    expected = [
        *((i, "chain", 1, *[n - 1 - i] * 3) for i in range(n - 1)),
        *((i, "cycle", 1, *[n - 1] * 3) for i in range(n)),
        *(
            (i, "merge", 1 + (i == n - 1), n + 2 - i, n + 2 - i, n + 1 - i)
            for i in range(n)
        ),
        *((i, "merge", 1, 1, 1, 1) for i in (n, n + 1)),
    ]
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(dataset(path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    assert collect_sorted_rows(
        blocker_reach(create_df(spark, BLOCKED_ISSUES_SCHEMA, issues))
    ) == sorted(expected)
    assert max(row_counts) < 2 * len(issues) and len(row_counts) < 100


def test_maintainer_rank_matches_weighted_pagerank(spark, scratch_tables):
    rng = random.Random(5)
    issues = [
        (rng.choice([None, "bot", "bot", *"abcde"]), rng.choice([None, *"cdefgA"]))
        for _ in range(80)
    ]
    weights = Counter(
        (author, assignee)
        for author, assignee in issues
        if author and assignee and author != assignee
    )
    out_weight, in_weight = (
        Counter(edge[endpoint] for edge in weights.elements()) for endpoint in (0, 1)
    )
    logins = sorted(out_weight | in_weight)

    scores = dict.fromkeys(logins, 1 / len(logins))
    for _ in range(20):
        scores = {
            dst: 0.15 / len(logins)
            + 0.85
            * sum(
                scores[src]
                * (
                    weights[src, dst] / out_weight[src]
                    if out_weight[src]
                    else 1 / len(logins)
                )
                for src in logins
            )
            for dst in logins
        }
    ranks_df = rank_maintainers(
        create_df(spark, "author string, assignee string", issues)
    )
    assert collect_sorted_rows(ranks_df) == [
        (login, pytest.approx(scores[login], rel=1e-9), in_weight[login])
        for login in logins
    ]
    assert scratch_tables() == 2
