"""Graph algorithms implemented as iterative joins.

No step collects a component or a node's neighbours into a single task: every step is either a join
whose skewed partitions Spark can split, or an aggregation with a map-side combine. Each iteration is
materialized to shared scratch storage, so losing an executor only recomputes that iteration.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.operators.joins import join_splittable, union_by_name
from trackerlake.scratch import (
    keep_beyond_scope,
    materialize,
    materialize_and_measure,
    release,
    scratch_scope,
)

# Pointer jumps per iteration. Three jumps quadruple the distance covered.
_JUMPS_PER_PASS = 3
_PASSES_PER_REPORT = 16


def find_roots(parents: DataFrame) -> DataFrame:
    """Add the chain's ``root`` and the node's ``depth`` to each (``repo``, ``node``, ``parent``) row.

    Both are null if the chain ends in a cycle. With pointer jumping, the number of iterations is
    logarithmic in the longest chain. Each iteration resolves the shallowest unresolved chain, so
    once an iteration resolves nothing, only cyclic chains remain.
    """
    is_unresolved = ~F.col("resolved")
    initial_columns = {
        "root": F.col("parent"),
        "depth": F.lit(1).cast("bigint"),
        "resolved": F.lit(False),
    }
    chains, unresolved_count = materialize_and_measure(
        parents.withColumns(initial_columns)
    )

    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        active = chains.filter(is_unresolved)
        for _ in range(_JUMPS_PER_PASS):
            active = _jump_pointers(active, chains)
        previous_chains = chains
        previous_count = unresolved_count
        chains, unresolved_count = materialize_and_measure(
            union_by_name(chains.filter("resolved"), active), F.count_if(is_unresolved)
        )
        release(previous_chains)

    resolved_columns = {
        name: F.when(F.col("resolved"), F.col(name)) for name in ("root", "depth")
    }
    return chains.withColumns(resolved_columns).drop("resolved")


@scratch_scope()
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected edges (``repo``, ``a``, ``b``) to the smallest node in its component.

    Returns ``repo``, ``node`` and ``root`` for all non-root nodes. Each iteration links every node
    to its smallest lower-valued neighbour and contracts the resulting trees to their roots. The node
    count at least halves every two iterations, and completed components drop out immediately.
    """
    edges, edge_count = materialize_and_measure(_canonicalize_edges(edges))
    members = edges.limit(0).toDF("repo", "node", "root")
    while edge_count:
        parents = edges.groupBy("repo", F.col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        roots = find_roots(parents).select("repo", "node", "root")
        members = union_by_name(_replace_with_roots(members, "root", roots), roots)
        previous_edges = edges
        edges, edge_count = materialize_and_measure(
            _canonicalize_edges(
                _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)
            )
        )
        release(previous_edges)
    return keep_beyond_scope(materialize(members))


def run_multi_source_bfs(sources: DataFrame, edges: DataFrame) -> Iterator[DataFrame]:
    """Compute shortest distances from multiple sources without storing a row per (source, node) pair.

    ``sources`` assigns each source (``repo``, ``node``) a ``block`` and one of that block's 64 ``bits``.
    Edges are directed from ``node`` to ``target`` and have a positive ``length``. Each iteration advances
    every block to its next distance. Each node keeps one bitmask per block of the sources that visited it.

    Yields, in batches of iterations, the ``bits`` of each ``block`` that first reached a ``node`` at
    distance ``steps``. A batch is released when the generator resumes, so aggregate it before continuing.
    """
    keys = ["block", "repo", "node"]
    pending = sources.select(*keys, "bits", F.lit(0).cast("bigint").alias("due"))
    visited = pending.select(*keys, F.col("bits").alias("seen")).limit(0)
    is_first_visit = F.col("due").isNull() & (F.col("bits") != 0)
    buffered_states = []
    while True:
        state, row_count = materialize_and_measure(
            union_by_name(visited, pending)
            .transform(
                join_splittable,
                pending.groupBy("block").agg(F.min("due").alias("steps")),
                ["block"],
            )
            .groupBy(*keys, "steps", F.nullif("due", "steps").alias("due"))
            .agg(
                *(F.zeroifnull(F.bit_or(name)).alias(name) for name in ("seen", "bits"))
            )
            .withColumn("bits", F.expr("bits & ~seen"))
        )
        if buffered_states and (
            not row_count or len(buffered_states) == _PASSES_PER_REPORT
        ):
            yield union_by_name(*buffered_states).filter(is_first_visit).select(
                *keys, "steps", "bits"
            )
            release(*buffered_states)
            buffered_states = []
        if not row_count:
            return release(state)
        buffered_states.append(state)
        visited = state.filter(F.col("due").isNull()).select(
            *keys, F.expr("seen | bits").alias("seen")
        )
        frontier = state.filter(is_first_visit).join(edges, ["repo", "node"])
        frontier = frontier.withColumns(
            {"node": F.col("target"), "due": F.col("steps") + F.col("length")}
        )
        pending = union_by_name(state.dropna(subset=["due"]), frontier).select(
            *keys, "bits", "due"
        )


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over distinct edges (``source``, ``target``, ``weight``).

    Returns ``node``, ``score`` and ``weight_in``. A score is the sum of the node's incoming contributions
    plus a uniform share of the remaining rank mass, so iterations only track nodes with incoming edges.
    """
    edges = materialize(edges)
    endpoints = union_by_name(
        edges.select(
            F.col("source").alias("node"), F.col("weight").alias("weight_out")
        ),
        edges.select(F.col("target").alias("node"), F.col("weight").alias("weight_in")),
    )
    weights = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("weight_out", "weight_in")
    )
    nodes, node_count = materialize_and_measure(endpoints.groupBy("node").agg(*weights))
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"), "weight_in")

    transitions = materialize(
        edges.withColumnRenamed("source", "node")
        .join(nodes, "node")
        .select(
            "node",
            "target",
            (damping * F.col("weight") / F.col("weight_out")).alias("share"),
        )
    )
    received = nodes.select("node", F.lit(0.0).alias("received")).limit(0)
    score = F.lit(1 / node_count)
    for _ in range(iterations):
        contributions = transitions.join(received, "node", "left").withColumn(
            "flow", F.col("share") * score
        )
        by_target = contributions.groupBy(F.col("target").alias("node")).agg(
            F.sum("flow").alias("received")
        )
        previous_received = received
        received, total_received = materialize_and_measure(by_target, F.sum("received"))
        release(previous_received)
        score = F.zeroifnull("received") + (1 - total_received) / node_count
    release(edges, transitions)
    return nodes.join(received, "node", "left").select(
        "node", score.alias("score"), "weight_in"
    )


def _jump_pointers(active: DataFrame, chains: DataFrame) -> DataFrame:
    """Extend each active chain with the chain starting at its last node, or mark it resolved if there is none."""
    successors = chains.select(
        "repo",
        F.col("node").alias("root"),
        F.struct("root", "depth", "resolved").alias("onward"),
    )
    updated_columns = {
        "root": F.coalesce("onward.root", "root"),
        "depth": F.col("depth") + F.zeroifnull("onward.depth"),
        "resolved": F.coalesce("onward.resolved", F.lit(True)),
    }
    return (
        active.join(successors, ["repo", "root"], "left")
        .withColumns(updated_columns)
        .drop("onward")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order the endpoints so that ``a < b``, and deduplicate."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        "repo", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmatched nodes unchanged."""
    joined = df.join(roots.toDF("repo", column, "_root"), ["repo", column], "left")
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)
