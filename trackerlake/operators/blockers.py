"""Count the issues that each issue transitively blocks through mentions such as ``blocked by #12``.

Computing the full transitive closure would be quadratic, so the graph is reduced first:

- Issues that share a number form one node, and numbers that block nothing are not nodes.
- Issues blocked by the same numbers are aggregated into one *queue* with their counts.
- Trees are collapsed by summing their totals.
- A *chain* of nodes with one incoming and one outgoing edge is contracted to a single weighted edge,
  anywhere in the graph. A simple cycle is a chain from its smallest number back to that number.
- Only the remaining *junctions* are searched with BFS, 64 at a time as bitsets, keeping only totals.

Trees and chains take a number of iterations logarithmic in their length. The BFS takes one iteration
per distinct distance between junctions.

The *reach* of a queue or node has four columns: the number of blocked ``issues``, how many are
``open``, the maximum ``depth``, and the number of issues at that depth (``deepest``). A *cycle depth*
(``own_depth``) is the distance from a node back to the queue containing one of its own issues.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.numbers import indicator
from trackerlake.functions.rows import explode_rows
from trackerlake.operators.graph import run_multi_source_bfs
from trackerlake.operators.joins import join_splittable, union_by_name
from trackerlake.scratch import (
    keep_beyond_scope,
    materialize,
    materialize_and_measure,
    release,
    scratch_scope,
)

_REACH_COLUMNS = ("issues", "open", "depth", "deepest")


@scratch_scope()
def blocker_reach(issues: DataFrame) -> DataFrame:
    """Count the issues that each open issue blocks, directly and transitively at any depth."""
    issues = materialize(
        issues.dropna(subset=["repo"]).select(
            "issue_id",
            "repo",
            F.col("issue_number").alias("number"),
            F.col("state").eqNullSafe("open").alias("is_open"),
            F.sort_array("blocked_by").alias("queue"),
        )
    )
    blocked = issues.filter(F.size("queue") > 0)
    mentions = blocked.select(
        "repo", F.explode("queue").alias("source"), F.col("number").alias("target")
    )
    blockers = materialize(
        mentions.groupBy("repo", F.col("source").alias("number")).count()
    )
    partial_reach, cycle_depths = _compute_partial_reach(
        blocked, mentions, blockers.drop("count")
    )
    reach_by_number = _aggregate_reach(partial_reach).join(blockers, ["repo", "number"])

    # An issue on a cycle is reachable from its own node and must be excluded from its own counts.
    own_depth = F.col("own_depth")
    is_only_deepest = (own_depth == F.col("depth")) & (F.col("deepest") == 1)
    reach = (
        join_splittable(issues.filter("is_open"), reach_by_number, ["repo", "number"])
        .join(cycle_depths, ["repo", "number", "queue"], "left")
        .select(
            "issue_id",
            "repo",
            (F.col("count") - indicator(own_depth == 1)).alias("blocks_directly"),
            (F.col("issues") - indicator(own_depth.isNotNull())).alias("blocks_total"),
            (F.col("open") - indicator(own_depth.isNotNull())).alias("blocks_open"),
            (F.col("depth") - indicator(is_only_deepest)).cast("int").alias("depth"),
        )
    )
    return keep_beyond_scope(materialize(reach.filter(F.col("blocks_directly") > 0)))


def _compute_partial_reach(
    blocked: DataFrame, mentions: DataFrame, blockers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the partial aggregates of each blocker's reach, along with the cycle depths."""
    queues = (
        blocked.groupBy("repo", "queue")
        .agg(F.count("*").alias("issues"), F.count_if("is_open").alias("open"))
        .withColumns({"depth": F.lit(1), "deepest": F.col("issues")})
    )
    edges = mentions.join(
        blockers.withColumnRenamed("number", "target"), ["repo", "target"], "left_semi"
    ).distinct()
    queues, edges = map(
        materialize, _collapse_trees(materialize(queues), materialize(edges))
    )
    chains = _find_chains(queues, edges)

    # A chain is reachable only through its head junction, so its issues are attributed to that junction.
    junction_edges = edges.join(
        chains.select("repo", F.col("number").alias("source")),
        ["repo", "source"],
        "anti",
    )
    paths = materialize(
        junction_edges.join(
            chains.withColumnRenamed("number", "target"), ["repo", "target"], "left"
        )
    )
    chain_entries = paths.dropna(subset=["end"]).withColumnRenamed("source", "head")
    # In the BFS, a number shares its node with the queue blocked only by that number. A queue with
    # multiple blockers is one extra hop from each, so its depth is decremented to compensate.
    is_shared = F.size("queue") > 1
    node_totals = union_by_name(
        queues.withColumns(
            {"node": F.col("queue"), "depth": F.col("depth") - indicator(is_shared)}
        ),
        chain_entries.withColumns(
            {"node": F.array("head"), "depth": F.col("steps") + 1}
        ),
    )
    contracted_edges = union_by_name(
        paths.withColumn("target", F.array(F.coalesce("end", "target"))),
        queues.filter(is_shared).select(
            "repo", F.explode("queue").alias("source"), F.col("queue").alias("target")
        ),
    ).select(
        "repo",
        F.array("source").alias("node"),
        "target",
        (F.zeroifnull("steps") + 1).alias("length"),
    )
    cycle_queries = union_by_name(
        blocked.select("repo", "number", F.col("queue").alias("node")),
        chain_entries.select(
            "repo", F.col("end").alias("number"), F.array("head").alias("node")
        ),
    )
    junctions = blockers.join(chains, ["repo", "number"], "left_anti")
    junction_reach, distances = _search_from_junctions(
        junctions,
        contracted_edges,
        node_totals.select("repo", "node", *_REACH_COLUMNS),
        cycle_queries,
    )

    chain_reach, chain_cycle_depths = _compute_chain_reach(
        chains, chain_entries, edges, queues, junction_reach, distances
    )
    cycle_depths = distances.withColumnRenamed("node", "queue").withColumn(
        "own_depth", F.col("steps") + indicator(~is_shared)
    )
    return union_by_name(junction_reach, chain_reach), union_by_name(
        cycle_depths.drop("steps"), chain_cycle_depths
    )


def _collapse_trees(queues: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace the queue blocked by each tree's root with the tree's totals, and drop the edges within the tree."""
    trees = _aggregate_trees(queues, edges).withColumns(
        {"source": F.col("number"), "queue": F.array("number")}
    )
    remaining_queues = queues.join(trees, ["repo", "queue"], "left_anti")
    remaining_edges = edges.join(trees, ["repo", "source"], "left_anti")
    return (
        union_by_name(trees.select(*queues.columns), remaining_queues),
        remaining_edges,
    )


def _aggregate_trees(queues: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the total reach of each node whose descendants form a tree, with no merging branches or cycles.

    Uses pointer doubling: in each iteration, a node propagates its totals to its ``ancestor`` and then
    points to that node's ancestor, doubling the levels covered. A node whose ancestor never becomes
    null is on or downstream of a cycle.
    """
    in_degrees = edges.groupBy("repo", "target").count()
    has_single_parent = F.col("count") == 1
    endpoints = join_splittable(edges, in_degrees, ["repo", "target"]).select(
        "repo",
        explode_rows(
            ("number", "ancestor", "tangled"),
            (F.col("target"), F.when(has_single_parent, F.col("source")), False),
            (F.col("source"), None, ~has_single_parent),
        ),
    )
    direct_queues = queues.withColumn("number", F.explode("queue")).withColumn(
        "tangled", F.size("queue") > 1
    )

    partial_reach = previous = union_by_name(direct_queues, endpoints)
    levels, previous_active_count = 1, None
    while True:
        nodes, active_count = materialize_and_measure(
            _aggregate_reach(partial_reach, "ancestor", "tangled"), F.count("ancestor")
        )
        release(previous)
        if active_count in (0, previous_active_count):
            return nodes.filter(F.col("ancestor").isNull() & ~F.col("tangled"))

        active_nodes = nodes.dropna(subset=["ancestor"])
        next_ancestors = nodes.select("repo", F.col("number").alias("via"), "ancestor")
        partial_reach = union_by_name(
            nodes.filter(F.col("ancestor").isNull()),
            active_nodes.withColumnRenamed("ancestor", "via").join(
                next_ancestors, ["repo", "via"]
            ),
            _offset_reach_depth(active_nodes, F.lit(levels))
            .drop("number")
            .withColumnRenamed("ancestor", "number"),
        )
        previous = nodes
        levels = 2 * levels
        previous_active_count = active_count


def _find_chains(queues: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each chain node's ``end`` junction, the ``steps`` to it, and the issue counts along the path.

    ``last`` is the node preceding the end. It identifies the chain, and its queue holds the ``deepest`` issues.
    """
    endpoints = edges.select(
        "repo",
        explode_rows(
            ("number", "end", "ways_in"),
            (F.col("source"), F.col("target"), 0),
            (F.col("target"), None, 1),
        ),
    )
    chain_nodes = (
        union_by_name(endpoints, queues.withColumn("number", F.explode("queue")))
        .groupBy("repo", "number")
        .agg(
            (
                (F.count("end") == 1)
                & (F.sum("ways_in") <= 1)
                & (F.max(F.array_size("queue")) == 1)
            ).alias("passes"),
            *(F.max(name).alias(name) for name in ("end", "issues", "open", "deepest")),
        )
    )
    initial_state = {
        "steps": F.lit(1).cast("bigint"),
        "last": F.col("number"),
        "smallest": F.col("number"),
    }
    chain_nodes = materialize(
        chain_nodes.filter("passes").drop("passes").withColumns(initial_state)
    )
    segments = _apply_pointer_doubling(chain_nodes)
    non_min_cycle_nodes = segments.filter(
        ~F.col("ended") & (F.col("number") != F.col("smallest"))
    )
    cycle_chains = _apply_pointer_doubling(
        chain_nodes.join(non_min_cycle_nodes, ["repo", "number"], "left_semi")
    )
    return (
        union_by_name(segments.filter("ended"), cycle_chains)
        .select(*chain_nodes.columns)
        .drop("smallest")
    )


def _apply_pointer_doubling(segments: DataFrame) -> DataFrame:
    """Double each segment until it has ``ended`` at a junction or found the ``smallest`` number in its cycle."""
    sum_columns = ("steps", "issues", "open")
    replace_columns = ("end", "last", "deepest")
    ended = F.coalesce("onward.ended", F.lit(True))
    updates = {
        **{name: F.col(name) + F.zeroifnull(f"onward.{name}") for name in sum_columns},
        **{name: F.coalesce(f"onward.{name}", name) for name in replace_columns},
        "smallest": F.least("smallest", "onward.smallest"),
        "ended": ended,
        "learned": ended | (F.col("onward.smallest") < F.col("smallest")),
    }
    segments, unfinished = materialize_and_measure(
        segments.withColumn("ended", F.lit(False))
    )
    while unfinished:
        current = segments.drop("learned")
        previous = segments
        successors = current.select(
            "repo", F.col("number").alias("end"), F.struct("*").alias("onward")
        )
        extended = (
            current.filter(~F.col("ended"))
            .join(successors, ["repo", "end"], "left")
            .withColumns(updates)
            .drop("onward")
        )
        should_continue = F.bool_or("learned") & ~F.bool_and("ended")
        segments, unfinished = materialize_and_measure(
            union_by_name(current.filter("ended"), extended), should_continue
        )
        release(previous)
    return segments


def _search_from_junctions(
    junctions: DataFrame, edges: DataFrame, node_totals: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Sum ``node_totals`` over the nodes each junction reaches, and find its ``steps`` to the nodes in ``queries``.

    A junction's two deepest levels are separate partial aggregates. All other levels are combined
    into one with a null depth.
    """
    indexed = junctions.sortWithinPartitions("repo", "number").withColumn(
        "id", F.monotonically_increasing_id()
    )
    sources = materialize(indexed).withColumns(
        {
            "block": F.shiftright("id", 6),
            "bit": F.pmod("id", F.lit(64)).cast("int"),
            "node": F.array("number"),
        }
    )
    edges = materialize(edges)
    node_totals = materialize(node_totals)
    queries = materialize(
        queries.join(sources.drop("node"), ["repo", "number"]).distinct()
    )
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("bits", bit) == 1
    )
    depth_rank = F.row_number().over(
        Window.partitionBy("block", "bit").orderBy(F.desc("depth"))
    )

    levels = distances = ()
    for frontier in run_multi_source_bfs(
        sources.withColumn("bits", F.expr("shiftleft(1L, bit)")), edges
    ):
        reached = _offset_reach_depth(
            frontier.join(node_totals, ["repo", "node"]), F.col("steps")
        )
        all_levels = _sum_by_depth(
            union_by_name(*levels, reached.withColumn("bit", F.explode(set_bits))),
            "block",
            "bit",
        )
        compacted = _sum_by_depth(
            all_levels.withColumn("depth", F.when(depth_rank <= 2, F.col("depth"))),
            "block",
            "bit",
        )
        matched_queries = frontier.join(queries, ["block", "repo", "node"]).filter(
            F.getbit("bits", "bit") == 1
        )
        all_distances = union_by_name(
            *distances, matched_queries.select("repo", "number", "node", "steps")
        )
        outdated = (*levels, *distances)
        levels = [materialize(compacted)]
        distances = [materialize(all_distances)]
        release(*outdated)
    if not levels:
        empty_df = sources.join(node_totals, ["repo", "node"]).withColumn(
            "steps", F.lit(0)
        )
        return empty_df.select("repo", "number", *_REACH_COLUMNS), empty_df.select(
            "repo", "number", "node", "steps"
        )
    return (
        materialize(
            levels[0]
            .join(sources, ["block", "bit"])
            .select("repo", "number", *_REACH_COLUMNS)
        ),
        distances[0],
    )


def _compute_chain_reach(
    chains: DataFrame,
    chain_entries: DataFrame,
    edges: DataFrame,
    queues: DataFrame,
    junction_reach: DataFrame,
    distances: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Derive the partial reach of chain nodes from the junctions' reach, plus the depths of cycles through chains.

    A chain node reaches the rest of its chain and everything reachable from the end junction. If the
    end leads back to the head, its reach already includes the whole chain and only the depth needs
    correcting: traversal around the cycle stops at the queue preceding the node, rather than at the
    chain's last queue.
    """
    end_reach = chains.select("repo", "number", "end", "steps").join(
        junction_reach.withColumnRenamed("number", "end"), ["repo", "end"]
    )
    cycles = (
        chain_entries.withColumn("node", F.array("head"))
        .join(
            distances.withColumnsRenamed({"number": "end", "steps": "steps_back"}),
            ["repo", "end", "node"],
        )
        .select(
            "repo",
            "last",
            "end",
            (F.col("steps_back") + F.col("steps") + 1).alias("own_depth"),
        )
    )
    predecessor_queues = edges.select(
        "repo", F.col("target").alias("number"), F.array("source").alias("queue")
    )
    chain_queues = chains.select("repo", F.array("number").alias("queue")).join(
        queues, ["repo", "queue"]
    )
    cycle_nodes = materialize(
        chains.join(cycles, ["repo", "last", "end"])
        .join(predecessor_queues, ["repo", "number"])
        .join(
            chain_queues.select("repo", "queue", F.col("issues").alias("reached_last")),
            ["repo", "queue"],
            "left",
        )
    )
    depth_corrections = explode_rows(
        ("depth", "deepest"),
        (F.col("own_depth") + F.col("steps"), -F.col("deepest")),
        (F.col("own_depth"), F.col("reached_last")),
    )
    chain_reach = union_by_name(
        _offset_reach_depth(end_reach, F.col("steps")),
        chains.join(cycle_nodes, ["repo", "number"], "left_anti").withColumn(
            "depth", F.col("steps")
        ),
        cycle_nodes.select("repo", "number", depth_corrections),
    )
    cycle_depths = union_by_name(
        cycle_nodes,
        cycles.withColumns({"number": F.col("end"), "queue": F.array("last")}),
    )
    return chain_reach.select("repo", "number", *_REACH_COLUMNS), cycle_depths.select(
        "repo", "number", "queue", "own_depth"
    )


def _offset_reach_depth(reach: DataFrame, steps: Column) -> DataFrame:
    """Offset the depth so that the reach is relative to a node ``steps`` edges upstream."""
    return reach.withColumn("depth", F.col("depth") + steps)


def _sum_by_depth(partial_reach: DataFrame, *keys: str) -> DataFrame:
    return partial_reach.groupBy(*keys, "depth").agg(
        *(F.sum(name).alias(name) for name in ("issues", "open", "deepest"))
    )


def _aggregate_reach(partial_reach: DataFrame, *max_columns: str) -> DataFrame:
    """Combine each node's partial reach aggregates, taking the maximum of each column in ``max_columns``."""
    sum_exprs = [F.sum(name).alias(name) for name in ("issues", "open")]
    max_exprs = [F.max(name).alias(name) for name in max_columns]
    depth = F.when(F.col("deepest") > 0, F.col("depth"))
    return (
        partial_reach.groupBy("repo", "number", "depth")
        .agg(*sum_exprs, *max_exprs, F.sum("deepest").alias("deepest"))
        .groupBy("repo", "number")
        .agg(
            *sum_exprs,
            *max_exprs,
            F.max(depth).alias("depth"),
            F.max_by("deepest", depth).alias("deepest"),
        )
    )
