"""Resolve transitive mentions between records into duplicate chains and groups of related work items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.operators.graph import connected_components, find_roots
from trackerlake.operators.joins import join_splittable, union_by_name
from trackerlake.operators.links import deduplicate_issues_by_number
from trackerlake.scratch import materialize


def find_duplicate_roots(issues: DataFrame) -> DataFrame:
    """Follow each issue marked ``Duplicate of #n`` to the original report, or into a cycle."""
    issues = materialize(
        issues.select("issue_id", "repo", "issue_number", "duplicate_of")
    )
    duplicate_refs = issues.select(
        "repo", F.col("issue_id").alias("node"), F.col("duplicate_of").alias("number")
    )
    parents = (
        join_splittable(
            duplicate_refs, deduplicate_issues_by_number(issues), ["repo", "number"]
        )
        .select("repo", "node", F.col("issue_id").alias("parent"))
        .filter(F.col("node") != F.col("parent"))
    )
    return find_roots(parents).select(
        F.col("node").alias("issue_id"),
        "repo",
        F.col("parent").alias("parent_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        F.col("root").isNull().alias("ends_in_cycle"),
    )


def group_work_items(issues: DataFrame, prs: DataFrame) -> DataFrame:
    """Group each repo's issue and pull request numbers into connected components of the mention graph."""
    records = union_by_name(
        issues.select("repo", F.col("issue_number").alias("number"), "mentions"),
        prs.select("repo", F.col("pr_number").alias("number"), "mentions"),
    )
    items = materialize(records.dropna())
    mentions = items.select(
        "repo", F.col("number").alias("a"), F.explode("mentions").alias("b")
    )
    existing_numbers = items.select("repo", F.col("number").alias("b")).distinct()
    members = connected_components(
        join_splittable(mentions, existing_numbers, ["repo", "b"], "left_semi")
    )

    roots = members.groupBy("repo", "root").agg((F.count("*") + 1).alias("group_size"))
    nodes = union_by_name(
        join_splittable(members, roots, ["repo", "root"]),
        roots.withColumn("node", F.col("root")),
    )
    return nodes.select(
        "repo",
        F.col("node").alias("number"),
        F.col("root").alias("group_number"),
        "group_size",
    )
