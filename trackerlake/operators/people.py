"""Contributor metrics: assignee workload, key-person risk, retention and maintainer ranking."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.lifecycle import is_open_on
from trackerlake.functions.numbers import ceil_div
from trackerlake.functions.times import utc_day, utc_month, within_days
from trackerlake.operators.graph import pagerank
from trackerlake.scratch import materialize


def compute_assignee_workload(
    issues: DataFrame, as_of: date, recent_days: int = 30
) -> DataFrame:
    """Rank assignees by open issues, and count their open bugs, repos with open issues and recent closures.

    Ranks are computed over distinct open issue counts to avoid sorting all assignees in one task. With n
    open issues there are at most about sqrt(2n) distinct counts, which also bounds the broadcast size.
    """
    is_open = is_open_on(as_of)
    workloads = materialize(
        issues.dropna(subset=["assignee"])
        .groupBy("assignee")
        .agg(
            F.count_if(is_open).alias("open_issues"),
            F.count_if(is_open & F.col("is_bug")).alias("open_bugs"),
            F.count_distinct(F.when(is_open, F.col("repo"))).alias("open_repos"),
            F.count_if(within_days("closed_at", as_of, recent_days)).alias(
                "closed_30d"
            ),
        )
    )
    higher_ranked_count = F.sum("count").over(
        Window.orderBy(F.desc("open_issues"))
    ) - F.col("count")
    ranks = (
        workloads.groupBy("open_issues")
        .count()
        .select("open_issues", (higher_ranked_count + 1).alias("load_rank"))
    )
    return workloads.join(F.broadcast(ranks), "open_issues").select(
        *workloads.columns, "load_rank"
    )


def compute_contributor_concentration(prs: DataFrame) -> DataFrame:
    """Compute the minimum number of authors accounting for 50% and 80% of each repo's merged pull requests.

    Authors with equal merge counts are grouped into one tier, so the window partition for a repo with
    n merges has at most about sqrt(2n) rows.
    """
    repo_window = Window.partitionBy("repo")
    tier_merges = F.col("merges_each") * F.col("authors")
    tiers = (
        prs.dropna(subset=["merged_at", "repo", "author"])
        .groupBy("repo", "author")
        .agg(F.count("*").alias("merges_each"))
        .groupBy("repo", "merges_each")
        .agg(F.count("*").alias("authors"), F.min("author").alias("first_author"))
        .withColumn(
            "merges_above",
            F.sum(tier_merges).over(repo_window.orderBy(F.desc("merges_each")))
            - tier_merges,
        )
        .withColumn("total", F.sum(tier_merges).over(repo_window))
    )

    def count_authors_for_share(share: Fraction) -> Column:
        remaining_merges = ceil_div(
            F.col("total") * share.numerator, share.denominator
        ) - F.col("merges_above")
        authors_needed = F.least(
            "authors", ceil_div(remaining_merges, F.col("merges_each"))
        )
        return F.sum(F.when(remaining_merges > 0, authors_needed))

    return tiers.groupBy("repo").agg(
        F.max("total").alias("merged_prs"),
        F.sum("authors").alias("authors"),
        F.max_by("first_author", "merges_each").alias("top_author"),
        (F.max("merges_each") / F.max("total")).alias("top_share"),
        count_authors_for_share(Fraction(1, 2)).alias("authors_for_half"),
        count_authors_for_share(Fraction(4, 5)).alias("authors_for_80"),
    )


def compute_contributor_retention(records: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly author retention, with cohorts defined by the month of first contribution."""
    cohort_activity = (
        records.filter(F.col("author").isNotNull() & (utc_day("created_at") <= as_of))
        .select("author", utc_month("created_at").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("author")))
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_after"),
        )
        .agg(F.count("*").alias("active_authors"))
    )
    # Every author is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_authors").over(Window.partitionBy("cohort_month"))
    cohorts = cohort_activity.select(
        "cohort_month",
        "months_after",
        cohort_size.alias("cohort_size"),
        "active_authors",
    )
    return cohorts.withColumn(
        "retention", F.col("active_authors") / F.col("cohort_size")
    )


def rank_maintainers(
    issues: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score users with PageRank, treating each issue as an edge from its author to its assignee."""
    assigned_to_others = issues.filter(F.col("author") != F.col("assignee"))
    edges = (
        assigned_to_others.groupBy("author", "assignee")
        .count()
        .toDF("source", "target", "weight")
    )
    ranks = pagerank(edges, iterations, damping)
    return ranks.select(
        F.col("node").alias("login"),
        "score",
        F.col("weight_in").alias("issues_received"),
    )
