"""Link pull requests to issues by closing references such as ``Fixes #12`` and by time windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.rows import explode_rows
from trackerlake.functions.times import add_hours, epoch_hour, whole_hours
from trackerlake.operators.joins import join_splittable, union_by_name
from trackerlake.operators.ordered import BlockedWindow
from trackerlake.scratch import materialize

# Tie-break order for events with the same timestamp, which makes both window bounds inclusive.
_WINDOW_OPENS, _MERGE, _WINDOW_CLOSES = -1, 0, 1


def deduplicate_issues_by_number(issues: DataFrame) -> DataFrame:
    """Return one ``issue_id`` per ``repo`` and ``number``, keeping the smallest if there are several."""
    return issues.groupBy("repo", F.col("issue_number").alias("number")).agg(
        F.min("issue_id").alias("issue_id")
    )


def get_issue_creations(issues: DataFrame) -> DataFrame:
    """Select ``repo``, ``number``, ``issue_id`` and ``created_at``, dropping rows where any is null."""
    return issues.select(
        "repo", F.col("issue_number").alias("number"), "issue_id", "created_at"
    ).dropna()


def extract_closing_references(prs: DataFrame) -> DataFrame:
    """Return one row per merged pull request and issue ``number`` in its closing references."""
    return prs.dropna(subset=["pr_id", "repo", "merged_at"]).withColumn(
        "number", F.explode("closes")
    )


def link_prs_to_issues(prs: DataFrame, issues: DataFrame) -> DataFrame:
    """Link each pull request to the first issue in its closing references that exists in the same repo."""
    prs = prs.withColumn("closing_refs", F.size("closes"))
    pr_columns = ["pr_id", "repo", "pr_number", "closing_refs"]
    # Pull requests that cannot match bypass the join to avoid skew on null join keys.
    is_linkable = (F.col("closing_refs") > 0) & F.col("repo").isNotNull()
    references = prs.filter(is_linkable).select(
        *pr_columns, F.posexplode("closes").alias("place", "number")
    )

    matched_position = F.when(F.col("issue_id").isNotNull(), F.col("place"))
    linked = (
        join_splittable(
            references, deduplicate_issues_by_number(issues), ["repo", "number"], "left"
        )
        .groupBy(*pr_columns)
        .agg(
            F.min_by("number", matched_position).alias("linked_issue"),
            F.min_by("issue_id", matched_position).alias("issue_id"),
        )
    )
    return union_by_name(linked, prs.filter(~is_linkable).select(*pr_columns))


def compute_issue_lead_times(issues: DataFrame, prs: DataFrame) -> DataFrame:
    """Compute the hours from an issue's creation to its first merged fix, split into wait and review time.

    Many issues may share a number that many pull requests reference. To avoid a many-to-many join, both
    are unioned into one timeline per number, and a reverse running aggregate finds each issue's later merges.
    """
    merges = extract_closing_references(prs).select(
        "repo",
        "number",
        F.col("merged_at").alias("at"),
        F.lit(1).alias("fixing_prs"),
        F.struct("merged_at", "pr_id", "created_at").alias("fix"),
    )
    issue_creations = get_issue_creations(issues).withColumnRenamed("created_at", "at")
    timeline = materialize(union_by_name(merges, issue_creations)).withColumn(
        "ago", -F.unix_micros("at")
    )

    # A merge has a null issue_id, so it sorts before an issue created at the same timestamp.
    reverse_window = BlockedWindow(
        keys=["repo", "number"], order=["ago", "issue_id"], block=-epoch_hour("at")
    )
    cumulative = reverse_window.running(timeline, fixing_prs=F.sum, fix=F.min)
    return cumulative.dropna(subset=["issue_id", "fix"]).select(
        "issue_id",
        "repo",
        "fixing_prs",
        "fix.pr_id",
        whole_hours("at", "fix.merged_at").alias("lead_hours"),
        whole_hours("at", "fix.created_at").alias("wait_hours"),
        whole_hours("fix.created_at", "fix.merged_at").alias("review_hours"),
    )


def find_open_issues_with_merged_fix(issues: DataFrame, prs: DataFrame) -> DataFrame:
    """Return the issues that are still ``open`` despite a merged fix, with the latest such fix.

    Merges before the issue's creation are ignored. If ``created_at`` is null, every merge qualifies.
    """
    fixes = (
        extract_closing_references(prs)
        .groupBy("repo", "number")
        .agg(F.max(F.struct("merged_at", "pr_id")).alias("fix"))
    )
    open_issues = issues.filter(F.col("state") == "open").withColumnRenamed(
        "issue_number", "number"
    )
    return (
        join_splittable(open_issues, fixes, ["repo", "number"])
        .filter(
            F.col("created_at").isNull()
            | (F.col("fix.merged_at") >= F.col("created_at"))
        )
        .select(
            "issue_id",
            "repo",
            F.col("number").alias("issue_number"),
            "fix.pr_id",
            "fix.merged_at",
        )
    )


def count_merges_before_bugs(
    issues: DataFrame, prs: DataFrame, window_hours: int = 168
) -> DataFrame:
    """Count the repo's merges in the ``window_hours`` before each bug was created, and identify the latest.

    To avoid a range join, merges and each bug's window bounds are unioned into one timeline per repo.
    The number of merges is the difference between the running counts at the two bounds.
    """
    merges = prs.dropna(subset=["repo", "merged_at"]).select(
        "repo",
        F.col("merged_at").alias("at"),
        F.lit(_MERGE).alias("event"),
        F.lit(1).alias("merges"),
        F.struct("merged_at", "pr_id").alias("latest"),
    )
    window_bounds = issues.filter(
        F.col("is_bug") & F.col("created_at").isNotNull()
    ).select(
        "repo",
        "issue_id",
        explode_rows(
            ("at", "event"),
            (add_hours("created_at", -window_hours), _WINDOW_OPENS),
            (F.col("created_at"), _WINDOW_CLOSES),
        ),
    )
    repo_window = BlockedWindow(
        keys=["repo"], order=["at", "event"], block=epoch_hour("at")
    )
    cumulative = repo_window.running(
        materialize(union_by_name(merges, window_bounds)), merges=F.sum, latest=F.max
    )

    def value_at(bound: int, value: Column) -> Column:
        return F.max(F.when(F.col("event") == bound, value))

    merge_count = value_at(_WINDOW_CLOSES, F.zeroifnull("merges")) - value_at(
        _WINDOW_OPENS, F.zeroifnull("merges")
    )
    latest_pr_id = value_at(_WINDOW_CLOSES, F.col("latest.pr_id"))
    hours_since_latest = value_at(_WINDOW_CLOSES, whole_hours("latest.merged_at", "at"))
    return (
        cumulative.filter(F.col("event") != _MERGE)
        .groupBy("issue_id", "repo")
        .agg(
            merge_count.alias("merges_7d"),
            F.when(merge_count > 0, latest_pr_id).alias("pr_id"),
            F.when(merge_count > 0, hours_since_latest).alias("hours_since_merge"),
        )
    )


def match_fixes_within_window(
    issue_creations: DataFrame, closing_refs: DataFrame, within_days: int = 60
) -> DataFrame:
    """Match issues to the closing references merged within ``within_days`` after their creation.

    Takes the outputs of ``get_issue_creations`` and ``extract_closing_references``. The join key
    includes a time bucket of ``within_days`` days, so each issue is compared with at most two buckets.
    """
    hours = within_days * 24
    created_bucket, merged_bucket = (
        F.floor(epoch_hour(column) / hours) for column in ("created_at", "merged_at")
    )
    return (
        issue_creations.withColumn(
            "period", F.explode(F.array(created_bucket, created_bucket + 1))
        )
        .join(
            closing_refs.withColumn("period", merged_bucket),
            ["repo", "number", "period"],
        )
        .filter(
            F.col("merged_at").between(
                F.col("created_at"), add_hours("created_at", hours)
            )
        )
        .select("issue_id", "pr_id", "created_at", "merged_at")
        .withColumn("lead_hours", whole_hours("created_at", "merged_at"))
    )
