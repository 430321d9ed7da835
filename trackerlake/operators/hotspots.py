"""Bug hotspot metrics by label, day, sliding window and label co-occurrence."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.labels import BUG, filter_labels_containing
from trackerlake.functions.numbers import indicator
from trackerlake.functions.times import utc_day, whole_days, within_days
from trackerlake.operators.calendar import Calendar, sum_over_spans
from trackerlake.operators.joins import join_null_safe
from trackerlake.operators.ordered import get_top_k_per_group
from trackerlake.operators.quantiles import MEDIAN, compute_exact_quantiles
from trackerlake.scratch import materialize

HOTSPOT_FIELDS = ("repo", "labels", "created_at", "closed_at")

# Defaults for the lookback period, the counting window and the number of hotspots reported.
LOOKBACK_DAYS = 60
WINDOW_DAYS = 30
TOP_HOTSPOTS = 15


def bug_hotspots(
    issues: DataFrame,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
    window_days: int = WINDOW_DAYS,
    keyword: str = BUG,
) -> DataFrame:
    """Count recently opened and closed issues per repo and bug label, with the median days to close.

    Only issues created within ``lookback_days`` are included, once per label occurrence. The counts
    cover ``window_days``. The median is the exact lower median over the full lookback period.
    """
    recent_issues = issues.filter(within_days("created_at", as_of, lookback_days))
    return compute_exact_quantiles(
        recent_issues.withColumn(
            "label", F.explode(filter_labels_containing("labels", keyword))
        ),
        keys=["repo", "label"],
        value=whole_days("created_at", "closed_at"),
        quantiles={"median_close_days": MEDIAN},
        sums={
            "opened_30d": indicator(within_days("created_at", as_of, window_days)),
            "closed_30d": indicator(within_days("closed_at", as_of, window_days)),
        },
    )


def hotspot_sort_order() -> list[Column]:
    """Return the hotspot sort order. Repo and label break ties to keep reports deterministic."""
    return [F.desc("opened_30d"), F.asc("repo"), F.asc("label")]


def get_top_hotspots(
    hotspots: DataFrame, top_k: int = TOP_HOTSPOTS, per: str | None = None
) -> DataFrame:
    """Return the ``top_k`` hotspots with a ``hotspot_rank``, overall or for each value of the column ``per``."""
    if per:
        return get_top_k_per_group(
            hotspots, [per], hotspot_sort_order(), top_k, "hotspot_rank"
        )
    top_hotspots = hotspots.orderBy(*hotspot_sort_order()).limit(top_k)
    return top_hotspots.withColumn(
        "hotspot_rank", F.row_number().over(Window.orderBy(*hotspot_sort_order()))
    )


def compute_historical_hotspots(
    issues: DataFrame, calendar: Calendar, top_k: int = TOP_HOTSPOTS
) -> DataFrame:
    """Compute the top hotspots as of each calendar date, counting only events before that date.

    All dates are computed in one pass: each bug is exploded only to the dates whose lookback includes it.
    """
    created = utc_day("created_at")
    closed = utc_day("closed_at")
    first_as_of = calendar.on_or_after(F.date_add(created, 1))
    hotspots = (
        issues.withColumn("label", F.explode(filter_labels_containing("labels", BUG)))
        .withColumn(
            "as_of",
            F.explode(
                calendar.days_from(first_as_of, F.date_add(created, LOOKBACK_DAYS + 1))
            ),
        )
        .groupBy("as_of", "repo", "label")
        .agg(
            F.count_if(F.datediff("as_of", created).between(1, WINDOW_DAYS)).alias(
                "opened_30d"
            ),
            F.count_if(F.datediff("as_of", closed).between(1, WINDOW_DAYS)).alias(
                "closed_30d"
            ),
        )
    )
    top_hotspots = get_top_hotspots(hotspots, top_k, per="as_of")
    return top_hotspots.select(
        "as_of", "hotspot_rank", "repo", "label", "opened_30d", "closed_30d"
    )


def detect_bug_spikes(
    issues: DataFrame, start: date, as_of: date, min_bugs: int = 3, min_ratio: int = 5
) -> DataFrame:
    """Find days when a repo's new bug count reached both ``min_bugs`` and ``min_ratio`` times its trailing mean."""
    trailing_window = (
        Window.partitionBy("repo")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-WINDOW_DAYS, -1)
    )
    opened = F.col("bugs_opened")
    prior = F.col("prior_30d")
    is_spike = (opened >= min_bugs) & (opened * WINDOW_DAYS >= prior * min_ratio)
    return (
        issues.withColumn("date", utc_day("created_at"))
        .filter(
            F.col("is_bug")
            & F.col("date").between(start - timedelta(WINDOW_DAYS), as_of)
        )
        .groupBy("repo", "date")
        .agg(F.count("*").alias("bugs_opened"))
        .withColumn("prior_30d", F.zeroifnull(F.sum(opened).over(trailing_window)))
        .filter(is_spike & (F.col("date") >= start))
        .withColumn("ratio", F.try_divide(opened, prior / WINDOW_DAYS))
    )


def extract_bug_occurrences(issues: DataFrame) -> DataFrame:
    """Explode issues into one row per bug label, dropping rows with a null ``issue_id`` or ``created_at``."""
    return (
        issues.dropna(subset=["issue_id", "created_at"])
        .withColumn("label", F.explode(filter_labels_containing("labels", BUG)))
        .select("repo", "label", "issue_id", utc_day("created_at").alias("created"))
    )


def find_high_volume_bug_windows(
    occurrences: DataFrame, min_bugs: int = 5, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Find the sliding windows in which a repo's bug label had at least ``min_bugs`` new issues.

    A window starts every midnight. ``occurrences`` must be distinct. Each is represented as a span of
    window start dates instead of being exploded into every window. If versions of an issue have
    different creation dates, its spans are trimmed so that they do not overlap.
    """
    issue_window = Window.partitionBy("repo", "label", "issue_id").orderBy("created")
    start = F.greatest(
        F.date_sub("created", window_days - 1),
        F.date_add(F.lag("created").over(issue_window), 1),
    )
    spans = occurrences.withColumns(
        {"start": start, "stop": F.date_add("created", 1), "bugs_opened": F.lit(1)}
    )
    windows = sum_over_spans(
        spans, ["repo", "label"], Calendar(date.min, date.max), ["bugs_opened"]
    )
    return windows.filter(F.col("bugs_opened") >= min_bugs).select(
        F.col("day").alias("window_start"),
        F.date_add("day", window_days).alias("window_end"),
        "repo",
        "label",
        "bugs_opened",
    )


def count_missed_bug_labels(issues: DataFrame) -> DataFrame:
    """Count issues not flagged as bugs only because label matching is case-sensitive, e.g. ``Bug``."""
    case_variants = F.filter(
        F.array_distinct("labels"), lambda label: label.rlike(f"(?i){BUG}")
    )
    missed = issues.filter(~F.col("is_bug")).withColumn(
        "label", F.explode(case_variants)
    )
    return missed.groupBy("repo", "label").agg(
        F.count("*").alias("missed_issues"),
        F.count_if(F.col("state") == "open").alias("missed_open"),
    )


def compute_label_cooccurrence(issues: DataFrame, min_issues: int = 2) -> DataFrame:
    """Compute confidence and lift for each pair of a bug label and a non-bug label in a repo.

    Pairs are generated only within each issue's label array. Null is a wildcard on either side,
    so a single aggregation yields the pair counts, per-label counts and repo totals.
    """
    bug_labels = filter_labels_containing(F.array_distinct("labels"), BUG)
    other_labels = F.array_except("labels", bug_labels)
    counts = materialize(
        issues.withColumn(
            "bug_label", F.explode(F.array_append(bug_labels, F.lit(None)))
        )
        .withColumn("other_label", F.explode(F.array_append(other_labels, F.lit(None))))
        .groupBy("repo", "bug_label", "other_label")
        .count()
    )

    any_bug = F.col("bug_label").isNull()
    any_other = F.col("other_label").isNull()
    count = F.col("count")
    pairs = counts.filter(
        ~any_bug & ~any_other & (count >= min_issues)
    ).withColumnRenamed("count", "together")
    bug_label_counts = counts.filter(~any_bug & any_other).select(
        "repo", "bug_label", count.alias("with_bug")
    )
    other_label_counts = counts.filter(any_bug & ~any_other).select(
        "repo", "other_label", count.alias("with_other")
    )
    repo_counts = counts.filter(any_bug & any_other).select(
        "repo", count.alias("in_repo")
    )

    pairs = join_null_safe(pairs, bug_label_counts, ["repo", "bug_label"])
    pairs = join_null_safe(pairs, other_label_counts, ["repo", "other_label"])
    pairs = join_null_safe(pairs, repo_counts, ["repo"])
    return (
        pairs.withColumn("confidence", F.col("together") / F.col("with_bug"))
        .withColumn(
            "lift", F.col("confidence") / (F.col("with_other") / F.col("in_repo"))
        )
        .select("repo", "bug_label", "other_label", "together", "confidence", "lift")
    )
