"""Predictions for new issues and pull requests. Each model is trained on earlier records only."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.lifecycle import cycle_hours
from trackerlake.functions.times import add_hours, midnight
from trackerlake.models.features import (
    GroupEffect,
    TextClassifier,
    sigmoid,
    extract_distinct_words,
)
from trackerlake.operators.joins import join_splittable
from trackerlake.scratch import materialize, materialize_and_measure

# Pull request line or file counts above this limit are treated as unknown.
_MAX_VALID_PR_SIZE = 1_000_000

# Prior weights: the evidence a repo or author needs before its own history outweighs the global estimate.
_CLOSURE_PRIORS = {"repo": 3.0, "author": 20.0}
_CYCLE_TIME_PRIORS = {"repo": 2.0, "author": 10.0}
# Smoothing pseudocounts that keep rules and cues with few observations from scoring highly by chance.
_RULE_PRIOR = 2
_CUE_PRIOR = 20


def predict_bug_label(issues: DataFrame, score_from: date) -> DataFrame:
    """Train a bug text classifier on labelled issues created before ``score_from`` and score all other issues."""
    is_labelled = F.size("labels") > 0
    in_training = is_labelled & (F.col("created_at") < midnight(score_from))
    issues = materialize(
        issues.select(
            "issue_id",
            TextClassifier.terms(),
            F.when(is_labelled, F.col("is_bug")).alias("is_bug"),
            in_training.eqNullSafe(True).alias("in_training"),
        )
    )
    classifier = TextClassifier.fit(
        issues.filter("in_training"), "is_bug", regularization=0.05
    )
    scored = classifier.with_log_odds(issues.filter(~F.col("in_training")))
    return scored.select(
        "issue_id", "is_bug", sigmoid("log_odds").alias("bug_probability")
    )


def predict_issue_closure(
    issues: DataFrame, score_from: date, as_of: date, within_days: int = 30
) -> DataFrame:
    """Predict the probability that each issue created on or after ``score_from`` is closed ``within_days``.

    Training uses only issues whose outcome window had ended by that date. A text classifier provides
    the initial estimate, which is then corrected for repo and author effects.
    """
    created = F.col("created_at")
    horizon = timedelta(within_days)
    closed_in_time = (
        (F.col("closed_at") <= add_hours(created, 24 * within_days))
        .eqNullSafe(True)
        .alias("in_time")
    )
    issues = materialize(
        issues.select(
            "issue_id",
            "repo",
            "author",
            created,
            TextClassifier.terms(),
            closed_in_time,
        )
    )
    training = issues.filter(created < midnight(score_from - horizon))

    classifier = TextClassifier.fit(
        training, "in_time", regularization=1.0, iterations=8
    )
    training = materialize(
        classifier.with_log_odds(training).select(
            "repo", "author", "in_time", "log_odds"
        )
    )
    scored = classifier.with_log_odds(issues.filter(created >= midnight(score_from)))

    # Each correction is one Newton step of a logistic regression on that column alone.
    probability = sigmoid("log_odds")
    residual = F.col("in_time").cast("int") - probability
    weight = probability * (1 - probability)
    for column, prior in _CLOSURE_PRIORS.items():
        effect = GroupEffect.fit(training, column, residual, weight, prior)
        training = effect.correct(training, "log_odds")
        scored = effect.correct(scored, "log_odds")

    outcome_if_known = F.when(created < midnight(as_of - horizon), F.col("in_time"))
    return scored.select(
        "issue_id",
        outcome_if_known.alias("closed_in_30d"),
        probability.alias("close_probability"),
    )


def predict_pr_cycle_time(prs: DataFrame, score_from: date) -> DataFrame:
    """Predict the hours to merge for each pull request created on or after ``score_from``.

    Fits a linear regression of log hours on log size using pull requests merged before that date,
    then corrects for repo and author effects.
    """
    features = _size_features()
    actual_hours = F.when(F.col("merged_at") >= F.col("created_at"), cycle_hours())
    in_training = F.col("actual_hours").isNotNull() & (
        F.col("merged_at") < midnight(score_from)
    )
    prs, training_count = materialize_and_measure(
        prs.withColumns(
            {
                **features,
                "actual_hours": actual_hours,
                "log_hours": F.log1p(actual_hours),
            }
        ),
        measure=F.count_if(in_training),
    )

    if training_count:
        prs = VectorAssembler(inputCols=list(features), outputCol="features").transform(
            prs
        )
        estimator = LinearRegression(
            labelCol="log_hours",
            predictionCol="estimate",
            regParam=0.01,
            solver="normal",
        )
        prs = estimator.fit(prs.filter(in_training)).transform(prs)
    else:
        prs = prs.withColumn("estimate", F.lit(0.0))

    residual = F.col("log_hours") - F.col("estimate")
    for column, prior in _CYCLE_TIME_PRIORS.items():
        prs = GroupEffect.fit(
            prs.filter(in_training), column, residual, F.lit(1), prior
        ).correct(prs, "estimate")

    predicted_hours = F.expm1(F.greatest("estimate", F.lit(0.0)))
    scored = prs.filter(F.col("created_at") >= midnight(score_from))
    return scored.select(
        "pr_id", "actual_hours", predicted_hours.alias("predicted_hours")
    )


def suggest_assignees(issues: DataFrame, score_from: date) -> DataFrame:
    """Suggest one of the repo's past assignees for each issue created on or after ``score_from``.

    A *cue* is a categorical feature: a title word, a label, the author, or the repo itself. Each cue
    seen in a repo yields a rule that predicts its most frequent assignee there. Each issue uses its
    highest-confidence matching rule, which avoids comparing it with every assignee.
    """
    cues = F.concat(
        F.array(F.lit("repo"), F.concat_ws(":", F.lit("author"), "author")),
        F.transform(
            F.array_distinct("labels"), lambda label: F.concat(F.lit("label:"), label)
        ),
        extract_distinct_words("title", prefix="title:"),
    )
    issues = issues.dropna(subset=["repo"]).select(
        "issue_id", "repo", "assignee", "created_at", cues.alias("cues")
    )
    issue_cues = materialize(issues).withColumn("cue", F.explode("cues"))
    is_new = F.col("created_at") >= midnight(score_from)
    rules = _learn_assignment_rules(
        issue_cues.filter(~is_new & F.col("assignee").isNotNull())
    )

    top_suggestion = F.min_by("suggested", F.struct(-F.col("trust"), "suggested"))
    return (
        issue_cues.filter(is_new)
        # Force a sort-merge join: Spark's size estimates ignore the explode and could trigger a broadcast.
        .join(rules.hint("merge"), ["cue", "repo"])
        .groupBy("issue_id", "repo", "assignee")
        .agg(top_suggestion.alias("suggested"))
    )


def _size_features() -> dict[str, Column]:
    features = {}
    for name, size in {
        "lines": F.try_add("additions", "deletions"),
        "files": F.col("changed_files"),
    }.items():
        valid_size = F.when(size.between(0, _MAX_VALID_PR_SIZE), size)
        features[f"log_{name}"] = F.log1p(F.zeroifnull(valid_size))
        features[f"unknown_{name}"] = valid_size.isNull().cast("double")
    return features


def _learn_assignment_rules(assignments: DataFrame) -> DataFrame:
    """Return the ``suggested`` assignee for each repo and cue, with a confidence score in ``trust``.

    Confidence is the rule's precision within its repo multiplied by the cue's reliability across all
    repos. Reliability measures how often two issues with the same repo and cue share an assignee.
    """
    count = F.col("count")
    rules = materialize(
        assignments.groupBy("repo", "cue", "assignee")
        .count()
        .groupBy("repo", "cue")
        .agg(
            F.min_by("assignee", F.struct(-count, "assignee")).alias("suggested"),
            (F.max(count) / (F.sum(count) + _RULE_PRIOR)).alias("precision"),
            (F.sum(count) - 1).alias("repeats"),
            (F.sum(count * (count - 1)) / F.sum(count)).alias("agreeing_repeats"),
        )
    )
    reliability = (F.sum("agreeing_repeats") + 1) / (F.sum("repeats") + _CUE_PRIOR)
    cue_reliability = rules.groupBy("cue").agg(reliability.alias("reliability"))
    # Round so that floating-point summation order does not affect tie-breaking.
    confidence = F.round(F.col("precision") * F.col("reliability"), 9)
    return join_splittable(rules, cue_reliability, ["cue"]).select(
        "repo", "cue", "suggested", confidence.alias("trust")
    )
