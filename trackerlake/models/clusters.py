"""Unsupervised clustering of repos into segments and bugs into topics."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Normalizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.functions.numbers import indicator
from trackerlake.functions.times import add_hours, within_days
from trackerlake.models.features import extract_distinct_words
from trackerlake.operators.hotspots import LOOKBACK_DAYS
from trackerlake.operators.ordered import get_top_k_per_group
from trackerlake.scratch import materialize, materialize_and_measure

_SEED = 7
# Number of hashed word features. Each cluster centre is a dense vector of this length.
_TOPIC_FEATURES = 1 << 16
# Term frequency multiplier for title words, which are more informative than the boilerplate in a bug's body.
_TITLE_WEIGHT = 3


def repo_segments(
    issues: DataFrame, segments: int = 4, min_issues: int = 10, fast_hours: int = 168
) -> DataFrame:
    """Cluster repos with k-means on their shares of bugs, closed issues and quickly closed issues."""
    share_conditions = {
        "bug_share": F.col("is_bug"),
        "closed_share": F.col("closed_at").isNotNull(),
        "fast_share": F.col("closed_at") <= add_hours("created_at", fast_hours),
    }
    repos, repo_count = materialize_and_measure(
        issues.dropna(subset=["repo", "created_at"])
        .groupBy("repo")
        .agg(
            F.count("*").alias("issues"),
            *(
                F.avg(indicator(cond)).alias(name)
                for name, cond in share_conditions.items()
            )
        )
        .filter(F.col("issues") >= min_issues)
        .drop("issues")
    )
    if not repo_count:
        return repos.withColumn("segment", F.lit(0))

    repo_features = VectorAssembler(
        inputCols=list(share_conditions), outputCol="features"
    ).transform(repos)
    model = KMeans(k=segments, seed=_SEED, predictionCol="segment").fit(repo_features)
    return model.transform(repo_features).drop("features")


def bug_topics(
    issues: DataFrame, as_of: date, topics: int = 12, terms_per_topic: int = 6
) -> DataFrame:
    """Cluster recent bugs by their text and summarize each topic.

    Returns one row per ``topic`` with its distinctive ``terms``, counts of ``bugs``, ``open_bugs`` and
    ``repos``, the ``top_repo`` with its ``top_repo_bugs``, and the ``latest_issue_id`` as an example.
    Bugs with no words are grouped under the null topic.
    """
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    title_words, body_words = (
        F.array_except(extract_distinct_words(text), stop_words)
        for text in ("title", "body")
    )
    has_words = F.size("words") > 0
    bugs, nonempty_count = materialize_and_measure(
        issues.filter(F.col("is_bug") & within_days("created_at", as_of, LOOKBACK_DAYS))
        .withColumn(
            "words",
            F.concat(F.flatten(F.array_repeat(title_words, _TITLE_WEIGHT)), body_words),
        )
        .select("issue_id", "repo", "state", "created_at", "words"),
        measure=F.count_if(has_words),
    )

    if nonempty_count:
        clustered = (
            build_topic_pipeline(topics).fit(bugs.filter(has_words)).transform(bugs)
        )
        bugs = materialize(
            clustered.select(
                *bugs.columns, F.when(has_words, F.col("cluster")).alias("topic")
            )
        )
    else:
        bugs = bugs.withColumn("topic", F.lit(None).cast("int"))
    return _find_distinctive_terms(bugs, terms_per_topic).join(
        _topic_sizes(bugs), "topic", "right"
    )


def build_topic_pipeline(topics: int) -> Pipeline:
    """Build a k-means pipeline on L2-normalized TF-IDF vectors, so reports cluster by topic regardless of length."""
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="words", outputCol="counts", numFeatures=_TOPIC_FEATURES
            ),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
            # The block solver fails when there are fewer distinct bugs than topics.
            KMeans(
                k=topics, seed=_SEED, maxIter=15, solver="row", predictionCol="cluster"
            ),
        ]
    )


def _find_distinctive_terms(bugs: DataFrame, terms_per_topic: int) -> DataFrame:
    """Return the top words that are frequent within each topic and rare outside it."""
    topic_share = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = (
        bugs.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
        .withColumn("score", F.col("count") * topic_share)
    )
    top_terms = get_top_k_per_group(
        scored, ["topic"], [F.desc("score"), F.asc("word")], terms_per_topic, "rank"
    )
    return top_terms.groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("terms")
    )


def _topic_sizes(bugs: DataFrame) -> DataFrame:
    by_repo = bugs.groupBy("topic", "repo").agg(
        F.count("*").alias("bugs"),
        F.count_if(F.col("state") == "open").alias("open_bugs"),
        F.max(F.struct("created_at", "issue_id")).alias("latest"),
    )
    return by_repo.groupBy("topic").agg(
        F.sum("bugs").alias("bugs"),
        F.sum("open_bugs").alias("open_bugs"),
        F.count("repo").alias("repos"),
        F.min_by("repo", F.struct(-F.col("bugs"), "repo")).alias("top_repo"),
        F.max("bugs").alias("top_repo_bugs"),
        F.max("latest")["issue_id"].alias("latest_issue_id"),
    )
