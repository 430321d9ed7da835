"""Evaluate the models on held-out records."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.tables import (
    issue,
    pull_request,
    raw_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from trackerlake.models import clusters, predictions
from trackerlake.queries import learning
from trackerlake.queries.common import SCORE_FROM, current_issues
from trackerlake.queries.plain_sql import load_ground_truth_sql


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(scored_pdf: pd.DataFrame, label_col: str, score_col: str) -> float:
    labeled_pdf = scored_pdf.dropna(subset=[label_col])
    is_positive = labeled_pdf[label_col].astype(bool)
    score_diffs = (
        labeled_pdf[score_col][is_positive].to_numpy()[:, None]
        - labeled_pdf[score_col][~is_positive].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def test_bug_classifier_exceeds_auc_threshold(spark, sample_dir):
    assert (
        area_under_roc(
            to_pandas(learning.predict_bug_label(spark, sample_dir)),
            "is_bug",
            "bug_probability",
        )
        > 0.85
    )


def test_closure_classifier_exceeds_auc_threshold(spark, sample_dir):
    scored_pdf = to_pandas(learning.predict_issue_closure(spark, sample_dir))
    assert area_under_roc(scored_pdf, "closed_in_30d", "close_probability") > 0.68


def test_cycle_time_model_beats_training_median_baseline(spark, sample_dir):
    ((median,),) = collect_sorted_rows(
        run_sql(sample_dir, load_ground_truth_sql("earlier_median_cycle_hours"))
    )
    log_pdf = np.log1p(
        to_pandas(learning.predict_pr_cycle_time(spark, sample_dir)).dropna()
    )
    log_mae = (log_pdf.actual_hours - log_pdf.predicted_hours).abs().mean()
    assert log_mae < 0.8 * (log_pdf.actual_hours - np.log1p(median)).abs().mean()


def test_suggested_assignees_come_from_training_set_and_beat_most_frequent_baseline(
    spark, sample_dir
):
    train_pdf = run_sql(
        sample_dir, load_ground_truth_sql("earlier_assignees")
    ).to_pandas()
    scored_pdf = to_pandas(learning.suggest_assignees(spark, sample_dir))
    assert set(zip(scored_pdf.repo, scored_pdf.suggested)) <= set(
        zip(train_pdf.repo, train_pdf.assignee)
    )

    labeled_pdf = scored_pdf.dropna()
    most_frequent = labeled_pdf.repo.map(train_pdf.groupby("repo").assignee.first())
    assert (labeled_pdf.suggested == labeled_pdf.assignee).mean() > 2 * (
        most_frequent == labeled_pdf.assignee
    ).mean()


def test_repo_segments_form_compact_clusters(spark, sample_dir):
    features_pdf = to_pandas(learning.repo_segments(spark, sample_dir)).set_index(
        ["repo", "segment"]
    )
    segments = features_pdf.index.get_level_values("segment")
    centroids = features_pdf.groupby("segment").mean()
    squared_distances = (
        (features_pdf.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (
        squared_distances[np.arange(len(features_pdf)), segments].sum()
        < ((features_pdf - features_pdf.mean()) ** 2).to_numpy().sum() / 2
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    titles = (
        ["The login token expired"] * 30 + ["Chart axis is blank"] * 20 + [None] * 3
    )
    bugs = [
        issue(n, f"a/{n % 2}", ["bug"], title=title, created_at="2025-06-01T00:00:00Z")
        for n, title in enumerate(titles, 1)
    ]
    out_of_window_bug = issue(99, labels=["bug"], title="Printer on fire")
    topics_df = learning.bug_topics(
        spark, write_tables(tmp_path, raw_issues=raw_rows([*bugs, out_of_window_bug]))
    )
    assert collect_sorted_rows(
        topics_df.select(
            "bugs", "terms", "repos", "top_repo", "top_repo_bugs", "latest_issue_id"
        )
    ) == [
        (3, None, 2, "a/1", 2, 53),
        (20, ("axis", "blank", "chart"), 2, "a/0", 10, 50),
        (30, ("expired", "login", "token"), 2, "a/0", 15, 30),
    ]


def test_topic_features_cover_entire_vocabulary(spark):
    bugs_df = spark.range(25_000).selectExpr("array(concat('word', id)) AS words")
    features_df = clusters.build_topic_pipeline(2).fit(bugs_df).transform(bugs_df)
    assert all(
        row.features.numNonzeros() == 1
        for row in features_df.select("features").collect()
    )


def test_held_out_labels_do_not_leak_into_bug_classifier(spark, sample_dir):
    issues_df = current_issues(
        spark, sample_dir, "title", "body", "labels", "is_bug", "created_at"
    )
    flipped_df = issues_df.withColumn(
        "is_bug",
        F.col("is_bug") == F.expr("created_at < TIMESTAMP '2025-05-01 00:00:00Z'"),
    )
    original_scores_df, flipped_scores_df = (
        predictions.predict_bug_label(df, SCORE_FROM).drop("is_bug")
        for df in (issues_df, flipped_df)
    )
    assert dict(collect_sorted_rows(flipped_scores_df)) == pytest.approx(
        dict(collect_sorted_rows(original_scores_df))
    )


@pytest.mark.parametrize(
    "model, targets",
    [
        (learning.predict_bug_label, "bug_label_targets"),
        (learning.predict_issue_closure, "closure_targets"),
        (learning.predict_pr_cycle_time, "cycle_time_targets"),
        (learning.suggest_assignees, "assignee_targets"),
        (learning.repo_segments, "repo_shares"),
    ],
)
def test_every_edge_case_record_gets_a_prediction(spark, awkward_dir, model, targets):
    actual = collect_sorted_rows(model(spark, awkward_dir))
    assert [row[:-1] for row in actual] == collect_sorted_rows(
        run_sql(awkward_dir, load_ground_truth_sql(targets))
    )
    assert actual and all(
        isinstance(row[-1], str) or 0 <= row[-1] < np.inf for row in actual
    )


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write synthetic training records from March and held-out records from May (numbered from 101).

    Crashes are bugs assigned to kim, and feature requests are assigned to lee. Only a/quick closes issues,
    and large pull requests take ten days to merge. The last held-out record of each kind has no useful signal.
    """
    bug_report = {
        "title": "Crash on save",
        "labels": ["bug"],
        "assignee": {"login": "kim"},
    }
    feature_request = {
        "title": "Wish for themes",
        "labels": ["feature"],
        "assignee": {"login": "lee"},
    }
    quick_repo = {"repo": "a/quick", "closed_at": "2025-03-04T00:00:00Z"}
    slow_repo = {"repo": "a/slow"}
    train_fields = [
        template | repo_fields
        for template in (bug_report, feature_request, feature_request)
        for repo_fields in (quick_repo, slow_repo)
    ] * 10
    held_out_fields = {"created_at": "2025-05-05T00:00:00Z"}
    issues = [
        *(issue(n, **fields) for n, fields in enumerate(train_fields)),
        issue(
            101,
            "a/quick",
            title="x " * 20_000 + "CRASH, cannot save",
            **held_out_fields,
        ),
        issue(102, "a/slow", title="A wish", **held_out_fields),
        issue(103, "a/slow", title={"no": "text"}, **held_out_fields),
    ]
    small_pr = {"additions": 1, "deletions": 1, "merged_at": "2025-03-03T02:00:00Z"}
    large_pr = {"additions": 900, "deletions": 100, "merged_at": "2025-03-13T00:00:00Z"}
    prs = [
        *(
            pull_request(n, **fields)
            for n, fields in enumerate([small_pr, large_pr] * 20)
        ),
        pull_request(101, additions=2, deletions=0, **held_out_fields),
        pull_request(102, additions=0, deletions=1000, **held_out_fields),
        pull_request(
            103,
            None,
            additions=2**63 - 1,
            deletions=1,
            changed_files=-1,
            **held_out_fields,
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        raw_issues=raw_rows(issues),
        raw_prs=raw_rows(prs),
    )


def predicted(df) -> list:
    return [row[-1] for row in collect_sorted_rows(df)]


def test_bug_classifier_detects_keywords_at_end_of_long_title(spark, planted_dir):
    bug_score, feature_score, no_text_score = predicted(
        learning.predict_bug_label(spark, planted_dir)
    )
    assert 0 < feature_score < no_text_score < 0.5 < bug_score < 1


def test_closure_classifier_learns_repo_closure_rate(spark, planted_dir):
    quick_score, *slow_scores = predicted(
        learning.predict_issue_closure(spark, planted_dir)
    )
    assert quick_score > 0.75 and max(slow_scores) < 0.25


def test_cycle_time_model_learns_effect_of_pr_size(spark, planted_dir):
    small_pr_hours, large_pr_hours, outlier_hours = predicted(
        learning.predict_pr_cycle_time(spark, planted_dir)
    )
    assert (small_pr_hours, large_pr_hours) == pytest.approx((2, 240), rel=0.1)
    assert 0 <= outlier_hours <= large_pr_hours


def test_suggestions_prefer_topic_owner_over_most_frequent_assignee(spark, planted_dir):
    assert predicted(learning.suggest_assignees(spark, planted_dir)) == [
        "kim",
        "lee",
        "lee",
    ]


def test_repos_with_identical_features_get_same_segment(spark, tmp_path):
    profiles = [
        {"labels": labels, "closed_at": closed_at}
        for labels in ([], ["bug"])
        for closed_at in (None, "2025-03-04T00:00:00Z")
    ]
    issues = [issue(n, f"a/{n % 8}", **profiles[n % 4]) for n in range(80)] + [
        issue(80, "a/too small")
    ]
    segments = predicted(
        learning.repo_segments(
            spark, write_tables(tmp_path, raw_issues=raw_rows(issues))
        )
    )
    assert segments[:4] == segments[4:] and sorted(segments[:4]) == [0, 1, 2, 3]
