"""Tests comparing the CRF with brute-force enumeration of tag sequences, and the word tokenizer with a regex."""

import math
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from trackerlake.llm.crf import ChainCrf, fit_crf, minimize
from trackerlake.llm.words import TokenizedTexts

FEATURES = ["a", "b", "c"]
SEQUENCES = st.lists(
    st.lists(st.lists(st.sampled_from([*FEATURES, "unknown"]), max_size=3), max_size=7),
    max_size=4,
)


def score(weights, sequence, tags) -> float:
    bias, start_weight, end_weight, transition_weight, *feature_weights = weights
    weight_by_feature = dict(zip(FEATURES, feature_weights))
    emission_score = sum(
        bias + sum(weight_by_feature.get(name, 0) for name in features)
        for features, tag in zip(sequence, tags)
        if tag
    )
    return (
        emission_score
        + start_weight * tags[0]
        + end_weight * tags[-1]
        + transition_weight * sum(a and b for a, b in pairwise(tags))
    )


def flatten_sequences(sequences) -> tuple[pa.Array, np.ndarray]:
    flat_features = [features for sequence in sequences for features in sequence]
    return pa.array(flat_features, pa.list_(pa.string())), np.array(
        list(map(len, sequences))
    )


@settings(deadline=None, database=None)
@given(SEQUENCES, st.integers(0, 1000))
@example([[[]] * 5], 326)
def test_marginals_and_best_path_match_brute_force(sequences, seed):
    weights = np.random.default_rng(seed).normal(0, 4, 7)
    marginals, best_tags = [], []
    for sequence in filter(None, sequences):
        potentials = {
            tags: math.exp(score(weights, sequence, tags))
            for tags in product((False, True), repeat=len(sequence))
        }
        marginals += [
            sum(potentials[tags] for tags in potentials if tags[i])
            / sum(potentials.values())
            for i in range(len(sequence))
        ]
        best_tags += max(potentials, key=potentials.get)

    model = ChainCrf(pa.array(FEATURES), weights)
    assert model.marginals(*flatten_sequences(sequences)) == pytest.approx(marginals)
    assert model.decode(*flatten_sequences(sequences)) == best_tags


def test_long_sequence_with_large_weights_does_not_overflow():
    model = ChainCrf(pa.array(FEATURES), np.array([0, 0, 0, 30, 500, -500, 0]))
    marginals = model.marginals(
        *flatten_sequences([[["a"]] * 100_000 + [["b"]] * 100_000])
    )
    assert marginals.round(6).tolist() == [1] * 100_000 + [0] * 100_000


def test_fit_crf_learns_tag_transitions(spark):
    sequences = [
        ([["a"], [], [], ["a"]], [True] * 4),
        ([["b"], [], [], ["b"]], [False] * 4),
    ] * 20
    model = fit_crf(
        spark.createDataFrame(
            sequences, "features array<array<string>>, tags array<boolean>"
        ),
        100,
        0.1,
    )
    assert (
        model.decode(*flatten_sequences([[["a"], [], ["a"]], [["b"], [], ["b"]]]))
        == [True] * 3 + [False] * 3
    )


def test_minimize_solves_ridge_regression():
    x = np.random.default_rng(1).normal(size=(50, 5))
    y = np.arange(50.0)
    weights = minimize(
        lambda w: (((x @ w - y) ** 2).sum() / 2, x.T @ (x @ w - y)), 5, ridge=2
    )
    assert weights == pytest.approx(
        np.linalg.solve(x.T @ x + 2 * np.eye(5), x.T @ y), abs=0.05
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAB1éÉ𝒵文書 _.\n", max_size=30), max_size=5))
def test_word_offsets_match_regex_and_hashes_are_consistent(texts):
    words = TokenizedTexts(texts)
    for text, word_slice in zip(texts, words.by_text(), strict=True):
        expected = list(re.finditer(r"[文書]|[^\W_文書]+", text))
        assert list(zip(words.starts[word_slice], words.ends[word_slice])) == [
            match.span() for match in expected
        ]
        assert list(words.hashes()[word_slice]) == [
            TokenizedTexts([match[0].lower()]).hashes()[0] for match in expected
        ]
        assert list(words.hashes(2)[word_slice]) == [
            TokenizedTexts([match[0][:2]]).hashes()[0] for match in expected
        ]
        assert len(set(words.hashes()[word_slice])) == len(
            {match[0].lower() for match in expected}
        )
