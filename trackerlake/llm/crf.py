"""A linear-chain conditional random field (CRF) for binary sequence tagging.

A tag sequence's score is the sum of the feature weights at positive positions, plus a transition weight
for each adjacent positive pair. With weights for the first and last positions, this can represent any
two-state transition matrix. Sequences are passed concatenated: a list of features per position,
and the length of each sequence.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.llm.tables import bounded_sample
from trackerlake.scratch import materialize, scratch_scope

# Weight vector layout: four reserved entries, followed by the feature weights.
_BIAS, _FIRST, _LAST, _COUPLING, _FEATURES = range(5)
# Log-odds clipping bound: probabilities have saturated, and products of the odds still fit in a double.
_MAX_LOG_ODDS = 60.0
# Path scores within this tolerance differ only by rounding error and are treated as tied.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ChainCrf:
    """A fitted linear-chain CRF. Features not in ``vocabulary`` have zero weight."""

    vocabulary: pa.Array
    weights: np.ndarray

    def marginals(self, features: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Compute the probability that each position is positive, using the forward-backward algorithm."""
        return _forward_backward(
            *_SparseSequences(self.vocabulary, features, lengths).potentials(
                self.weights
            )
        )[0]

    def decode(self, features: pa.Array, lengths: np.ndarray) -> list[bool]:
        """Return the most likely tags using Viterbi decoding. Ties prefer the path with the earliest negative tag."""
        scores, transitions = _SparseSequences(
            self.vocabulary, features, lengths
        ).potentials(self.weights)
        # A position's margin is the best suffix score with a positive tag there, minus the best with a negative tag.
        margins, gain = [], 0.0
        for score, transition in zip(
            reversed(scores.tolist()), reversed(transitions.tolist())
        ):
            margins.append(score + gain)
            gain = max(margins[-1] + transition, 0) - max(margins[-1], 0)
        tags = [False]
        for margin, transition in zip(reversed(margins), transitions.tolist()):
            tags.append(margin + transition * tags[-1] > _TIE_TOLERANCE)
        return tags[1:]


@scratch_scope()
def fit_crf(
    sequences: DataFrame,
    max_sequences: int,
    ridge: float,
    only_features_seen_in: bool = False,
) -> ChainCrf:
    """Fit a CRF by L2-regularized maximum likelihood on at most ``max_sequences`` rows of ``sequences``.

    Each row has ``features`` and ``tags`` arrays with one entry per position, and must be of bounded
    length. When positive tags are rare, ``only_features_seen_in`` keeps the model small by using only
    features seen at positive positions. With no training data, the model tags everything as negative.
    """
    sample = bounded_sample(
        materialize(sequences), F.struct("features", "tags"), max_sequences
    ).toArrow()
    features = sample["features"].combine_chunks().flatten()
    tags = sample["tags"].combine_chunks().flatten()
    vocabulary = pc.unique(
        (features.filter(tags) if only_features_seen_in else features).flatten()
    )
    feature_matrix = _SparseSequences(
        vocabulary, features, pc.list_value_length(sample["tags"]).to_numpy()
    )
    is_positive = tags.to_numpy(zero_copy_only=False).astype(float)
    is_positive_pair = is_positive * np.roll(is_positive, 1)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores, transitions = feature_matrix.potentials(weights)
        unary_marginals, pairwise_marginals, log_partition = _forward_backward(
            scores, transitions
        )
        loss = (
            log_partition
            - (scores * is_positive + transitions * is_positive_pair).sum()
        )
        return loss, feature_matrix.totals(
            unary_marginals - is_positive, pairwise_marginals - is_positive_pair
        )

    if not is_positive.any():
        return ChainCrf(vocabulary[:0], np.array([-_MAX_LOG_ODDS, 0, 0, 0]))
    return ChainCrf(
        vocabulary, minimize(loss_and_gradient, _FEATURES + len(vocabulary), ridge)
    )


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_weights: int,
    ridge: float,
    max_iter: int = 120,
) -> np.ndarray:
    """Use L-BFGS to find the weights that minimize a convex loss plus ``ridge / 2`` times their squared L2 norm."""

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(weights)
        return loss + ridge / 2 * weights @ weights, gradient + ridge * weights

    weights = np.zeros(num_weights)
    loss, gradient = evaluate_objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        step = -_newton_step(gradient, history)
        while (trial := evaluate_objective(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        weights = weights + step
        if loss - trial[0] <= 1e-4 * loss:
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return weights


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from ``history`` (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction


class _SparseSequences:
    """Sequences encoded as a sparse feature matrix, with a row per position and a column per weight."""

    def __init__(self, vocabulary: pa.Array, features: pa.Array, lengths: np.ndarray):
        feature_indices = pc.index_in(features.flatten(), vocabulary)
        end_offsets = np.cumsum(pc.list_value_length(features).to_numpy())
        self._positions = np.searchsorted(
            end_offsets,
            np.flatnonzero(feature_indices.is_valid().to_numpy(False)),
            "right",
        )
        self._weight_numbers = (
            feature_indices.drop_null().to_numpy().astype(np.intp) + _FEATURES
        )
        self._shape = len(features), _FEATURES + len(vocabulary)
        lengths = lengths[lengths > 0].astype(np.intp)
        self._lasts = np.cumsum(lengths) - 1
        self._firsts = self._lasts - lengths + 1

    def potentials(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's unary score for a positive tag, and its transition score if the previous tag is also positive."""
        scores = weights[_BIAS] + np.bincount(
            self._positions, weights[self._weight_numbers], self._shape[0]
        )
        scores[self._firsts] += weights[_FIRST]
        scores[self._lasts] += weights[_LAST]
        transitions = np.full(
            len(scores), np.clip(weights[_COUPLING], -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        )
        transitions[self._firsts] = 0
        return scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS), transitions

    def totals(self, unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``potentials``: for each weight, sum over the positions where it applies."""
        totals = np.bincount(
            self._weight_numbers, unary[self._positions], self._shape[1]
        ).astype(float)
        totals[_BIAS] = unary.sum()
        totals[_FIRST] = unary[self._firsts].sum()
        totals[_LAST] = unary[self._lasts].sum()
        totals[_COUPLING] = pairwise.sum() - pairwise[self._firsts].sum()
        return totals


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the marginals ``P(y[i] = 1)`` and ``P(y[i - 1] = y[i] = 1)``, and the log partition function."""
    odds = np.exp(scores)
    transition_factors = np.exp(transitions)
    ones = np.ones(len(scores))
    # Odds of a positive tag given the prefix ending here (forward) and the suffix starting here (backward).
    forward = _recurrence(odds * transition_factors, odds, ones)
    backward = _recurrence(
        (odds * np.roll(transition_factors, -1))[::-1], odds[::-1], ones
    )[::-1]
    unary = forward * backward / odds
    prev_forward = np.roll(forward, 1)
    pairwise = transition_factors * prev_forward * backward
    return (
        unary / (1 + unary),
        pairwise / (1 + prev_forward + backward + pairwise),
        np.log1p(forward).sum(),
    )


def _recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``x[i] = (a[i] * x[i - 1] + b[i]) / (c[i] * x[i - 1] + 1)`` for all ``i``, from an initial value of zero.

    Two steps compose into one of the same form, so a vectorized prefix scan avoids looping over positions.
    """
    x = np.zeros(len(a) + 1)
    if len(a) > 1:
        a1 = a[:-1:2]
        b1 = b[:-1:2]
        c1 = c[:-1:2]
        a2 = a[1::2]
        b2 = b[1::2]
        c2 = c[1::2]
        scale = 1 / (c2 * b1 + 1)
        x[2::2] = _recurrence(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
    x[1::2] = (a[::2] * x[:-1:2] + b[::2]) / (c[::2] * x[:-1:2] + 1)
    return x[1:]
