"""A linear-chain conditional random field (Lafferty et al., ICML 2001) for BIO span tagging.

Sequences are concatenated into one batch, and the state resets at the first token of each. The
recurrences run as a parallel prefix scan, combining pairs of steps and then filling in the skipped
positions, so a sequence of length n needs only O(log n) array operations.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillhouse.llm.lbfgs import minimize

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_LOG_ZERO = -1e4
# Quantized weights sum exactly, so a sequence's tags cannot depend on the rest of its batch.
_WEIGHT_QUANTIZATION_STEP = 1 / 1024


class TokenSequences(NamedTuple):
    """``features[k, t]`` is the k-th feature of token t; ``firsts`` holds sequence start indices."""

    features: np.ndarray
    firsts: np.ndarray


class CrfModel(NamedTuple):
    """Emission weights for BEGIN and INSIDE relative to OUTSIDE, and tag transition weights."""

    emissions: np.ndarray
    transitions: np.ndarray

    def viterbi(self, sequences: TokenSequences) -> np.ndarray:
        """Return the most likely tag sequence. INSIDE never follows OUTSIDE."""
        potentials = self.steps(sequences)
        best_scores = _forward(potentials, np.max)
        is_best = best_scores[:, None, :-1] + potentials == best_scores[:, 1:]
        backpointers = ~is_best[OUTSIDE] * (INSIDE - is_best[BEGIN].view(np.int8))
        return _follow_pointers(backpointers[:, ::-1], best_scores[:, -1].argmax())[
            ::-1
        ][1:]

    def steps(self, sequences: TokenSequences) -> np.ndarray:
        """Return log-potentials, where ``[a, b, t]`` scores tag b at token t after tag a."""
        scores = np.zeros((len(TAGS), sequences.features.shape[1]))
        for tag, weights in zip((BEGIN, INSIDE), self.emissions):
            for feature in sequences.features:
                scores[tag] += weights[feature]
        transitions = self.transitions.copy()
        transitions[OUTSIDE, INSIDE] = _LOG_ZERO
        potentials = transitions[:, :, None] + scores
        potentials[:, :, sequences.firsts] = potentials[OUTSIDE][:, sequences.firsts]
        return potentials


def fit_crf(
    sequences: TokenSequences,
    tags: np.ndarray,
    n_features: int,
    penalty: float,
    iterations: int,
) -> CrfModel:
    """Fit a CRF by maximizing the conditional likelihood of ``tags`` with an L2 ``penalty``."""
    prev_tags = np.roll(tags, 1)
    prev_tags[sequences.firsts] = OUTSIDE
    gold_path = (prev_tags, tags, np.arange(len(tags)))

    def build_model(parameters: np.ndarray) -> CrfModel:
        emissions, transitions = np.split(parameters, [2 * n_features])
        return CrfModel(emissions.reshape(2, -1), transitions.reshape(len(TAGS), -1))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = build_model(parameters).steps(sequences)
        alpha = _forward(potentials, _logsumexp)
        beta = _forward(potentials.transpose(1, 0, 2)[:, :, ::-1].copy(), _logsumexp)[
            :, ::-1
        ]
        log_z = _logsumexp(alpha[:, -1], axis=0)
        residuals = np.exp(
            np.maximum(alpha[:, None, :-1] + potentials + beta[:, 1:] - log_z, -50)
        )
        start_marginals = residuals[:, :, sequences.firsts].sum(axis=0)
        residuals[:, :, sequences.firsts] = 0
        residuals[OUTSIDE][:, sequences.firsts] = start_marginals
        residuals[gold_path] -= 1
        emission_grads = [
            sum(
                np.bincount(feature, token_residuals, n_features)
                for feature in sequences.features
            )
            for token_residuals in residuals.sum(axis=0)[BEGIN:]
        ]
        gradient = np.concatenate([*emission_grads, residuals.sum(axis=2).ravel()])
        loss = (
            log_z - potentials[gold_path].sum() + penalty / 2 * parameters @ parameters
        )
        return loss, gradient + penalty * parameters

    fitted = minimize(objective, 2 * n_features + len(TAGS) ** 2, iterations)
    return build_model(
        np.round(fitted / _WEIGHT_QUANTIZATION_STEP) * _WEIGHT_QUANTIZATION_STEP
    )


def _forward(potentials: np.ndarray, reduce_fn: Callable) -> np.ndarray:
    """Return the aggregate score of the paths ending in each tag after 0, 1, 2, ... steps."""
    n_steps = potentials.shape[2]
    scores = np.zeros((len(TAGS), n_steps + 1))
    if n_steps:
        even = potentials[:, :, 0::2].copy()
        odd = potentials[:, :, 1::2].copy()
        paired = reduce_fn(even[:, :, None, : n_steps // 2] + odd, axis=1)
        scores[:, 0::2] = _forward(paired, reduce_fn)
        scores[:, 1::2] = reduce_fn(scores[:, None, 0:n_steps:2] + even, axis=0)
    return scores


def _follow_pointers(pointers: np.ndarray, start: int) -> np.ndarray:
    """Trace the tag path from ``start``, where step t maps tag a to ``pointers[a, t]``."""
    n_steps = pointers.shape[1]
    tags = np.full(n_steps + 1, start)
    if n_steps:
        even, odd = pointers[:, 0::2], pointers[:, 1::2]
        tags[0::2] = _follow_pointers(
            np.take_along_axis(odd, even[:, : n_steps // 2], axis=0), start
        )
        tags[1::2] = even[tags[0:n_steps:2], np.arange(even.shape[1])]
    return tags


def _logsumexp(scores: np.ndarray, axis: int) -> np.ndarray:
    max_score = scores.max(axis=axis, keepdims=True)
    return max_score.squeeze(axis) + np.log(
        np.exp(np.maximum(scores - max_score, -50)).sum(axis=axis)
    )
