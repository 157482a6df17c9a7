"""A linear-chain conditional random field (CRF) for BIO tagging.

Sequences are processed in batches: tokens are concatenated, and sequence i spans `bounds[i]` to `bounds[i + 1]`. Each
token has one feature index per template. Each sequence is implicitly padded with an OUTSIDE token at both ends.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_PRIOR_VARIANCE = 10.0
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class Crf:
    weights: np.ndarray
    """Emission weights, indexed by feature and tag."""
    transitions: np.ndarray
    """Transition scores, indexed by previous tag and next tag."""

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        return sum(self.weights.take(template, axis=0) for template in features)

    def viterbi(self, emissions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring tags for each sequence.

        If a token favors OUTSIDE by more than any two transitions can offset, it is OUTSIDE on an optimal path. These
        tokens split the chain into independent segments, so only the few others are decoded, vectorized over segments.
        """
        two_step_scores = self.transitions[:, :, None] + self.transitions[None, :, :]
        max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE], :]).max(axis=(0, 2))
        best_span_score = np.maximum(
            emissions[:, BEGIN] + max_gain[BEGIN],
            emissions[:, INSIDE] + max_gain[INSIDE],
        )
        candidates = np.flatnonzero(best_span_score > emissions[:, OUTSIDE])
        is_segment_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(
            candidates, bounds
        )
        steps = _timestep_indices(
            np.append(np.flatnonzero(is_segment_start), len(candidates))
        )

        scores = emissions[candidates].astype(np.float64)
        for step, idx in enumerate(steps):
            incoming = (
                (scores[idx - 1, :, None] + self.transitions).max(axis=1)
                if step
                else self.transitions[OUTSIDE]
            )
            scores[idx] += incoming
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        next_tags = np.full(len(candidates), OUTSIDE)
        for step, idx in reversed(list(enumerate(steps))):
            tags[candidates[idx]] = best_tags = (
                scores[idx] + self.transitions.T[next_tags[idx]]
            ).argmax(axis=1)
            if step:
                next_tags[idx - 1] = best_tags
        return tags

    def expectations(
        self, emissions: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        likelihood = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        potentials = np.exp(self.transitions)
        steps = _timestep_indices(bounds)
        forward = np.tile(np.eye(len(TAGS))[OUTSIDE], (len(emissions), 1))
        for idx in steps[1:]:
            forward[idx] = _normalize_rows(
                forward[idx - 1] @ potentials * likelihood[idx - 1]
            )
        backward = np.tile(potentials[:, OUTSIDE], (len(emissions), 1))
        for idx in reversed(steps[1:]):
            backward[idx - 1] = _normalize_rows(
                (likelihood[idx] * backward[idx]) @ potentials.T
            )
        incoming = forward @ potentials
        outgoing = likelihood * backward
        outgoing /= (incoming * outgoing).sum(axis=1, keepdims=True)
        marginals = incoming * outgoing
        transition_counts = forward.T @ outgoing * potentials
        transition_counts[:, OUTSIDE] += marginals[np.unique(bounds)[1:] - 1].sum(
            axis=0
        )
        return marginals, transition_counts


def fit_crf(
    features: Sequence[np.ndarray],
    feature_count: int,
    tags: np.ndarray,
    bounds: np.ndarray,
    epochs: int = 60,
) -> Crf:
    """Fit a CRF with Adam, maximizing the likelihood of the tags with a Gaussian prior on all parameters."""
    one_hot = np.eye(len(TAGS))[tags]
    observed_counts = np.zeros((len(TAGS), len(TAGS)))
    padded_tags = np.insert(tags, np.unique(bounds), OUTSIDE)
    np.add.at(observed_counts, (padded_tags[:-1], padded_tags[1:]), 1)

    params = np.zeros((feature_count + len(TAGS), len(TAGS)))
    model = Crf(params[:feature_count], params[feature_count:])
    avg_grad = 0
    avg_sq_grad = 0
    for epoch in range(1, epochs + 1):
        marginals, expected_counts = model.expectations(
            model.emissions(features), bounds
        )
        errors = np.ascontiguousarray((marginals - one_hot).T)
        weight_grads = [
            sum(np.bincount(template, error, feature_count) for template in features)
            for error in errors
        ]
        gradient = (
            np.vstack([np.transpose(weight_grads), expected_counts - observed_counts])
            + params / _PRIOR_VARIANCE
        )
        avg_grad = 0.8 * avg_grad + 0.2 * gradient
        avg_sq_grad = 0.9 * avg_sq_grad + 0.1 * gradient**2
        params -= (
            _LEARNING_RATE
            * avg_grad
            / (1 - 0.8**epoch)
            / (np.sqrt(avg_sq_grad / (1 - 0.9**epoch)) + 1e-8)
        )
    return Crf(model.weights.astype(np.float32), model.transitions)


def _timestep_indices(bounds: np.ndarray) -> list[np.ndarray]:
    """Return token indices grouped by timestep: the first token of every sequence, then the second, and so on."""
    steps, idx, ends = [], bounds[:-1], bounds[1:]
    while (is_active := idx < ends).any():
        steps.append(idx[is_active])
        idx, ends = idx[is_active] + 1, ends[is_active]
    return steps


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
