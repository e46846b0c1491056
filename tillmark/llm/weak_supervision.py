"""Weak supervision: learning from noisy labelers without ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

The label model and the classifier are both fitted on distinct patterns and their counts. Spark aggregates this
table from the full corpus, and its size is independent of corpus size. A vote is 1 (positive), -1 (negative) or 0 (abstain).
"""

from __future__ import annotations

import numpy as np

_ACCURACY_RANGE = (0.55, 0.995)
_PRIOR_VOTES = 20
_NO_VOTE_PROBABILITY = 0.05
_RIDGE_PENALTY = 0.05
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 500


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy on its non-abstaining votes using expectation-maximization.

    Accuracy can only be inferred from agreement, so patterns with a single vote are ignored. ``expected`` is the
    initial estimate and a weak prior, which determines the result for a labeler that never overlaps with another.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = expected
    for _ in range(_MAX_ITERATIONS):
        probabilities = soft_labels(votes, accuracies)[:, None]
        correct_votes = counts @ np.select(
            [votes > 0, votes < 0], [probabilities, 1 - probabilities]
        )
        updated = np.clip(
            (correct_votes + _PRIOR_VOTES * expected)
            / (counts @ (votes != 0) + _PRIOR_VOTES),
            *_ACCURACY_RANGE,
        )
        accuracies, max_change = updated, np.abs(updated - accuracies).max()
        if max_change < _TOLERANCE:
            break
    return accuracies


def soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of each vote pattern, or a low default if every labeler abstains."""
    probabilities = _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
    return np.where(votes.any(axis=1), probabilities, _NO_VOTE_PROBABILITY)


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the weights of a ridge logistic regression fitted to soft labels by Newton's method with bounded steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probabilities = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (probabilities - labels)) + _RIDGE_PENALTY * weights
        )
        hessian = (
            features.T * counts * probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
