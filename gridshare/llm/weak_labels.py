"""Weak supervision: trains a classifier from the votes of noisy labeling functions, without ground-truth labels.

Spark first counts the rows for each distinct combination of votes and features. Fitting then runs on those counts,
whose number is bounded by the labeling functions and features and does not grow with the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pseudo-count and mean of the prior on each labeling function's accuracy. The prior breaks the symmetry between the
# two classes and stabilizes the estimates on small samples.
PRIOR_VOTES = 20
PRIOR_ACCURACY = 0.8

# Labeling functions that read the same text are correlated, so cap their accuracy however often they agree.
MAX_ACCURACY = 0.95


@dataclass(frozen=True)
class WeakClassifier:
    """A weakly supervised logistic model over votes and features, with estimated labeling function ``accuracies``."""

    accuracies: Mapping[str, float]
    weights: Mapping[str, float]
    intercept: float

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the vote and feature columns."""
        logit = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-logit))


def fit_weak_classifier(
    df: DataFrame,
    vote_cols: Sequence[str],
    feature_cols: Sequence[str],
    class_prior: float = 0.3,
) -> WeakClassifier:
    """Fit a classifier on all of ``df``. ``vote_cols`` hold +1, -1 or 0 (abstain), and ``feature_cols`` hold 0 or 1.

    ``class_prior`` is the positive-class probability when all labeling functions abstain. Empty input gives the priors.
    """
    input_cols = [*vote_cols, *feature_cols]
    grouped = np.array(
        sorted(df.groupBy(*input_cols).count().collect()), float
    ).reshape(-1, len(input_cols) + 1)
    label_matrix = grouped[:, : len(vote_cols)]
    counts = grouped[:, -1]
    accuracies = estimate_accuracies(label_matrix, counts, class_prior)
    label_model = np.concatenate(
        [_logit(accuracies), np.zeros(len(feature_cols)), [_logit(class_prior)]]
    )
    inputs = np.column_stack([grouped[:, :-1], np.ones(len(grouped))])
    # Rows where all labeling functions abstain carry no training signal.
    labeled_counts = counts * label_matrix.any(axis=1)
    *weights, intercept = _fit_logistic(
        inputs, _sigmoid(inputs @ label_model), labeled_counts, label_model
    ).tolist()
    return WeakClassifier(
        dict(zip(vote_cols, accuracies.tolist())),
        dict(zip(input_cols, weights)),
        intercept,
    )


def estimate_accuracies(
    label_matrix: np.ndarray, counts: np.ndarray, class_prior: float
) -> np.ndarray:
    """Estimate the accuracy of each labeling function by expectation-maximization."""
    accuracies = np.full(label_matrix.shape[1], PRIOR_ACCURACY)
    while True:
        posterior = _sigmoid(_logit(class_prior) + label_matrix @ _logit(accuracies))
        expected_correct = (counts * posterior) @ (label_matrix > 0) + (
            counts * (1 - posterior)
        ) @ (label_matrix < 0)
        estimates = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            counts @ (label_matrix != 0) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = estimates.clip(0.5, MAX_ACCURACY)
        if np.abs(accuracies - previous).max() < 1e-8:
            return accuracies


def _fit_logistic(
    inputs: np.ndarray, probs: np.ndarray, counts: np.ndarray, prior_weights: np.ndarray
) -> np.ndarray:
    """Fit a confidence-weighted logistic regression on hard labels, L2-regularized towards ``prior_weights``."""
    labels = probs > 0.5
    sample_weights = counts * np.abs(2 * probs - 1)
    l2_reg = PRIOR_VOTES + counts.sum() / 100
    # This matrix is an upper bound on the Hessian, so every step with its inverse lowers the loss.
    hessian_bound = (inputs.T * sample_weights) @ inputs / 4 + l2_reg * np.eye(
        len(prior_weights)
    )
    weights = prior_weights
    while True:
        grad = inputs.T @ (
            sample_weights * (_sigmoid(inputs @ weights) - labels)
        ) + l2_reg * (weights - prior_weights)
        step = np.linalg.solve(hessian_bound, grad)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            return weights


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2
