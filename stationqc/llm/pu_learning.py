"""A linear classifier trained with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Unlabelled examples are a mixture in which the fraction of positives is `prior`. Their loss when
treated as negatives, minus `prior` times that of the positives, therefore estimates the risk on
true negatives. Overfitting drives this estimate below zero, which is impossible for a true risk.
The non-negative estimator clips it at zero, and training uses gradient ascent until it recovers.
"""

from typing import NamedTuple

import numpy as np

from stationqc.llm import arrays

_SHRINKAGE = 0.03
_BIAS_SHRINKAGE = 0.3


class SparseExamples(NamedTuple):
    """Sparse rows: feature indices (repeated per occurrence), row offsets and per-row scales."""

    features: np.ndarray
    offsets: np.ndarray
    scales: np.ndarray

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's linear score. The last weight is the bias."""
        sums = np.bincount(
            arrays.offsets_to_parent_indices(self.offsets),
            weights[self.features],
            len(self.scales),
        )
        return 0.5 + 0.5 * np.tanh((sums * self.scales + weights[-1]) / 2)

    def positive_rate(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean probability (the sigmoid loss for negative labels) and its gradient."""
        probabilities = self.probabilities(weights)
        logit_gradients = probabilities * (1 - probabilities) / len(probabilities)
        feature_gradients = np.repeat(
            logit_gradients * self.scales, np.diff(self.offsets)
        )
        gradient = np.bincount(self.features, feature_gradients, len(weights) - 1)
        return probabilities.mean(), np.append(gradient, logit_gradients.sum())


def non_negative_risk(
    weights: np.ndarray,
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
) -> tuple[float, np.ndarray]:
    """Return the non-negative risk estimate and the gradient to use for the training step."""
    recall, recall_gradient = positives.positive_rate(weights)
    unlabelled_rate, unlabelled_gradient = unlabelled.positive_rate(weights)
    positive_risk = prior * (1 - recall)
    negative_risk = unlabelled_rate - prior * recall
    negative_risk_gradient = unlabelled_gradient - prior * recall_gradient
    if negative_risk < 0:
        return positive_risk, -negative_risk_gradient
    return (
        positive_risk + negative_risk,
        negative_risk_gradient - prior * recall_gradient,
    )


def train(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    initial_weights: np.ndarray,
    steps: int = 200,
    learning_rate: float = 0.05,
) -> np.ndarray:
    """Minimize the non-negative risk with Adam. Return the feature weights followed by the bias.

    Weights are L2-regularized towards `initial_weights`, more strongly with fewer positives.
    """
    l2_penalty = np.append(
        np.full(len(initial_weights) - 1, _SHRINKAGE), _BIAS_SHRINKAGE
    ) / len(positives.scales)
    weights = initial_weights.astype(float)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        _, gradient = non_negative_risk(weights, positives, unlabelled, prior)
        gradient += l2_penalty * (weights - initial_weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
    return weights
