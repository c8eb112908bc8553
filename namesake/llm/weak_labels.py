"""Weak supervision: train a classifier on labeling function votes (Dawid and Skene 1979; Ratner et al. 2016).

Both steps take only the distinct vote or feature patterns and their counts. These are sufficient statistics, so the
results are exact for a corpus of any size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Prior firing rates of a labeling function on spans where its vote would be right or wrong. The prior has the weight
# of a few spans, which stabilizes the estimates on very small samples.
_RIGHT_RATE = 0.6
_WRONG_RATE = 0.05
_PRIOR_SPANS = 4.0
_RIDGE_PENALTY = 0.05
_MOST_STEPS, _TOLERANCE = 500, 1e-9


class LabelModel(NamedTuple):
    prevalence: float
    """The fraction of spans that are positive."""
    true_rates: np.ndarray
    """The firing rate of each labeling function on positive spans."""
    false_rates: np.ndarray
    """The firing rate of each labeling function on negative spans."""
    labels: np.ndarray
    """For each pattern, the probability that its spans are positive."""


def fit_label_model(
    fired: np.ndarray, counts: np.ndarray, is_positive: np.ndarray
) -> LabelModel:
    """Estimate labeling function reliabilities by expectation-maximisation, initialized from the majority vote.

    ``fired`` has a row per pattern and a column per labeling function, and ``is_positive`` marks the functions that
    vote positive. Functions are assumed conditionally independent given the true label. Two assumptions make the
    classes identifiable: no function is worse than chance, and a span with no positive votes is negative.
    """
    positive_votes = fired[:, is_positive].sum(axis=1)
    total_votes = fired.sum(axis=1)
    labels = positive_votes / np.maximum(total_votes, 1)

    def estimate_rates(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        prior_rates = np.where(is_correct, _RIGHT_RATE, _WRONG_RATE)
        return (weights @ fired + _PRIOR_SPANS * prior_rates) / (
            weights.sum() + _PRIOR_SPANS
        )

    def log_likelihood(rate: np.ndarray) -> np.ndarray:
        return fired @ np.log(rate) + (1 - fired) @ np.log1p(-rate)

    for _ in range(_MOST_STEPS):
        prevalence = (counts @ labels + 1) / (counts.sum() + 2)
        true_rates = estimate_rates(counts * labels, is_positive)
        false_rates = estimate_rates(counts * (1 - labels), ~is_positive)
        below_chance = (true_rates > false_rates) != is_positive
        true_rates[below_chance] = false_rates[below_chance] = estimate_rates(
            counts, is_positive
        )[below_chance]
        log_odds = (
            np.log(prevalence / (1 - prevalence))
            + log_likelihood(true_rates)
            - log_likelihood(false_rates)
        )
        previous_labels = labels
        labels = np.where(positive_votes > 0, _sigmoid(log_odds), 0.0)
        if np.abs(labels - previous_labels).max(initial=0) < _TOLERANCE:
            break
    return LabelModel(float(prevalence), true_rates, false_rates, labels)


def fit_logistic(
    features: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression to soft ``labels`` by damped Newton steps; return the intercept and weights."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(_MOST_STEPS):
        predicted = _sigmoid(design @ weights)
        gradient = design.T @ (counts * (labels - predicted)) - _RIDGE_PENALTY * weights
        hessian = (
            design.T * (counts * predicted * (1 - predicted))
        ) @ design + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
