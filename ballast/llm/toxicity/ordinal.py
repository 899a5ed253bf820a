"""Cumulative-link ordinal regression (McCullagh, 1980): P(grade > k) = sigmoid(weights . features - threshold k).

The thresholds are increasing and share one weight vector, so the cumulative probabilities are always monotonic.
"""

import numpy as np

from ballast.llm.adam import Adam
from ballast.llm.toxicity.features import FeatureCounts

TRAINING_STEPS = 400
INITIAL_LEARNING_RATE = 0.3
# In units of one row's log-likelihood. Suppresses words that appear in a few toxic texts only by chance.
L1_PENALTY = 1.0


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(values / 2)) / 2


def predict_exceedance(
    counts: FeatureCounts, num_rows: int, weights: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return P(grade > k) for each row and each threshold k."""
    scores = np.bincount(
        counts.row, weights[counts.feature] * counts.values(), num_rows
    )
    return sigmoid(scores[:, None] - thresholds)


def fit_cumulative_link(
    counts: FeatureCounts, num_features: int, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by L1-penalised maximum likelihood. `levels` must be 0-based with no gaps."""
    weights = np.zeros(num_features)
    num_levels = int(levels.max(initial=0)) + 1
    if num_levels == 1:
        return weights, np.empty(0)

    # Parameterise as the first threshold followed by the log of each gap, so the thresholds are always increasing.
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    threshold_params = np.concatenate(
        [initial_thresholds[:1], np.log(np.diff(initial_thresholds))]
    )

    values = counts.values()
    weight_optimiser = Adam(weights)
    threshold_optimiser = Adam(threshold_params)
    for lr in np.linspace(INITIAL_LEARNING_RATE, 0, TRAINING_STEPS, endpoint=False):
        scores = np.bincount(counts.row, weights[counts.feature] * values, len(levels))
        score_grad, threshold_grad = _compute_gradients(
            scores, _compute_thresholds(threshold_params), levels
        )
        weight_optimiser.step(
            np.bincount(counts.feature, score_grad[counts.row] * values, num_features),
            lr,
            L1_PENALTY,
        )
        grad_suffix_sums = np.cumsum(threshold_grad[::-1])[::-1]
        threshold_optimiser.step(
            grad_suffix_sums * np.concatenate([[1.0], np.exp(threshold_params[1:])]), lr
        )
    return weights, _compute_thresholds(threshold_params)


def _compute_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def _compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the row scores and the thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[levels], bounds[levels + 1]
    prob_below = sigmoid(lower - scores)
    prob_above = sigmoid(scores - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    lower_terms = np.bincount(levels, prob_below + gap_term, len(bounds))
    upper_terms = np.bincount(levels + 1, prob_above + gap_term, len(bounds))
    return prob_above - prob_below, (lower_terms - upper_terms)[1:-1]
