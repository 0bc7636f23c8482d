"""Positive-unlabeled (PU) logistic regression using the non-negative risk estimator of Kiryo et al. (2017).

Unlabeled rows are a mixture in which a fraction ``prior`` is positive. The negative-class risk is therefore
estimated as the loss of classifying all unlabeled rows as negative, minus ``prior`` times the loss of
classifying the positives as negative. This estimate drops below zero only when the model overfits the
positives, in which case the optimizer takes a gradient ascent step on it instead of descending further.

The risk is defined over all rows. To avoid a full pass per step, a local sample estimates how it changes between
passes (SVRG; Johnson and Zhang, 2013). The sample affects the optimization path, but not the point of convergence.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from corpuslake.functions.arrays import SparseRows

# Adam learning rate and decay rates for the first and second moments.
_RATE, _MEAN_DECAY, _SQUARE_DECAY = 0.2, 0.9, 0.99
# The full-pass interval doubles if the risk estimate is within this tolerance and halves otherwise, within bounds.
_FORESEEN = 0.002
_FEWEST_STEPS = 4
_MOST_STEPS = 32
# Minimum probability that a row is negative. This bounds its loss, so a slightly overestimated prior
# cannot offset false positives with ever larger margins.
_DOUBT = 0.01
# Losses and gradients are rounded to multiples of this, so that their sums are order-independent.
_FIXED_POINT_UNIT = 2.0**-20

# Maps parameters (weights, then intercept) to the result of summed_losses for a set of rows.
LossFunction = Callable[[np.ndarray], np.ndarray]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def summed_losses(
    rows: SparseRows, positive: np.ndarray, copies: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Sum gradients and losses over ``rows``, weighted by ``copies``. Rows not marked ``positive`` are unlabeled.

    The columns are positives classified as positive, positives as negative, and unlabeled rows as negative.
    Each holds the gradient with respect to every parameter, followed by the loss and the weighted row count.
    """
    margins = rows.times(parameters[:-1, None])[:, 0] + parameters[-1]
    sample_weights = (np.array([positive, positive, ~positive]) * copies).T
    shifted_margins = margins + np.log(_DOUBT)

    def quantize_and_weight(
        as_positive: np.ndarray, as_negative: np.ndarray
    ) -> np.ndarray:
        return (
            sample_weights
            * np.rint(
                np.column_stack([as_positive, as_negative, as_negative])
                / _FIXED_POINT_UNIT
            )
            * _FIXED_POINT_UNIT
        )

    margin_gradients = quantize_and_weight(
        -sigmoid(-margins), sigmoid(margins) - sigmoid(shifted_margins)
    )
    losses = quantize_and_weight(
        np.logaddexp(0, -margins),
        np.logaddexp(0, margins) - np.logaddexp(0, shifted_margins),
    )
    weight_gradients = rows.transposed(len(parameters) - 1).times(margin_gradients)
    return np.vstack(
        [
            weight_gradients,
            *(
                values.sum(axis=0)
                for values in (margin_gradients, losses, sample_weights)
            ),
        ]
    )


def estimate_risks(loss_sums: np.ndarray, prior: float) -> np.ndarray:
    """Estimate the positive risk and the unclipped negative risk, each as its gradient followed by its value."""
    as_positive, as_negative, unlabeled = (
        loss_sums[:-1] / np.maximum(loss_sums[-1], 1)
    ).T
    return np.array([prior * as_positive, unlabeled - prior * as_negative])


def fit_positive_unlabeled(
    sample_loss: LossFunction,
    prior: float,
    penalties: np.ndarray,
    full_loss: LossFunction | None = None,
    steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Fit and return the weights and intercept. ``full_loss`` is required unless ``sample_loss`` covers all rows.

    Features are evidence for the positive class, so weights are constrained to be non-negative.
    ``penalties`` holds the L1 regularization coefficient for each weight.
    """
    parameters = np.append(np.zeros(len(penalties)), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, len(parameters)))
    correction = 0.0
    interval = _FEWEST_STEPS
    next_full_pass = 1
    for step in range(1, steps + 1):
        estimate = estimate_risks(sample_loss(parameters), prior)
        if full_loss and step == next_full_pass:
            error = estimate_risks(full_loss(parameters), prior) - estimate - correction
            within_tolerance = np.abs(error[:, -1]).sum() < _FORESEEN
            interval = (
                min(2 * interval, _MOST_STEPS)
                if within_tolerance
                else max(interval // 2, _FEWEST_STEPS)
            )
            correction = correction + error
            next_full_pass = step + interval
        positive_risk, negative_risk = estimate + correction
        objective = (
            -negative_risk if negative_risk[-1] < 0 else positive_risk + negative_risk
        )
        gradient = objective[:-1] + np.append(penalties, 0)
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MEAN_DECAY**step)
            / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-12)
        )
        parameters -= _RATE * (1 - step / steps) ** 2 * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])
