"""A buy-till-you-die model of purchase histories: a mixture over a grid of daily purchase and churn probabilities.

A history has three values: the number of repeat purchase days, the days between the first and last purchase, and the
days since the last purchase. The module is pickled by value for executors, so it must not import the rest of the package.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Purchase rates range from once in three years to almost daily; expected lifetimes from five years to seven weeks.
_GRID = np.meshgrid(
    1 / (1 + np.exp(-np.linspace(-7, 3, 18))),
    np.geomspace(5e-4, 2e-2, 6),
    indexing="ij",
)
_BUYS, _LEAVES = (probabilities.ravel() for probabilities in _GRID)
_ITERATIONS = 30


def _no_purchase_likelihood(days: np.ndarray) -> np.ndarray:
    """Return the probability that an active customer makes no purchase in ``days`` days, per customer and grid point."""
    idle_day_prob = (1 - _BUYS) * (1 - _LEAVES)
    idle_period_prob = idle_day_prob ** days[:, None]
    return idle_period_prob + _LEAVES * (1 - idle_period_prob) / (1 - idle_day_prob)


def _purchase_likelihood(frequency: np.ndarray, active_days: np.ndarray) -> np.ndarray:
    """Return each history's likelihood up to its last purchase at every grid point, scaled to a maximum of 1."""
    log_likelihood = np.outer(frequency, np.log(_BUYS / (1 - _BUYS))) + np.outer(
        active_days, np.log((1 - _BUYS) * (1 - _LEAVES))
    )
    return np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))


def fit(
    frequency: np.ndarray, active_days: np.ndarray, inactive_days: np.ndarray
) -> np.ndarray | None:
    """Fit mixture weights by EM, assuming independent purchase and churn rates. Return None if no days were observed."""
    if not (active_days + inactive_days).any():
        return None
    likelihood = _purchase_likelihood(frequency, active_days) * _no_purchase_likelihood(
        inactive_days
    )
    weights = np.full(len(_BUYS), 1 / len(_BUYS))
    for _ in range(_ITERATIONS):
        mean_posterior = (
            weights * (1 / (likelihood @ weights) @ likelihood) / len(likelihood)
        ).reshape(_GRID[0].shape)
        # Keep all weights positive so that histories unlike the training sample can still be scored.
        weights = (
            np.outer(mean_posterior.sum(axis=1), mean_posterior.sum(axis=0)).ravel()
            + 1e-12
        )
    return weights


def predict_no_purchase_probability(
    weights: np.ndarray,
    horizon_days: int,
    frequency: np.ndarray,
    active_days: np.ndarray,
    inactive_days: np.ndarray,
) -> np.ndarray:
    """Return the probability of no purchase in the next ``horizon_days`` days for each history."""
    weighted_likelihood = _purchase_likelihood(frequency, active_days) * weights
    return np.minimum(
        (
            weighted_likelihood * _no_purchase_likelihood(inactive_days + horizon_days)
        ).sum(axis=1)
        / (weighted_likelihood * _no_purchase_likelihood(inactive_days)).sum(axis=1),
        1.0,
    )
