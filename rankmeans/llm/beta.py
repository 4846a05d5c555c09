"""Vectorized quantiles of the beta distribution."""

from __future__ import annotations

from math import lgamma

import numpy as np

_BISECTION_STEPS = 32
_TOLERANCE = 1e-10


def beta_quantiles(probability: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the ``probability`` quantile of each Beta(a, b) by bisection. Duplicate (a, b) pairs are solved once."""
    (a, b), inverse_indices = np.unique(np.stack((a, b)), axis=1, return_inverse=True)
    log_beta = np.array(
        [lgamma(a_i) + lgamma(b_i) - lgamma(a_i + b_i) for a_i, b_i in zip(a, b)]
    )
    x = np.full(len(a), 0.5)
    for step in 0.25 / 2.0 ** np.arange(_BISECTION_STEPS):
        x += np.where(_beta_cdf(x, a, b, log_beta) < probability, step, -step)
    return x[inverse_indices.ravel()]


def _beta_cdf(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, log_beta: np.ndarray
) -> np.ndarray:
    """Compute the regularised incomplete beta function from the tail where its continued fraction converges quickly."""
    use_upper_tail = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(use_upper_tail, (1 - x, b, a), (x, a, b))
    tail_probability = np.exp(a * np.log(x) + b * np.log1p(-x) - log_beta) / (
        a * _continued_fraction(x, a, b)
    )
    return np.where(use_upper_tail, 1 - tail_probability, tail_probability)


def _continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the denominator of Abramowitz and Stegun 26.5.8 using Lentz's method."""
    values, lentz_c, lentz_d = np.ones(len(x)), np.ones(len(x)), np.zeros(len(x))
    active_indices, m = np.arange(len(x)), 0
    while len(active_indices):
        delta = 1.0
        for n, factor in (
            (2 * m + 1, -(a + m) * (a + b + m)),
            (2 * m + 2, (m + 1) * (b - m - 1)),
        ):
            term = factor * x / ((a + (n - 1)) * (a + n))
            lentz_c, lentz_d = 1 + term / lentz_c, 1 / (1 + term * lentz_d)
            delta = delta * lentz_c * lentz_d
        values[active_indices] *= delta
        not_converged = np.abs(delta - 1) > _TOLERANCE
        active_indices, x, a, b, lentz_c, lentz_d = (
            array[not_converged]
            for array in (active_indices, x, a, b, lentz_c, lentz_d)
        )
        m += 1
    return values
