"""Soft clustering with a diagonal-covariance Gaussian mixture, fitted by expectation-maximization (EM)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.functions.distances import (
    array_elements_sql,
    to_sql_literals,
    matrix_sql,
)
from rankmeans.operators.assign import assign
from rankmeans.operators.points import aggregate_per_dimension
from rankmeans.operators.training import TrainingSet


class GaussianMixture(NamedTuple):
    """Mixture parameters: one weight, one row of means and one row of variances per component."""

    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def with_memberships(self, points: DataFrame) -> DataFrame:
        """Add each point's ``memberships`` (posterior probability per component) and ``log_likelihood``."""
        if not len(self.weights):
            return points.selectExpr(
                "*",
                "CAST(array() AS array<double>) AS memberships",
                "0D AS log_likelihood",
            )
        log_densities = {
            f"_log{i}": F.expr(self._log_density(i)) for i in range(len(self.weights))
        }
        # Use the log-sum-exp trick so that the densities of a distant outlier do not all underflow.
        densities = {
            f"_odds{i}": F.expr(f"exp({log_col} - _top)")
            for i, log_col in enumerate(log_densities)
        }
        total = f"({' + '.join(densities)})"
        return (
            points.withColumns(log_densities)
            .withColumn(
                "_top", F.expr(f"greatest({', '.join(log_densities)}, double('-inf'))")
            )
            .withColumns(densities)
            .withColumn(
                "memberships",
                F.expr(
                    f"array({', '.join(f'{name} / {total}' for name in densities)})"
                ),
            )
            .withColumn("log_likelihood", F.expr(f"_top + ln{total}"))
            .drop(*log_densities, *densities, "_top")
        )

    def _log_density(self, component: int) -> str:
        (log_norm,) = to_sql_literals(
            [
                np.log(self.weights[component])
                - np.log(2 * np.pi * self.variances[component]).sum() / 2
            ]
        )
        features = array_elements_sql("features", self.means.shape[1])
        terms = zip(
            features,
            to_sql_literals(self.means[component]),
            to_sql_literals(0.5 / self.variances[component]),
        )
        return " - ".join(
            [
                log_norm,
                *(
                    f"({x} - {mean}) * ({x} - {mean}) * {half_precision}"
                    for x, mean, half_precision in terms
                ),
            ]
        )


def fit_mixture(
    points: DataFrame,
    initial: Centroids,
    min_variance: float = 1e-4,
    min_gain: float = 0.005,
) -> GaussianMixture:
    """Fit a Gaussian mixture with one component per non-empty cluster of ``initial``, using one scan per EM step.

    Returns the first mixture for which another step improves the mean log-likelihood by less than ``min_gain``.
    """
    with TrainingSet(points, initial.width) as training:
        mixture = _init_from_hard_clusters(training.points, initial, min_variance)
        if not training.size:
            return mixture
        log_likelihood, candidate = _step(training.points, mixture, min_variance)
        while True:
            next_log_likelihood, next_candidate = _step(
                training.points, candidate, min_variance
            )
            if not next_log_likelihood - log_likelihood >= min_gain:
                return mixture
            mixture, log_likelihood, candidate = (
                candidate,
                next_log_likelihood,
                next_candidate,
            )


def _init_from_hard_clusters(
    points: DataFrame, centroids: Centroids, min_variance: float
) -> GaussianMixture:
    n_dims = centroids.width
    moments = (
        F.count("*").alias("n"),
        aggregate_per_dimension("avg", n_dims).alias("mean"),
        aggregate_per_dimension("var_pop", n_dims).alias("variance"),
    )
    rows = sorted(
        assign(points, centroids).groupBy("centroid_id").agg(*moments).collect()
    )
    sizes = np.array([row.n for row in rows], dtype=float)
    means, variances = (
        np.reshape([row[name] for row in rows], (-1, n_dims))
        for name in ("mean", "variance")
    )
    return GaussianMixture(
        sizes / sizes.sum(), means, np.maximum(variances, min_variance)
    )


def _step(
    points: DataFrame, mixture: GaussianMixture, min_variance: float
) -> tuple[float, GaussianMixture]:
    """Run one EM step. Return the mean log-likelihood under the input mixture, and the updated mixture."""
    n_dims = mixture.means.shape[1]
    # Center the moments on the current means to keep small variances accurate far from the origin.
    offsets = [
        f"({x} - {mean})"
        for x, mean in zip(
            array_elements_sql("features", n_dims), array_elements_sql("mean", n_dims)
        )
    ]
    agg_exprs = (
        "avg(log_likelihood)",
        "sum(share)",
        f"array({', '.join(f'sum(share * {offset})' for offset in offsets)})",
        f"array({', '.join(f'sum(share * {offset} * {offset})' for offset in offsets)})",
    )
    rows = (
        mixture.with_memberships(points)
        # With a non-outer explode, Spark would infer a filter on the array size and recompute the array in it.
        .select(
            "features",
            "log_likelihood",
            F.posexplode_outer("memberships").alias("component", "share"),
        )
        .withColumn(
            "mean", F.expr(f"element_at({matrix_sql(mixture.means)}, component + 1)")
        )
        .groupBy("component")
        .agg(*map(F.expr, agg_exprs))
        .collect()
    )
    _, log_likelihoods, mass, first_moments, second_moments = map(
        np.array, zip(*sorted(rows))
    )
    mass = np.maximum(mass, 1e-100)[:, None]
    shift = first_moments / mass
    variances = np.maximum(second_moments / mass - shift**2, min_variance)
    return float(log_likelihoods[0]), GaussianMixture(
        mass.ravel() / mass.sum(), mixture.means + shift, variances
    )
