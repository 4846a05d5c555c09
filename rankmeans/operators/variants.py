"""K-means variants: multiple restarts, sampled fitting, bisecting k-means and k-medians."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import cached
from rankmeans.functions.blocks import to_matrix
from rankmeans.functions.distances import Metric, distance
from rankmeans.operators.assign import assign, find_nearest_by_part
from rankmeans.operators.kmeans import (
    fit_from_rank_seeds,
    run_kmeans,
    refine_points,
    run_kmeans_jointly,
)
from rankmeans.operators.lloyd import Fit, Rules
from rankmeans.operators.seeding import (
    SeedRequest,
    SeedRule,
    farthest_first_seeds,
    kmeans_parallel_seeds,
    compute_rank_seeds,
    uniform_hash,
)
from rankmeans.operators.selection import compute_coordinate_medians
from rankmeans.operators.training import TrainingSet


def assign_final_labels(points: DataFrame, fit: Fit) -> DataFrame:
    """Add each point's ``centroid_id`` from the last iteration, and its ``distance`` to that cluster's mean.

    Intended for fits that preserve centroid IDs and may have stopped before convergence.
    """
    means_df = fit.centroids.to_table(points.sparkSession)
    labelled_df = assign(points, fit.joined).join(
        F.broadcast(means_df), "centroid_id", "left"
    )
    return labelled_df.withColumn(
        "distance", distance("features", "coords", fit.centroids.width)
    ).drop("coords")


class RestartResults(NamedTuple):
    best: Fit
    costs: dict[str, float]
    """The final cost of each restart, keyed by name."""


def fit_best_of_restarts(
    points: DataFrame,
    id_col: str,
    width: int,
    k: int,
    n_starts: int = 5,
    seed: int = 0,
    min_gain: float = 0.002,
) -> RestartResults:
    """Fit exactly ``k`` clusters (at most one per distinct point) with several restarts and keep the lowest-cost fit.

    Uses ``n_starts`` reproducible random initializations plus the rank seeds. All restarts share the same scans.
    """
    rules = Rules(keep_ids=True, min_gain=min_gain)
    with cached(points.select(id_col, "features")) as points, TrainingSet(
        points, width
    ) as training:
        random_inits = kmeans_parallel_seeds(points, id_col, width, k, n_starts, seed)
        inits = {f"random_{i}": seeds for i, seeds in enumerate(random_inits)}
        (inits["ranks"],) = compute_rank_seeds(
            training, [SeedRequest(k, SeedRule.EXACT_K)]
        )
        fits = dict(
            zip(inits, run_kmeans_jointly(training, list(inits.values()), rules))
        )
        costs = {
            name: fit.cost_about_means for name, fit in fits.items() if fit.centroids
        }
        best = fits[min(costs, key=costs.get, default="ranks")]
        # Reseed each empty cluster with the point farthest from its centroid, which can only lower the cost.
        while len(best.centroids) < len(
            reseeded := farthest_first_seeds(points, id_col, k, best.centroids)
        ):
            candidate = run_kmeans(training, reseeded, rules)
            if candidate.cost_about_means >= best.cost_about_means:
                break
            best = candidate
    return RestartResults(best, costs)


def fit_on_sample(
    points: DataFrame,
    id_col: str,
    initial_centroids: Centroids,
    fraction: float,
    at_least: int,
    seed: int = 0,
) -> Fit:
    """Fit on a deterministic sample: ``fraction`` of the points or about ``at_least`` of them, whichever is larger."""
    sample_fraction = max(fraction, at_least / max(1, points.count()))
    return refine_points(
        points.filter(uniform_hash(id_col, seed) <= sample_fraction), initial_centroids
    )


def fit_bisecting_kmeans(
    points: DataFrame, width: int, level_cols: Sequence[str]
) -> DataFrame:
    """Recursively bisect the points, adding a child index column for each name in ``level_cols``.

    All splits at one level share the same scans. A cluster that cannot be split has only child 0.
    """
    splits: list[dict[int, Centroids]] = []
    for _ in level_cols:
        with TrainingSet(
            points.withColumn("_path", _encode_tree_path(splits, width)),
            width,
            part="_path",
        ) as training:
            fits = fit_from_rank_seeds(
                training,
                [SeedRequest(2, SeedRule.EXACT_K, path) for path in training.sizes],
            )
        splits = [
            *splits,
            {path: fit.centroids for path, fit in zip(training.sizes, fits)},
        ]
    child_cols = {
        name: F.expr(f"int(getbit(_path, {len(level_cols) - depth}))")
        for depth, name in enumerate(level_cols, 1)
    }
    return (
        points.withColumn("_path", _encode_tree_path(splits, width))
        .withColumns(child_cols)
        .drop("_path")
    )


def _encode_tree_path(splits: Sequence[dict[int, Centroids]], width: int) -> Column:
    """Encode the root-to-leaf path of ``features`` as an integer, with one bit per level."""

    @F.arrow_udf("int")
    def traverse_tree(features):
        block = to_matrix(features, width)
        paths = np.zeros(len(features), np.int32)
        for centroids_by_path in splits:
            paths = 2 * paths + find_nearest_by_part(
                block, paths, centroids_by_path, Metric.EUCLIDEAN
            )
        return pa.array(paths)

    return traverse_tree("features") if splits else F.lit(0)


class KMediansFit(NamedTuple):
    centroids: Centroids
    sizes: list[int]


def fit_kmedians(
    points: DataFrame, initial_centroids: Centroids, max_passes: int
) -> KMediansFit:
    """Fit k-medians: assign points by Manhattan distance, then set each coordinate to its cluster's exact upper median.

    Centroid IDs are preserved, and empty clusters are dropped.
    """
    fit = KMediansFit(initial_centroids, [0] * len(initial_centroids))
    with TrainingSet(points, initial_centroids.width) as training:
        for _ in range(max_passes):
            previous = fit.centroids
            labelled_df = assign(training.points, previous, Metric.MANHATTAN)
            labelled_df = labelled_df.withColumn(
                "slot", previous.slot_of("centroid_id")
            )
            medians = compute_coordinate_medians(
                labelled_df, initial_centroids.width, "slot", len(previous)
            )
            coords = np.reshape(
                [median.values for median in medians.values()],
                (-1, initial_centroids.width),
            )
            fit = KMediansFit(
                Centroids(previous.ids[list(medians)], coords),
                [median.n for median in medians.values()],
            )
            if fit.centroids == previous or not fit.centroids:
                break
    return fit
