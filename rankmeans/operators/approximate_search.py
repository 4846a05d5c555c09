"""Approximate nearest-centroid search that avoids scanning most of a large codebook.

The centroids are themselves clustered into cells, as in an inverted file (IVF) index. Each point first probes the cell
with the nearest centre, then only the cells that could contain a significantly closer centroid.
"""

from __future__ import annotations

from math import isqrt, sqrt

import numpy as np
from pyspark.sql import DataFrame

from rankmeans.centroids import Centroids
from rankmeans.functions.blocks import find_nearest_indices, compute_approx_distances
from rankmeans.functions.distances import Metric
from rankmeans.operators.assign import assign, search_in_batches, with_search_result
from rankmeans.operators.lloyd import PointBlock, Rules, run_kmeans_on_block
from rankmeans.operators.seeding import greedy_kmeans_plus_plus


def assign_approximately(
    points: DataFrame, centroids: Centroids, max_excess: float = 0.05
) -> DataFrame:
    """Add the ``centroid_id`` of an approximate nearest centroid and the exact ``distance`` to it.

    For every point, the squared distance is at most ``1 + max_excess`` times that to the true nearest centroid.
    """
    centroids = centroids.distinct()
    if not centroids:
        return assign(points, centroids)
    coords = centroids.coords
    centres, cells, radii = _partition_centroids(coords)
    approx_factor = sqrt(1 + max_excess)

    def search(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best_indices = np.zeros(len(block), np.intp)
        best_distances = np.full(len(block), np.inf)

        def probe_cell(cell: np.ndarray, rows: np.ndarray) -> None:
            local_indices, distances = find_nearest_indices(
                block[rows], coords[cell], Metric.EUCLIDEAN
            )
            is_better = (distances < best_distances[rows]) | (
                (distances == best_distances[rows])
                & (cell[local_indices] > best_indices[rows])
            )
            best_indices[rows[is_better]], best_distances[rows[is_better]] = (
                cell[local_indices[is_better]],
                distances[is_better],
            )

        centre_distances, error_bound = compute_approx_distances(centres, block)
        nearest_cells = centre_distances.argmin(axis=0)
        for i, cell in enumerate(cells):
            probe_cell(cell, np.flatnonzero(nearest_cells == i))
        for i, cell in enumerate(cells):
            probe_cell(
                cell,
                np.flatnonzero(
                    (nearest_cells != i)
                    & (
                        (centre_distances[i] - error_bound - radii[i]) * approx_factor
                        < best_distances
                    )
                ),
            )
        return best_indices, best_distances

    return with_search_result(points, search_in_batches(centroids, search))


def _partition_centroids(
    coords: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray], list[float]]:
    """Cluster k centroids into about sqrt(k) cells and return the cells' centres, centroid indices and radii."""
    rng = np.random.default_rng(0)
    block = PointBlock.weighted(coords, np.ones(len(coords), np.int64))
    centres = run_kmeans_on_block(
        block, greedy_kmeans_plus_plus(block, isqrt(len(coords)), rng), Rules()
    ).centroids.coords
    cell_ids, distances = find_nearest_indices(coords, centres, Metric.EUCLIDEAN)
    non_empty_ids = np.unique(cell_ids)
    cells = [np.flatnonzero(cell_ids == cell_id) for cell_id in non_empty_ids]
    return centres[non_empty_ids], cells, [distances[cell].max() for cell in cells]
