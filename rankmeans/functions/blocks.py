"""Nearest-centroid search on a block of points within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rankmeans.functions.distances import Metric, can_unroll

# Approximate number of point-centroid pairs per batch, chosen to fit in the CPU cache.
_PAIRS_PER_SLICE = 1 << 17


def to_matrix(features: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per non-null list."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_list_array(points: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(points) + 1) * points.shape[1], points.ravel()
    )


def iter_point_slices(n_points: int, n_centroids: int) -> Iterator[slice]:
    """Yield slices that split the points into batches small enough to compare with all centroids at once."""
    batch_size = max(1, _PAIRS_PER_SLICE // n_centroids)
    return (
        slice(start, start + batch_size) for start in range(0, n_points, batch_size)
    )


def find_nearest_indices(
    points: np.ndarray, coords: np.ndarray, metric: Metric
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to the nearest row of ``coords`` for each point. Ties go to the last row."""
    use_matmul = metric is Metric.EUCLIDEAN and not can_unroll(*coords.shape)
    slots = np.empty(len(points), dtype=np.intp)
    for batch in iter_point_slices(len(points), len(coords)):
        slots[batch] = (
            _find_nearest_by_matmul(points[batch], coords)
            if use_matmul
            else _find_nearest_exhaustive(points[batch], coords, metric)
        )
    return slots, metric.between(points, coords[slots])


def compute_approx_distances(
    coords: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return Euclidean distances from one matrix product (one row per centroid) and an error bound per point."""
    # Centre on the median centroid to limit floating-point error for data far from the origin.
    origin = np.median(coords, axis=0)
    coords, points = coords - origin, points - origin
    centroid_sq_norms = np.vecdot(coords, coords)
    point_sq_norms = np.vecdot(points, points)
    sq_distances = centroid_sq_norms[:, None] - 2 * coords @ points.T + point_sq_norms
    error_bound = _relative_error_bound(coords.shape[1]) * (
        centroid_sq_norms.max() + point_sq_norms
    )
    return np.sqrt(sq_distances.clip(min=0)), np.sqrt(error_bound)


def _relative_error_bound(width: int) -> float:
    """Return a conservative bound on the floating-point error of a few dot products, relative to their largest term."""
    return 8 * (width + 4) * np.finfo(float).eps


def _find_nearest_exhaustive(
    points: np.ndarray, coords: np.ndarray, metric: Metric
) -> np.ndarray:
    return (
        len(coords)
        - 1
        - metric.between(points[None], coords[::-1, None]).argmin(axis=0)
    )


def _find_nearest_by_matmul(points: np.ndarray, coords: np.ndarray) -> np.ndarray:
    """Rank centroids with one matrix product, falling back to exhaustive search where rounding error could matter."""
    row_indices = np.arange(len(points))
    with np.errstate(over="ignore", invalid="ignore"):
        centroid_norms = np.linalg.norm(coords, axis=1)
        scores = points @ (-2 * coords.T)
        scores += centroid_norms**2
        slots = scores.argmin(axis=1)
        best_scores = scores[row_indices, slots]
        scores[row_indices, slots] = np.inf
        # The square of this bounds every term for any centroid that could be closer than the selected one.
        norm_bound = 3 * np.linalg.norm(points, axis=1) + centroid_norms[slots]
        error_bound = _relative_error_bound(coords.shape[1]) * norm_bound**2
        is_ambiguous = ~(scores.min(axis=1) > best_scores + error_bound)
    if is_ambiguous.any():
        slots[is_ambiguous] = _find_nearest_exhaustive(
            points[is_ambiguous], coords, Metric.EUCLIDEAN
        )
    return slots
