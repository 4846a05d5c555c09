"""Run k-means to convergence for many small groups in a single task, vectorized across groups."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rankmeans.frames import get_shuffle_partitions
from rankmeans.functions.distances import Metric

_COORDINATES_PER_BUCKET = 500_000


class GroupCentroids(NamedTuple):
    """Centroids for multiple groups, sorted by zero-based group index. Ties go to the last centroid in a group."""

    coords: np.ndarray
    groups: np.ndarray
    ids: np.ndarray

    def take(self, indices: np.ndarray) -> GroupCentroids:
        return GroupCentroids(*(values[indices] for values in self))

    def nearest(
        self, points: np.ndarray, groups: np.ndarray, metric: Metric
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of and distance to each point's nearest centroid within its group."""
        counts = np.bincount(self.groups)
        n_centroids = counts[groups]
        offsets = (counts.cumsum() - counts)[groups]
        indices = offsets.copy()
        min_distances = np.full(len(points), np.inf)
        for i in range(n_centroids.max(initial=0)):
            rows = np.flatnonzero(n_centroids > i)
            distances = metric.between(
                points.take(rows, axis=0), self.coords.take(offsets[rows] + i, axis=0)
            )
            closer = distances <= min_distances[rows]
            indices[rows[closer]], min_distances[rows[closer]] = (
                offsets[rows[closer]] + i,
                distances[closer],
            )
        return indices, min_distances


def bucket_groups(
    df: DataFrame, keys: Sequence[str], n_coordinates: int
) -> GroupedData:
    """Hash small groups into buckets to amortize Python call overhead. ``n_coordinates`` is the total for all groups."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_buckets = n_partitions * max(
        1, ceil(n_coordinates / _COORDINATES_PER_BUCKET / n_partitions)
    )
    bucket_id = F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")
    return (
        df.withColumn("_lot", bucket_id)
        .repartitionById(n_partitions, "_lot")
        .groupBy("_lot")
    )


def compute_group_indices(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the zero-based group index of each row. The table must be sorted by ``keys``."""
    key_changes = (
        table[key].to_numpy()[1:] != table[key].to_numpy()[:-1] for key in keys
    )
    return np.append(0, np.logical_or.reduce(list(key_changes)).cumsum())


def run_grouped_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    groups: np.ndarray,
    initial: GroupCentroids,
    metric: Metric,
    reorder: bool,
) -> tuple[GroupCentroids, np.ndarray]:
    """Iterate each group until its centroids stop changing. Return the centroids and per-group iteration counts.

    Every group must have points and centroids. If ``reorder`` is set, centroids are re-sorted after each iteration.
    """
    centroids, active = initial, np.ones(groups[-1] + 1, bool)
    n_iterations = np.zeros(len(active), np.int32)
    saved_hashes = None
    for iteration in count(1):
        rows = np.flatnonzero(active[groups])
        labels, distances = centroids.nearest(points[rows], groups[rows], metric)
        weighted_terms = (
            weights[rows] * values for values in (1, distances > 0, *points[rows].T)
        )
        sizes, n_off_centroid, *sums = (
            np.bincount(labels, term, len(centroids.ids)) for term in weighted_terms
        )
        means = metric.narrowed(np.transpose(sums / np.maximum(sizes, 1)))
        # Keep a centroid unchanged if all its members coincide with it, since rounding could shift their mean.
        means = np.where(n_off_centroid[:, None] > 0, means, centroids.coords)
        if not np.isfinite(means).all():
            raise OverflowError(
                "the points of a cluster add up to more than a double can hold"
            )

        is_empty = active[centroids.groups] & (sizes == 0)
        n_iterations += active
        active = (
            np.bincount(
                centroids.groups, is_empty | (means != centroids.coords).any(axis=1)
            )
            > 0
        )
        centroids = centroids._replace(coords=means).take(~is_empty)
        if reorder:
            centroids = centroids.take(
                np.lexsort((*centroids.coords.T[::-1], centroids.groups))
            )

        # Floating-point error can make a fit cycle. Detect this by comparing centroid hashes with an earlier iteration.
        hashes = np.zeros(len(active), np.uint64)
        np.add.at(
            hashes,
            centroids.groups,
            (centroids.coords.view(np.uint64) % np.uint64(2**31 - 1) + 1).prod(axis=1),
        )
        active &= hashes != saved_hashes
        saved_hashes = (
            hashes if iteration >= 32 and iteration.bit_count() == 1 else saved_hashes
        )
        if not active.any():
            return centroids, n_iterations
