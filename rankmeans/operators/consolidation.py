"""Merges fine-grained clusters into coarser ones using Ward linkage, with a single scan of the points."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.frames import create_local_df
from rankmeans.operators.points import aggregate_per_dimension

MERGE_SCHEMA = "step_no int, kept_id bigint, absorbed_id bigint, n_members bigint, n_clusters int, sse double"


class ClusterMerge(NamedTuple):
    step_no: int
    kept_id: int
    absorbed_id: int
    n_members: int
    n_clusters: int
    sse: float


def compute_ward_merges(assigned_df: DataFrame, width: int) -> list[ClusterMerge]:
    """Repeatedly merge the two clusters that least increase the sum of squared errors (SSE), until one remains.

    A merged cluster keeps the higher id. Ties go to the highest ``kept_id``, then the highest ``absorbed_id``. Only
    each cluster's size, mean and variance are collected, so the set of centroids must fit in driver memory.
    """
    agg_exprs = (
        F.count("*"),
        aggregate_per_dimension("avg", width),
        aggregate_per_dimension("var_pop", width),
    )
    cluster_stats = sorted(assigned_df.groupBy("centroid_id").agg(*agg_exprs).collect())
    if len(cluster_stats) < 2:
        return []
    ids, sizes, means, variances = map(np.array, zip(*cluster_stats))
    sse = float(sizes @ variances.sum(axis=1))
    merges = []
    # Cache each cluster's lowest-cost merge candidate among those with a lower id. Absorbed clusters have size 0.
    best_candidates = np.zeros(len(ids), int)
    best_costs = np.full(len(ids), np.inf)

    def compute_merge_costs(idx: int, candidates: slice) -> np.ndarray:
        weights = sizes[candidates] / (sizes[candidates] + sizes[idx]) * sizes[idx]
        return np.where(
            weights > 0,
            weights * ((means[candidates] - means[idx]) ** 2).sum(axis=1),
            np.inf,
        )

    is_stale = np.ones(len(ids), bool)
    for step_no in range(1, len(ids)):
        for idx in np.flatnonzero(is_stale[1:] & (sizes[1:] > 0)) + 1:
            candidate_costs = compute_merge_costs(idx, slice(idx))
            best_candidates[idx], best_costs[idx] = (
                _last_argmin(candidate_costs),
                candidate_costs.min(),
            )
        source_idx = best_candidates[target_idx := _last_argmin(best_costs)]
        sse += float(best_costs[target_idx])
        means[target_idx] = np.average(
            means[[target_idx, source_idx]],
            axis=0,
            weights=sizes[[target_idx, source_idx]],
        )
        sizes[target_idx], sizes[source_idx], best_costs[source_idx] = (
            sizes[target_idx] + sizes[source_idx],
            0,
            np.inf,
        )
        merges.append(
            ClusterMerge(
                step_no,
                int(ids[target_idx]),
                int(ids[source_idx]),
                int(sizes[target_idx]),
                len(ids) - step_no,
                sse,
            )
        )
        is_stale = np.isin(best_candidates, (target_idx, source_idx))
        is_stale[target_idx:] |= (
            compute_merge_costs(target_idx, slice(target_idx, None))
            <= best_costs[target_idx:]
        )
    return merges


def with_merged_ids(
    assigned_df: DataFrame, merges: Sequence[ClusterMerge], max_clusters: int
) -> DataFrame:
    """Add ``merged_id``, each point's cluster after applying merges until at most ``max_clusters`` remain."""
    id_mapping: dict[int, int] = {}
    for merge in reversed(merges):
        if merge.n_clusters >= max_clusters:
            id_mapping[merge.absorbed_id] = id_mapping.get(merge.kept_id, merge.kept_id)
    mapping_df = create_local_df(
        assigned_df.sparkSession,
        id_mapping.items(),
        "centroid_id bigint, merged_id bigint",
    )
    joined_df = assigned_df.join(F.broadcast(mapping_df), "centroid_id", "left")
    return joined_df.select(
        *assigned_df.columns, F.coalesce("merged_id", "centroid_id").alias("merged_id")
    )


def _last_argmin(values: np.ndarray) -> int:
    return len(values) - 1 - int(values[::-1].argmin())
