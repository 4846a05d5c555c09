"""Adaptive streaming clustering, in which clusters are created, merged and retired over time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations, count
from math import dist

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import create_local_df
from rankmeans.operators.assign import assign
from rankmeans.operators.points import aggregate_per_dimension
from rankmeans.streaming.months import (
    MonthlyBatch,
    update_monthly_state,
    read_monthly_states,
)


@dataclass(frozen=True)
class AdaptationConfig:
    """Thresholds for creating, merging and retiring clusters."""

    radius: float
    """Points farther than this from every centroid are outliers and do not update any centroid."""
    merge_distance: float
    """Clusters are merged when their centroids are within this distance."""
    opening_share: float = 0.005
    """Minimum fraction of the month's points that must be outliers in one radius-wide grid cell to create a cluster."""
    opening_count: int = 3
    """Minimum number of outliers that the cell must also contain."""
    retiring_share: float = 0.001
    """Clusters with less than this fraction of the total weight are retired. This bounds the number of clusters."""
    decay: float = 0.5
    """Decay factor applied to the weights at the start of each month."""


@dataclass
class _Cluster:
    centroid_id: int | None
    centroid: list[float]
    weight: float = 0.0
    n_members: int = 0
    event: str = "kept"
    merged_into: int | None = None

    def take_in(self, mean: Sequence[float], weight: float, n_members: int) -> None:
        if weight:
            self.centroid = np.average(
                [self.centroid, mean], axis=0, weights=[self.weight, weight]
            ).tolist()
        self.weight += weight
        self.n_members += n_members


def adapt_clusters(
    reviews: DataFrame,
    features: Sequence[str],
    start: Centroids,
    rules: AdaptationConfig,
    folder: str,
) -> None:
    """Update the clusters with each month's reviews. Ids are never reused. See :func:`read_cluster_history`.

    Points are aggregated against the clusters as of the start of the month, and all updates derive from those totals.
    Updates are provisional until the next month begins, so the result does not depend on micro-batch boundaries.
    """
    spark = reviews.sparkSession

    def update_state(state: dict, batch: MonthlyBatch) -> dict:
        if batch.begin_month:
            state = {"at_month_start": state["clusters"], "n_points": 0}
        snapshot = state["at_month_start"]
        n_points = state["n_points"] + batch.n_points
        partials_df = _assign_cluster_or_cell(
            batch.points, snapshot["live"], start.width, rules.radius
        )
        if batch.carried:
            partials_df = partials_df.unionByName(
                spark.read.schema(partials_df.schema).parquet(batch.carried)
            )
        sums = aggregate_per_dimension("sum", start.width, "sums")
        totals_df = partials_df.groupBy("home", "cell").agg(
            F.sum("n").alias("n"), sums.alias("sums")
        )

        if batch.carry_on:
            totals_df.write.parquet(batch.carry_on)
            totals_df = spark.read.schema(totals_df.schema).parquet(batch.carry_on)
        return state | {
            "n_points": n_points,
            "clusters": _update_clusters(snapshot, totals_df, n_points, rules),
        }

    active = [
        asdict(_Cluster(*centroid))
        for centroid in zip(start.ids.tolist(), start.coords.tolist())
    ]
    initial_state = {
        "clusters": {"live": active, "next_id": max(start.ids.tolist(), default=-1) + 1}
    }
    update_monthly_state(reviews, features, folder, initial_state, update_state)


def read_cluster_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per month and cluster, with an ``event`` of ``kept``, ``opened``, ``merged`` or ``retired``.

    ``n_members`` counts the month's points assigned to the cluster. Summed over all clusters and added to the month's
    outlier count, ``n_strays``, it equals the month's total number of points.
    """
    snapshots = {
        month: state["clusters"]
        for month, state in read_monthly_states(spark, folder).items()
    }
    rows = (
        (month, *cluster.values(), snapshot["n_strays"])
        for month, snapshot in snapshots.items()
        for cluster in snapshot["live"] + snapshot["closed"]
    )
    return create_local_df(
        spark,
        rows,
        "month_start date, centroid_id bigint, centroid array<double>, weight double, n_members bigint, event string, "
        "merged_into bigint, n_strays bigint",
    )


def _assign_cluster_or_cell(
    points_df: DataFrame, clusters: list[dict], n_dims: int, radius: float
) -> DataFrame:
    """Assign each point to its nearest cluster (``home``), or to a grid ``cell`` if it is an outlier."""
    coords = np.reshape([cluster["centroid"] for cluster in clusters], (-1, n_dims))
    within_radius = F.col("distance") <= radius
    cell = F.array(*(F.rint(F.col("features")[dim] / radius) for dim in range(n_dims)))
    return assign(
        points_df,
        Centroids.of([cluster["centroid_id"] for cluster in clusters], coords),
    ).select(
        F.when(within_radius, F.col("centroid_id")).alias("home"),
        F.when(within_radius, None).otherwise(cell).alias("cell"),
        F.expr("1L AS n"),
        F.col("features").alias("sums"),
    )


def _update_clusters(
    snapshot: dict, totals_df: DataFrame, n_points: int, rules: AdaptationConfig
) -> dict:
    """Apply a month's totals to the clusters. Collects one row per cluster and at most ``1 / opening_share`` cells."""
    decayed = (
        _Cluster(old["centroid_id"], old["centroid"], old["weight"] * rules.decay)
        for old in snapshot["live"]
    )
    clusters_by_id = {cluster.centroid_id: cluster for cluster in decayed}
    new_clusters = []
    is_dense = F.col("n") >= max(rules.opening_count, rules.opening_share * n_points)
    for centroid_id, _, n, sums in totals_df.filter(
        F.col("home").isNotNull() | is_dense
    ).collect():
        mean = [total / n for total in sums]
        if centroid_id is None:
            new_clusters.append(_Cluster(None, mean, float(n), n, "opened"))
        else:
            clusters_by_id[centroid_id].take_in(mean, n, n)

    active = [
        *clusters_by_id.values(),
        *sorted(new_clusters, key=lambda cluster: cluster.centroid),
    ]
    removed = _merge_nearby_clusters(active, rules) + _retire_low_weight_clusters(
        active, rules
    )
    # A cluster that is created and removed in the same month is never assigned an id.
    closed = [cluster for cluster in removed if cluster.centroid_id is not None]
    new_ids = count(snapshot["next_id"])
    for cluster in active:
        if cluster.centroid_id is None:
            cluster.centroid_id = next(new_ids)
    return {
        "live": [asdict(cluster) for cluster in active],
        "closed": [asdict(cluster) for cluster in closed],
        "next_id": next(new_ids),
        "n_strays": n_points - sum(cluster.n_members for cluster in active + closed),
    }


def _merge_nearby_clusters(
    clusters: list[_Cluster], rules: AdaptationConfig
) -> list[_Cluster]:
    """Merge nearby clusters in place and return those removed. Prefer keeping existing clusters, then heavier ones."""
    merged = []
    while len(clusters) > 1:
        pair = min(
            combinations(clusters, 2),
            key=lambda pair: dist(pair[0].centroid, pair[1].centroid),
        )
        if dist(pair[0].centroid, pair[1].centroid) > rules.merge_distance:
            break
        source, target = sorted(
            pair, key=lambda cluster: (cluster.centroid_id is not None, cluster.weight)
        )
        target.take_in(source.centroid, source.weight, source.n_members)
        clusters.remove(source)
        merged.append(
            _Cluster(
                source.centroid_id,
                source.centroid,
                event="merged",
                merged_into=target.centroid_id,
            )
        )
    return merged


def _retire_low_weight_clusters(
    clusters: list[_Cluster], rules: AdaptationConfig
) -> list[_Cluster]:
    """Remove the clusters below the minimum weight from ``clusters`` in place and return them."""
    min_weight = rules.retiring_share * sum(cluster.weight for cluster in clusters)
    retired = [cluster for cluster in clusters if cluster.weight < min_weight]
    for cluster in retired:
        clusters.remove(cluster)
        cluster.event = "retired"
    return retired
