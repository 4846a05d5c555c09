"""Clustering quality metrics. None of them requires pairwise comparisons between points."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import create_local_df, with_column_no_pushdown
from rankmeans.functions.distances import (
    Metric,
    distance,
    to_sql_literals,
    vector_sql,
    with_distance_array,
)
from rankmeans.operators.assign import assign, find_nearest_in_batches
from rankmeans.operators.kmeans import KEEP_IDS, fit_from_rank_seeds, run_kmeans_jointly
from rankmeans.operators.lloyd import Rules
from rankmeans.operators.points import aggregate_per_dimension
from rankmeans.operators.seeding import SeedRequest, SeedRule
from rankmeans.operators.training import TrainingSet


def compute_cluster_costs(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return ``coords``, ``n_members``, ``sse``, ``mean_distance`` and ``radius`` for every cluster, even empty ones."""
    agg_exprs = (
        "count(*) AS n_members",
        "sum(distance * distance) AS sse",
        "avg(distance) AS mean_distance",
        "max(distance) AS radius",
    )
    cluster_stats = (
        assign(points, centroids).groupBy("centroid_id").agg(*map(F.expr, agg_exprs))
    )
    centroids_df = centroids.to_table(points.sparkSession)
    return centroids_df.join(cluster_stats, "centroid_id", "left").fillna(
        0, ["n_members", "sse"]
    )


class ClusterMoments(NamedTuple):
    """The mean, size and variance (mean squared distance from the mean) of each non-empty cluster."""

    means: Centroids
    sizes: np.ndarray
    variances: np.ndarray


def compute_cluster_moments(assigned: DataFrame, n_dims: int) -> ClusterMoments:
    """Collect the moments per ``centroid_id`` for points that were assigned using a :class:`Centroids`."""
    agg_exprs = (
        F.count("*"),
        aggregate_per_dimension("avg", n_dims),
        aggregate_per_dimension("var_pop", n_dims),
    )
    rows = sorted(assigned.groupBy("centroid_id").agg(*agg_exprs).collect())
    ids, sizes, means, variances = zip(*rows) if rows else [()] * 4
    means = np.reshape(means, (-1, n_dims))
    variances = np.reshape(variances, (-1, n_dims))
    return ClusterMoments(
        Centroids.of(ids, means), np.array(sizes), variances.sum(axis=1)
    )


def compute_cluster_separation(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each cluster's ``scatter`` about its mean, and the cluster (``rival_id``) with the highest ``overlap``.

    Overlap is the sum of two clusters' scatters divided by the distance between their means. ``overall_index`` is the
    Davies-Bouldin index.
    """
    spark = points.sparkSession
    assigned = assign(points, centroids)
    means, sizes, _ = compute_cluster_moments(assigned, centroids.width)
    with_mean = assigned.join(F.broadcast(means.to_table(spark)), "centroid_id")
    scatter_rows = (
        with_mean.groupBy("centroid_id")
        .agg(F.avg(distance("features", "coords", means.width)))
        .collect()
    )
    scatters = np.array([scatter for _, scatter in sorted(scatter_rows)])

    def find_max_overlap(i: int) -> tuple[float | None, int | None]:
        others = np.arange(len(means)) != i
        distances = Metric.EUCLIDEAN.between(means.coords[others], means.coords[i])
        return max(
            zip((scatters[i] + scatters[others]) / distances, means.ids[others]),
            default=(None, None),
        )

    max_overlaps = [find_max_overlap(i) for i in range(len(means))]
    davies_bouldin = (
        np.mean([overlap for overlap, _ in max_overlaps]) if len(means) > 1 else None
    )
    return create_local_df(
        spark,
        (
            (*stats, rival_id, overlap, davies_bouldin)
            for *stats, (overlap, rival_id) in zip(
                means.ids, sizes, scatters, max_overlaps
            )
        ),
        "centroid_id bigint, n_members bigint, scatter double, rival_id bigint, overlap double, overall_index double",
    )


def compute_silhouette_scores(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each cluster's ``mean_silhouette`` and the ``overall_silhouette``, using squared Euclidean distance.

    A point's mean squared distance to a cluster's members equals its squared distance to their mean plus their
    variance, so two scans give an exact result. Scores are null if only one cluster is non-empty.
    """
    assigned = assign(points, centroids)
    means, sizes, variances = compute_cluster_moments(assigned, centroids.width)
    schema = "centroid_id bigint, n_members bigint, mean_silhouette double, overall_silhouette double"
    if len(means) < 2:
        return create_local_df(
            points.sparkSession,
            ((*cluster, None, None) for cluster in zip(means.ids, sizes)),
            schema,
        )

    mean_sq_distances = (
        f"_gaps[{i}] * _gaps[{i}] + {variance}"
        for i, variance in enumerate(to_sql_literals(variances))
    )
    scores = (
        with_distance_array(assigned, means.coords, "_gaps")
        .withColumns(
            {
                "_to": F.expr(f"array({', '.join(mean_sq_distances)})"),
                "_own": means.slot_of("centroid_id"),
            }
        )
        .selectExpr(
            "centroid_id",
            f"{vector_sql(sizes)}[_own] AS _n",
            "_to[_own] * try_divide(_n, _n - 1) AS inside",
            "array_min(concat(slice(_to, 1, _own), slice(_to, _own + 2, size(_to)))) AS outside",
        )
        .groupBy("centroid_id")
        .agg(
            F.expr(
                "avg(coalesce(try_divide(outside - inside, greatest(inside, outside)), 0D))"
            )
        )
        .collect()
    )
    cluster_scores = [score for _, score in sorted(scores)]
    overall_score = np.average(cluster_scores, weights=sizes)
    return create_local_df(
        points.sparkSession,
        ((*row, overall_score) for row in zip(means.ids, sizes, cluster_scores)),
        schema,
    )


def evaluate_k_values(
    points: DataFrame, n_dims: int, k_values: Sequence[int], max_passes: int
) -> DataFrame:
    """Jointly fit each ``k`` below the number of points, and flag the highest Calinski-Harabasz score as ``best``."""
    with TrainingSet(points, n_dims) as training:
        n, k_values = training.size, sorted(k for k in k_values if k < training.size)
        requests = [SeedRequest(k, SeedRule.EXACT_K) for k in (1, *k_values)]
        baseline, *fits = fit_from_rank_seeds(
            training, requests, Rules(max_passes=max_passes)
        )

    def compute_calinski_harabasz(n_clusters: int, sse: float) -> float | None:
        if n_clusters == 1 or sse == 0:
            return None
        return ((baseline.cost_about_means - sse) / (n_clusters - 1)) / (
            sse / (n - n_clusters)
        )

    # Different values of k may produce the same clusters. Give them an identical cost so the lower k wins the tie.
    costs = {fit.signatures[-1]: fit.cost_about_means for fit in fits}
    results = {
        k: (len(fit.centroids), costs[fit.signatures[-1]])
        for k, fit in zip(k_values, fits)
    }
    scores = {k: compute_calinski_harabasz(*result) for k, result in results.items()}
    best_k = max(
        (k for k in k_values if scores[k] is not None), key=scores.get, default=None
    )
    rows = ((k, *results[k], scores[k], k == best_k) for k in k_values)
    return create_local_df(
        points.sparkSession,
        rows,
        "k int, n_clusters int, sse double, score double, best boolean",
    )


def compute_cluster_stability(
    points: DataFrame, id_col: str, initial: Centroids, n_folds: int
) -> DataFrame:
    """Split the ids into folds, refit with each fold held out, and assign every point by a vote across the fits.

    Returns each id with its most-voted ``centroid_id`` (ties go to the highest), that centroid's ``n_votes``, and
    ``n_labels``, the number of distinct centroids that received a vote. The fits share their scans.
    """
    folds = range(n_folds)
    with TrainingSet(
        points, initial.width, part=f"pmod({id_col}, {n_folds})"
    ) as training:
        train_folds = [[other for other in folds if other != fold] for fold in folds]
        fits = run_kmeans_jointly(training, [initial] * n_folds, KEEP_IDS, train_folds)

    # Inlining the distance expressions for all fits would exceed Spark's codegen size limit.
    predictions = [
        find_nearest_in_batches(fit.centroids)["centroid_id"]
        for fit in fits
        if fit.centroids
    ]
    votes_df = with_column_no_pushdown(
        points, "votes", F.array(*predictions).cast("array<bigint>")
    )

    def count_votes(vote: Column) -> Column:
        n_votes = F.size("votes") - F.size(F.array_remove("votes", vote))
        return F.when(
            vote.isNotNull(),
            F.struct(n_votes.alias("n_votes"), vote.alias("centroid_id")),
        )

    winners_df = votes_df.withColumn(
        "winner",
        F.array_max(F.array(*(count_votes(F.get("votes", fold)) for fold in folds))),
    )
    n_labels = F.size(F.array_distinct("votes")).alias("n_labels")
    return winners_df.select(id_col, "winner.centroid_id", "winner.n_votes", n_labels)


def with_share(counts: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Add each row's ``share`` of the total for its key. Intended for reports with only a few rows per key."""
    return counts.withColumn(
        "share", F.col(value_col) / F.sum(value_col).over(Window.partitionBy(key_col))
    )
