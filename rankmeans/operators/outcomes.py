"""Cluster-based prediction of a binary outcome. A null outcome marks an unlabelled point."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import cached, checkpoint, create_local_df
from rankmeans.operators.assign import assign, assign_or_empty
from rankmeans.operators.kmeans import refine_points
from rankmeans.operators.lloyd import Rules
from rankmeans.operators.points import compute_group_means
from rankmeans.operators.scaling import Scaler
from rankmeans.operators.seeding import kmeans_parallel_seeds


def predict_by_nearest_mean(
    points: DataFrame, n_dims: int, outcome_col: str
) -> DataFrame:
    """Classify unlabelled points by the nearest class mean, adding ``predicted`` and the ``distance`` to that mean.

    Ties predict true. Features are standardized using the labelled points; if there are none, the result is empty.
    """
    labelled = points.filter(F.col(outcome_col).isNotNull())
    unlabelled = points.filter(F.col(outcome_col).isNull())
    scaler = Scaler.fit(labelled, n_dims)
    means = compute_group_means(scaler.apply(labelled), [outcome_col], n_dims).collect()
    centroids = Centroids.of(
        [row[outcome_col] for row in means],
        np.reshape([row.centroid for row in means], (-1, n_dims)),
    )
    assigned = assign_or_empty(scaler.apply(unlabelled), centroids)
    return assigned.withColumn("predicted", F.col("centroid_id").cast("boolean")).drop(
        "centroid_id"
    )


class RiskScores(NamedTuple):
    scores: DataFrame
    """The id, ``held_out``, ``cluster_id`` and ``risk`` of every point."""
    held_out_auc: float | None
    """The area under the ROC curve, or None unless both outcomes occur among the held-out points."""
    n_held_out: int
    """The number of held-out points with a known outcome."""


def score_by_cluster(
    points: DataFrame, id_col: str, n_dims: int, outcome_col: str, k: int, seed: int = 0
) -> RiskScores:
    """Fit up to ``k`` clusters and score each point with its cluster's positive outcome rate.

    Points with ``held_out`` set are used only for validation and do not affect scaling, clusters or rates.
    Clusters with no known outcomes fall back to the overall rate.
    """
    train_df = points.filter(~F.col("held_out")).select(id_col, "features")
    scaler = Scaler.fit(train_df, n_dims)
    with cached(scaler.apply(train_df)) as train_df:
        (seeds,) = kmeans_parallel_seeds(train_df, id_col, n_dims, k, 1, seed)
        centroids = refine_points(train_df, seeds, Rules(min_gain=0.01)).centroids
    assigned = checkpoint(
        assign(scaler.apply(points), centroids).select(
            id_col, "held_out", "centroid_id", outcome_col
        )
    )

    train_counts = Counter()
    held_out_counts = Counter()
    for held_out, id_, outcome, n in (
        assigned.dropna()
        .groupBy("held_out", "centroid_id", outcome_col)
        .count()
        .collect()
    ):
        (held_out_counts if held_out else train_counts)[id_, outcome] = n

    def compute_positive_rate(ids: list[int], default: float | None) -> float | None:
        positives, negatives = (
            sum(train_counts[id_, outcome] for id_ in ids) for outcome in (True, False)
        )
        return positives / (positives + negatives) if positives + negatives else default

    overall_rate = compute_positive_rate(centroids.ids.tolist(), None)
    risks = {
        id_: compute_positive_rate([id_], overall_rate)
        for id_ in centroids.ids.tolist()
    }
    risk_df = create_local_df(
        points.sparkSession, risks.items(), "centroid_id bigint, risk double"
    )
    scores = assigned.join(F.broadcast(risk_df), "centroid_id", "left")
    # Without training data, all points fall into a single cluster with null risk.
    scores = scores.select(
        id_col,
        "held_out",
        F.expr("int(coalesce(centroid_id, 0)) AS cluster_id"),
        "risk",
    )
    return RiskScores(
        scores,
        None if overall_rate is None else _area_under_roc(risks, held_out_counts),
        held_out_counts.total(),
    )


def _area_under_roc(risks: dict[int, float], counts: Counter) -> float | None:
    """Return the probability that a positive point has a higher risk than a negative one. Ties count as half."""
    unique_risks, risk_indices = np.unique(list(risks.values()), return_inverse=True)
    positives = np.bincount(
        risk_indices, [counts[id_, True] for id_ in risks], len(unique_risks)
    )
    negatives = np.bincount(
        risk_indices, [counts[id_, False] for id_ in risks], len(unique_risks)
    )
    if not (positives.any() and negatives.any()):
        return None
    return float(
        positives
        @ (negatives.cumsum() - negatives / 2)
        / (positives.sum() * negatives.sum())
    )
