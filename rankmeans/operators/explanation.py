"""Explain clusters with a shallow decision tree whose leaves partition the feature space into axis-aligned regions.

Each tree level takes one scan, which builds a histogram of the points by region, dimension, bin and cluster. Only the
histogram counts are shuffled and collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import cached, create_local_df
from rankmeans.functions.blocks import to_matrix
from rankmeans.operators.assign import assign_or_empty

# Number of quantiles per dimension used as candidate split thresholds.
N_THRESHOLDS = 2_048
RULE_SCHEMA = "rule_no int, dim int, low_bound double, high_bound double, n_covered bigint, centroid_id bigint, n_correct bigint"


class LeafRegion(NamedTuple):
    """A tree leaf covering ``low < value <= high`` in every dimension, with its point count per centroid."""

    low: np.ndarray
    high: np.ndarray
    counts: np.ndarray


def fit_decision_tree(
    points: DataFrame, centroids: Centroids, depth: int = 4
) -> list[LeafRegion]:
    """Split impure leaves to minimize size-weighted Gini impurity, for ``depth`` levels, and return the leaves."""
    labelled = assign_or_empty(points, centroids).select("features", "centroid_id")
    probabilities = F.expr(
        f"array({', '.join(f'{i / N_THRESHOLDS}D' for i in range(N_THRESHOLDS))})"
    )
    with cached(labelled):
        quantile_exprs = (
            F.percentile_approx(labelled.features[dim], probabilities)
            for dim in range(centroids.width)
        )
        if not all(quantiles := labelled.agg(*quantile_exprs).first()):
            return []
        thresholds = [np.unique(values) for values in quantiles]
        unbounded = np.full(centroids.width, np.inf)
        leaves = [LeafRegion(-unbounded, unbounded, np.zeros(len(centroids), np.int64))]
        for _ in range(depth):
            histograms = _compute_histograms(labelled, centroids, leaves, thresholds)
            leaves = [
                child
                for leaf, hist in zip(leaves, histograms)
                for child in _split_region(leaf, hist, thresholds)
            ]
    return leaves


def build_rule_table(
    spark: SparkSession, leaves: list[LeafRegion], centroids: Centroids
) -> DataFrame:
    """Return one row per leaf and dimension, with null for a missing bound.

    Each leaf predicts its most frequent cluster. Ties go to the highest centroid id.
    """
    rows = []
    for rule_no, (low, high, counts) in enumerate(leaves):
        n_correct, centroid_id = max(zip(counts, centroids.ids))
        bounds = np.where(np.isfinite([low, high]), [low, high], None).T
        rows += [
            (rule_no, dim, *interval, counts.sum(), centroid_id, n_correct)
            for dim, interval in enumerate(bounds)
        ]
    return create_local_df(spark, rows, RULE_SCHEMA)


def label_by_rules(rules: DataFrame) -> Column:
    """Compile :func:`build_rule_table` output into plain comparisons that map ``features`` to a ``centroid_id``."""
    predicates: dict[tuple[int, int], Column] = {}
    for rule in rules.fillna({"low_bound": -np.inf, "high_bound": np.inf}).collect():
        key = (rule.rule_no, rule.centroid_id)
        value = F.col("features")[rule.dim]
        predicates[key] = (
            predicates.get(key, F.lit(True))
            & (value > rule.low_bound)
            & (value <= rule.high_bound)
        )
    return F.coalesce(
        *(
            F.when(predicate, centroid_id)
            for (_, centroid_id), predicate in predicates.items()
        ),
        F.lit(None),
    ).cast("bigint")


def _compute_histograms(
    labelled: DataFrame,
    centroids: Centroids,
    leaves: list[LeafRegion],
    thresholds: list[np.ndarray],
) -> np.ndarray:
    """Count points by leaf, dimension, bin and centroid slot. A value's bin is the first threshold at or above it."""
    shape = len(leaves), centroids.width, max(map(len, thresholds)) + 1, len(centroids)

    def build_partition_histogram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            points = to_matrix(batch["features"], centroids.width)
            slots = centroids.ids.searchsorted(batch["centroid_id"])
            leaf_ids = np.argmax(
                [
                    ((points > leaf.low) & (points <= leaf.high)).all(axis=1)
                    for leaf in leaves
                ],
                axis=0,
            )
            for dim, bin_edges in enumerate(thresholds):
                np.add.at(
                    counts,
                    (leaf_ids, dim, bin_edges.searchsorted(points[:, dim]), slots),
                    1,
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    merged = (
        labelled.mapInArrow(build_partition_histogram, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(shape, np.int64)
    counts.flat[merged["cell"].to_numpy()] = merged["sum(n)"].to_numpy()
    return counts


def _split_region(
    leaf: LeafRegion, histogram: np.ndarray, thresholds: list[np.ndarray]
) -> list[LeafRegion]:
    """Return the two children of the best split, or the leaf itself if it is pure or has no valid split."""
    cumulative = histogram.cumsum(axis=1)
    child_counts = np.array([cumulative, cumulative[:, -1:] - cumulative])
    sizes = child_counts.sum(axis=-1)
    parent_counts = cumulative[0, -1]
    purity = (
        (child_counts.astype(float) ** 2).sum(axis=-1) / np.maximum(sizes, 1)
    ).sum(axis=0) * sizes.all(axis=0)
    if np.count_nonzero(parent_counts) < 2 or not purity.any():
        return [leaf._replace(counts=parent_counts)]
    dim, best_bin = np.unravel_index(purity.argmax(), purity.shape)
    low, high = leaf.low.copy(), leaf.high.copy()
    low[dim] = high[dim] = thresholds[dim][best_bin]
    return [
        LeafRegion(leaf.low, high, child_counts[0, dim, best_bin]),
        LeafRegion(low, leaf.high, child_counts[1, dim, best_bin]),
    ]
