"""Cluster profiling: summary statistics, exemplars and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import checkpoint, create_local_df
from rankmeans.operators.assign import assign, assign_or_empty
from rankmeans.operators.selection import (
    compute_coordinate_medians,
    compute_order_statistics,
)


def profile_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return the count, mean, stddev, min, exact median, max and overall mean per ``centroid_id`` and ``dim``."""
    labelled = assign_or_empty(points, centroids).withColumn(
        "slot", centroids.slot_of("centroid_id")
    )
    by_slot = compute_coordinate_medians(
        labelled, centroids.width, "slot", len(centroids)
    )
    medians = create_local_df(
        points.sparkSession,
        (
            (centroids.ids[slot], *median)
            for slot, (_, values) in by_slot.items()
            for median in enumerate(values)
        ),
        "centroid_id bigint, dim int, median_value double",
    )
    agg_exprs = (
        "count(*) AS n_members",
        "avg(value) AS mean_value",
        "stddev_pop(value) AS std_dev",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    by_dim = Window.partitionBy("dim")
    overall_mean = F.sum(F.col("mean_value") * F.col("n_members")).over(by_dim) / F.sum(
        "n_members"
    ).over(by_dim)
    exploded = labelled.select(
        "centroid_id", F.posexplode("features").alias("dim", "value")
    )
    stats = exploded.groupBy("centroid_id", "dim").agg(*map(F.expr, agg_exprs))
    return stats.withColumn("overall_mean", overall_mean).join(
        medians, ["centroid_id", "dim"]
    )


def find_exemplars(
    points: DataFrame, id_col: str, centroids: Centroids, per_cluster: int
) -> DataFrame:
    """Return each centroid's nearest members with their rank (``place``) and ``n_members``. Ties go to the lower id."""
    labelled = checkpoint(
        assign(points, centroids).select("centroid_id", id_col, "distance")
    )
    # Spark applies the window limit in each task before the shuffle, so a very large cluster does not cause skew.
    rank = F.row_number().over(
        Window.partitionBy("centroid_id").orderBy("distance", id_col)
    )
    nearest = labelled.withColumn("place", rank).filter(F.col("place") <= per_cluster)
    sizes = labelled.groupBy("centroid_id").agg(F.count("*").alias("n_members"))
    return nearest.join(sizes, "centroid_id").select(
        "centroid_id", "place", id_col, "distance", "n_members"
    )


def find_outliers(
    points: DataFrame, id_col: str, centroids: Centroids, percentile: int
) -> DataFrame:
    """Return the points whose ``distance`` exceeds ``cutoff``, an exact percentile of their cluster's distances."""
    labelled = checkpoint(
        assign(points, centroids).select(id_col, "centroid_id", "distance")
    )
    distances = labelled.select(
        centroids.slot_of("centroid_id").alias("series"),
        F.col("distance").alias("value"),
        F.lit(1).alias("copies"),
    )
    order_stats = compute_order_statistics(
        distances, len(centroids), lambda _, n: [percentile * (n - 1) // 100]
    )
    cutoffs = create_local_df(
        points.sparkSession,
        (
            (centroids.ids[slot], *stats.values.values())
            for slot, stats in order_stats.items()
        ),
        "centroid_id bigint, cutoff double",
    )
    outliers = labelled.join(F.broadcast(cutoffs), "centroid_id").filter(
        F.col("distance") > F.col("cutoff")
    )
    return outliers.select(*labelled.columns, "cutoff")


def compute_approx_cluster_stats(
    points: DataFrame, centroids: Centroids, percentiles: Sequence[int]
) -> DataFrame:
    """Return exact ``n_members``, approximate ``n_distinct`` and percentiles such as ``p90_distance`` per cluster.

    The distinct count has a standard error of 0.4%, and the percentiles have a rank error of at most 0.1%.
    Both are computed from fixed-size sketches, so only the sketches are shuffled.
    """
    stats = (
        assign(points, centroids)
        .groupBy("centroid_id")
        .agg(
            F.count("*").alias("n_members"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("features"), 16)).alias(
                "estimate"
            ),
            F.percentile_approx(
                "distance", [percentile / 100 for percentile in percentiles], 1000
            ).alias("distances"),
        )
    )
    distances = (
        F.col("distances")[i].alias(f"p{percentile}_distance")
        for i, percentile in enumerate(percentiles)
    )
    return stats.select(
        "centroid_id",
        "n_members",
        F.least("estimate", "n_members").alias("n_distinct"),
        *distances,
    )
