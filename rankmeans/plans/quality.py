"""Jobs that evaluate clustering quality on the staff table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmeans.operators.assign import assign_or_empty
from rankmeans.operators.kmeans import fit_column, fit_points
from rankmeans.operators.quality import (
    compute_cluster_costs,
    evaluate_k_values,
    compute_cluster_separation,
    compute_silhouette_scores,
    compute_cluster_stability,
    with_share,
)
from rankmeans.sources.tables import N_MEASURES, load_centroid_set, read_staff_points


def cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster size, SSE and distance statistics for the original and revised personas."""
    points_df = read_staff_points(spark, data_dir)
    original_df, revised_df = (
        compute_cluster_costs(
            points_df, load_centroid_set(spark, data_dir, set_name)
        ).withColumn("set_name", F.lit(set_name))
        for set_name in ("personas", "personas_revised")
    )
    costs_df = original_df.union(revised_df).withColumn(
        "set_sse", F.sum("sse").over(Window.partitionBy("set_name"))
    )
    return costs_df.select(
        "centroid_id",
        "set_name",
        "n_members",
        "sse",
        "mean_distance",
        "radius",
        "set_sse",
    )


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each persona's most overlapping cluster and the Davies-Bouldin index, to identify merge candidates."""
    return compute_cluster_separation(
        read_staff_points(spark, data_dir),
        load_centroid_set(spark, data_dir, "personas"),
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each persona."""
    return compute_silhouette_scores(
        read_staff_points(spark, data_dir),
        load_centroid_set(spark, data_dir, "personas"),
    )


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the staff for each k from 2 to 8 and flag the k with the best separation."""
    return evaluate_k_values(
        read_staff_points(spark, data_dir), N_MEASURES, range(2, 9), max_passes=20
    )


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure assignment stability by refitting the personas five times, each with one fold of the staff held out."""
    return compute_cluster_stability(
        read_staff_points(spark, data_dir),
        "employee_id",
        load_centroid_set(spark, data_dir, "personas"),
        n_folds=5,
    )


def scalar_vector_agreement(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Cross-tabulate rating-only clusters against all-feature clusters to show how much the rating explains."""
    points_df = read_staff_points(spark, data_dir)
    rating_model, _ = fit_column(points_df, "rating", k)
    vector_labels_df = assign_or_empty(
        points_df, fit_points(points_df, N_MEASURES, k).centroids
    )
    labelled_df = rating_model.label(
        vector_labels_df.selectExpr("rating", "int(centroid_id) AS vector_cluster")
    )
    by_cluster_pair = labelled_df.groupBy(
        F.col("cluster_id").alias("scalar_cluster"), "vector_cluster"
    )
    return with_share(
        by_cluster_pair.agg(F.count("*").alias("n_members")),
        "n_members",
        "scalar_cluster",
    )
