"""Jobs that cluster scalar or low-dimensional data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import explode_by_dimension, create_local_df
from rankmeans.operators.kmeans import (
    cluster_table,
    fit_from_rank_seeds,
    fit_points,
    build_centroid_shift_table,
    refine_points,
    tiers,
    trace_fit,
)
from rankmeans.operators.lloyd import Fit, Rules
from rankmeans.operators.optimal_tiers import compute_optimal_tiers
from rankmeans.operators.points import is_complete, points_from_columns, value_counts
from rankmeans.operators.quality import compute_cluster_costs
from rankmeans.operators.scaling import Scaler
from rankmeans.operators.seeding import SeedRequest, SeedRule
from rankmeans.operators.training import TrainingSet
from rankmeans.operators.variants import fit_kmedians, fit_on_sample
from rankmeans.sources.delimited import extract_field_values
from rankmeans.sources.tables import (
    LINEITEM_MEASURES,
    N_MEASURES,
    RATING_FIELD,
    load_centroid_set,
    read_table,
    read_staff_points,
)


def customer_balance_tiers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster customers into tiers by account balance and return each tier's mean, size and range."""
    tiers_df = tiers(read_table(spark, data_dir, "customer"), "c_acctbal", k)
    return tiers_df.withColumnsRenamed(
        {"min_member": "min_value", "max_member": "max_value"}
    )


def optimal_scalar_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three globally optimal rating tiers for the exports, as a baseline for k-means results."""
    return compute_optimal_tiers(
        extract_field_values(read_table(spark, data_dir, "export_lines"), RATING_FIELD),
        "value",
    )


def scalar_convergence_trace(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Cluster pay and return each cluster's centroid and size after every iteration."""
    history = trace_fit(
        _read_pay_counts(spark, data_dir), 1, k, SeedRule.FROM_TOP, copies="copies"
    )
    rows = (
        (fit.passes, *cluster, fit.converged)
        for fit in history
        for cluster in zip(fit.centroids.ids, fit.centroids.coords[:, 0], fit.sizes)
    )
    schema = "round_no int, cluster_id int, centroid double, n_members bigint, converged boolean"
    return create_local_df(spark, rows, schema)


def vector_convergence_trace(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Cluster the staff and return the cost and cluster sizes per iteration, showing when a cluster is dropped."""
    history = trace_fit(
        read_staff_points(spark, data_dir), N_MEASURES, k, SeedRule.FROM_BOTTOM
    )
    rows = (
        (
            fit.passes,
            len(fit.joined),
            fit.tally.sizes.min(),
            fit.tally.sizes.max(),
            fit.cost,
            fit.converged,
        )
        for fit in history
    )
    schema = "round_no int, n_clusters int, smallest bigint, largest bigint, sse double, converged boolean"
    return create_local_df(spark, rows, schema)


def compare_seeding_rules(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster pay once per seeding rule and compare the resulting cluster count, iteration count and cost."""
    with TrainingSet(_read_pay_counts(spark, data_dir), 1, copies="copies") as training:
        fits = fit_from_rank_seeds(
            training, [SeedRequest(k, rule) for rule in SeedRule]
        )
    rows = (
        (
            rule.value,
            len(rule.ranks(training.size, k)),
            len(fit.centroids),
            fit.passes,
            fit.cost_about_means,
        )
        for rule, fit in zip(SeedRule, fits)
        if fit.centroids
    )
    return create_local_df(
        spark,
        rows,
        "seed_rule string, n_seeds int, n_clusters int, rounds int, sse double",
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means on the staff from the personas and return each centroid's initial and final position."""
    personas = load_centroid_set(spark, data_dir, "personas")
    fit = refine_points(read_staff_points(spark, data_dir), personas)
    return build_centroid_shift_table(spark, personas, fit).withColumn(
        "rounds", F.lit(fit.passes)
    )


def kmeans_early_stop(
    spark: SparkSession, data_dir: str, min_shift: float = 10.0, max_passes: int = 20
) -> DataFrame:
    """Cluster line items, which converge slowly, and report whether ``min_shift`` or ``max_passes`` ended the fit."""
    points = points_from_columns(
        read_table(spark, data_dir, "lineitem"), LINEITEM_MEASURES
    )
    fit = fit_points(
        points,
        len(LINEITEM_MEASURES),
        3,
        rules=Rules(min_shift=min_shift, max_passes=max_passes),
    )
    return _centroid_coordinates_df(spark, fit).withColumns(
        {"rounds": F.lit(fit.passes), "converged": F.lit(fit.converged)}
    )


def kmeans_standardized(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster the staff on standardized measures so hours and months do not dominate. Results use original units."""
    points = read_staff_points(spark, data_dir)
    scaler = Scaler.fit(points, N_MEASURES)
    fit = fit_points(scaler.apply(points), N_MEASURES, k)
    return _centroid_coordinates_df(
        spark,
        replace(
            fit, centroids=Centroids.numbered(scaler.restore(fit.centroids.coords))
        ),
    )


def kmeans_weighted(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster the staff using full-time equivalent (FTE) as the sample weight."""
    points = read_staff_points(spark, data_dir).filter(
        is_complete(["fte"]) & (F.col("fte") > 0)
    )
    return _centroid_coordinates_df(
        spark, fit_points(points, N_MEASURES, k, weight="fte"), "total_weight"
    )


def kmedians(spark: SparkSession, data_dir: str, max_passes: int = 50) -> DataFrame:
    """Run k-medians on the staff, initialized from the personas. The exact medians are robust to outliers."""
    personas = load_centroid_set(spark, data_dir, "personas")
    centroids, sizes = fit_kmedians(
        read_staff_points(spark, data_dir), personas, max_passes
    )
    rows = zip(centroids.ids, centroids.coords, sizes)
    clusters_df = create_local_df(
        spark, rows, "centroid_id bigint, centroid array<double>, n_members bigint"
    )
    return explode_by_dimension(clusters_df, "centroid").select(
        "centroid_id", "dim", "centroid", "n_members"
    )


def sampled_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the personas on a 10% staff sample for cheaper iterations, then compute sizes and SSE on all staff."""
    points = read_staff_points(spark, data_dir)
    personas = load_centroid_set(spark, data_dir, "personas")
    fit = fit_on_sample(points, "employee_id", personas, fraction=0.1, at_least=2000)
    costs_df = compute_cluster_costs(points, fit.centroids).withColumnRenamed(
        "coords", "centroid"
    )
    return explode_by_dimension(costs_df, "centroid").select(
        "centroid_id", "dim", "centroid", "n_members", "sse"
    )


def _read_pay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(read_table(spark, data_dir, "staff"), "pay")


def _centroid_coordinates_df(spark: SparkSession, fit: Fit, *more: str) -> DataFrame:
    coordinates_df = explode_by_dimension(cluster_table(spark, fit), "centroid")
    return coordinates_df.selectExpr(
        "int(centroid_id) AS cluster_id", "dim", "centroid", "n_members", *more
    )
