"""Jobs that profile and explain clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmeans.operators.assign import assign
from rankmeans.operators.describe import (
    compute_approx_cluster_stats,
    find_exemplars,
    find_outliers,
    profile_clusters,
)
from rankmeans.operators.explanation import fit_decision_tree, build_rule_table
from rankmeans.operators.kmeans import fit_points
from rankmeans.operators.summary import summarize_points
from rankmeans.sources.delimited import parse_leading_points
from rankmeans.sources.storage import new_scratch_path
from rankmeans.sources.tables import (
    MEASURES,
    N_MEASURES,
    load_centroid_set,
    read_table,
    read_skill_points,
    read_staff_points,
    read_text_table,
)


def cluster_profile(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster the staff and return summary statistics for each cluster and measure."""
    points = read_staff_points(spark, data_dir)
    profile_df = profile_clusters(points, fit_points(points, N_MEASURES, k).centroids)
    stat_cols = (
        "n_members",
        "mean_value",
        "std_dev",
        "min_value",
        "median_value",
        "max_value",
        "overall_mean",
    )
    return profile_df.selectExpr("int(centroid_id) AS cluster_id", "dim", *stat_cols)


def explain_clusters_by_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain the personas with up to 16 decision tree rules, score each rule, and write them to ``out_dir``."""
    personas = load_centroid_set(spark, data_dir, "personas")
    rules_df = build_rule_table(
        spark,
        fit_decision_tree(read_staff_points(spark, data_dir), personas, depth=4),
        personas,
    )
    rules_df.coalesce(1).write.parquet(
        out_dir or new_scratch_path(spark, "persona-rules")
    )
    return rules_df


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees whose distance to their persona exceeds that cluster's 99th percentile."""
    personas = load_centroid_set(spark, data_dir, "personas")
    return find_outliers(
        read_staff_points(spark, data_dir), "employee_id", personas, percentile=99
    )


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three members nearest to each centroid in the skill codebook."""
    codebook = load_centroid_set(spark, data_dir, "skill_codebook")
    return find_exemplars(
        read_skill_points(spark, data_dir), "employee_id", codebook, per_cluster=3
    )


def attrition_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resignation rate per sector and persona, and its lift over the sector-wide rate."""
    labelled_df = assign(
        read_staff_points(spark, data_dir),
        load_centroid_set(spark, data_dir, "personas"),
    )
    count_exprs = {
        "n_members": "count(*)",
        "n_known": "count(resigned)",
        "n_resigned": "count_if(resigned)",
    }
    # Pre-aggregate by employer so the join sees only a few rows per key, regardless of headcount.
    sector_counts_df = (
        labelled_df.groupBy("employer_id", "centroid_id")
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
        .join(read_table(spark, data_dir, "employers"), "employer_id", "left")
        .groupBy(F.coalesce("sector", F.lit("unknown")).alias("sector"), "centroid_id")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    sector_window = Window.partitionBy("sector")
    rate = F.try_divide("n_resigned", "n_known")
    sector_rate = F.try_divide(
        F.sum("n_resigned").over(sector_window), F.sum("n_known").over(sector_window)
    )
    return sector_counts_df.withColumns(
        {"resign_rate": rate, "lift": F.try_divide(rate, sector_rate)}
    )


def approx_cluster_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each persona's distinct count of export lines and their distance percentiles in a single scan."""
    points = parse_leading_points(read_text_table(spark, data_dir), N_MEASURES)
    return compute_approx_cluster_stats(
        points, load_centroid_set(spark, data_dir, "personas"), percentiles=(50, 90, 99)
    )


def weighted_point_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all export lines as 2,000 weighted points for low-cost clustering experiments."""
    summary_df = summarize_points(
        parse_leading_points(read_text_table(spark, data_dir), N_MEASURES),
        N_MEASURES,
        size=2000,
    )
    measure_cols = (
        F.col("features")[dim].alias(name) for dim, name in enumerate(MEASURES)
    )
    return summary_df.select("point_no", *measure_cols, "weight")
