"""Jobs that process each field, employer, file or department independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.frames import explode_by_dimension, checkpoint
from rankmeans.functions.distances import Metric
from rankmeans.operators.grouped import GroupFits, fit_groups, find_rejected_groups
from rankmeans.operators.peer_groups import assign_peer_groups
from rankmeans.operators.points import compute_group_means, is_complete, value_counts
from rankmeans.operators.seeding import SeedRule
from rankmeans.operators.skew import lookup_join
from rankmeans.sources.delimited import (
    explode_fields,
    parse_points_per_file,
    extract_field_values,
)
from rankmeans.sources.storage import new_scratch_path, publishing
from rankmeans.sources.tables import (
    MEASURES,
    N_MEASURES,
    N_SKILLS,
    RATING_FIELD,
    read_table,
    read_skill_points,
    read_staff_points,
    read_text_table,
)

DEFAULT_K = 3


def scalar_kmeans_each_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit tiers for every export column, scanning the lines only once."""
    counts_df = value_counts(
        explode_fields(read_text_table(spark, data_dir), "float"), "value", ["field_no"]
    )
    return _fit_tiers_per_group(
        counts_df.withColumn("k", F.lit(DEFAULT_K)), "field_no"
    ).clusters


def scalar_kmeans_per_employer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit each employer's requested number of rating tiers. Write employers with an infeasible k to ``out_dir``."""
    ratings_df = extract_field_values(
        read_table(spark, data_dir, "export_lines"), RATING_FIELD, "float"
    )
    requested_k_df = read_table(spark, data_dir, "employers").select(
        "employer_id", F.col("wanted_k").alias("k")
    )
    counts_df = lookup_join(
        value_counts(ratings_df, "value", ["employer_id"]),
        requested_k_df,
        ["employer_id"],
        "left",
    )
    clusters_df, sizes_df = _fit_tiers_per_group(
        counts_df.fillna({"k": DEFAULT_K}), "employer_id"
    )
    rejected_df = find_rejected_groups(
        sizes_df,
        requested_k_df.fillna({"k": DEFAULT_K}),
        "employer_id",
        SeedRule.FROM_TOP,
    )
    rejected_df.write.parquet(out_dir or new_scratch_path(spark, "refused-employers"))
    return clusters_df


def vector_kmeans_per_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster each export file using its own field count. List files with too few valid lines in ``out_dir``."""
    points, file_stats_df = parse_points_per_file(
        read_text_table(spark, data_dir), "file_name"
    )
    training_df = points.withColumns({"k": F.lit(DEFAULT_K), "copies": F.lit(1)})
    file_stats_df = file_stats_df.withColumns(
        {"k": F.lit(DEFAULT_K), "n_coordinates": F.expr("n_points * width")}
    )
    clusters_df, sizes_df = fit_groups(
        training_df, "file_name", "line_id", SeedRule.FROM_BOTTOM, groups=file_stats_df
    )
    files_df = read_table(spark, data_dir, "export_lines").select(
        "file_name", F.lit(DEFAULT_K).alias("k")
    )
    rejected_df = find_rejected_groups(
        sizes_df, files_df, "file_name", SeedRule.FROM_BOTTOM
    )
    rejected_df.write.parquet(out_dir or new_scratch_path(spark, "small-files"))
    coordinates_df = explode_by_dimension(clusters_df, "centroid").withColumnRenamed(
        "min_member", "first_line_id"
    )
    return coordinates_df.select(
        "file_name", "first_line_id", "dim", "centroid", "n_members"
    )


def group_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean skill vector per employer and department, without normalizing department names."""
    staff_df = (
        read_table(spark, data_dir, "staff")
        .select("employee_id", "employer_id", "department")
        .fillna("")
    )
    staff_skills_df = read_skill_points(spark, data_dir).join(staff_df, "employee_id")
    means_df = compute_group_means(
        staff_skills_df, ["employer_id", "department"], N_SKILLS
    )
    return explode_by_dimension(means_df, "centroid").select(
        "employer_id", "department", "dim", "centroid", "n_members"
    )


def small_peer_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_size: int = 5
) -> DataFrame:
    """Microaggregate each employer's staff into peer groups whose means can be shared instead of individual records.

    Writes two datasets to ``out_dir``: ``groups``, without employee IDs, and ``too_small``, the employers with too few
    staff to form a group.
    """
    members_df = assign_peer_groups(
        read_staff_points(spark, data_dir),
        "employer_id",
        "employee_id",
        N_MEASURES,
        min_size,
    )
    mean_cols = (F.col("mean")[dim].alias(name) for dim, name in enumerate(MEASURES))
    members_df = checkpoint(
        members_df.select(
            "employee_id", "employer_id", "group_no", "n_members", *mean_cols
        )
    )
    n_points = F.count_if(is_complete(MEASURES)).alias("n_points")
    sizes_df = read_table(spark, data_dir, "staff").groupBy("employer_id").agg(n_points)
    with publishing(
        spark, out_dir or new_scratch_path(spark, "peer-groups")
    ) as staging_dir:
        members_df.drop("employee_id").distinct().write.parquet(f"{staging_dir}/groups")
        sizes_df.filter(F.col("n_points") < min_size).write.parquet(
            f"{staging_dir}/too_small"
        )
    return members_df


def _fit_tiers_per_group(counts_df: DataFrame, key: str) -> GroupFits:
    fits = fit_groups(
        checkpoint(counts_df), key, "value", SeedRule.FROM_TOP, Metric.FLOAT32
    )
    return fits._replace(
        clusters=fits.clusters.withColumn(
            "centroid", F.col("centroid")[0].cast("float")
        )
    )
