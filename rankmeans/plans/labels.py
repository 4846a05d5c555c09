"""Jobs that assign rows to predefined centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.functions.cluster_text import format_vector
from rankmeans.functions.distances import Metric
from rankmeans.operators.approximate_search import assign_approximately
from rankmeans.operators.assign import (
    assign,
    assign_from_table,
    assign_with_runner_up,
    impute,
)
from rankmeans.operators.points import points_from_columns, with_features
from rankmeans.sources.delimited import extract_field_values
from rankmeans.sources.tables import (
    MEASURES,
    N_SKILLS,
    RATING_FIELD,
    read_centroid_rows,
    load_centroid_set,
    read_table,
    read_skill_points,
    read_staff_points,
)


def assign_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each export line's rating to the nearest rating band, using float32 arithmetic."""
    ratings_df = extract_field_values(
        read_table(spark, data_dir, "export_lines"), RATING_FIELD, "float"
    )
    bands = load_centroid_set(spark, data_dir, "rating_bands")
    labelled_df = assign(
        points_from_columns(ratings_df, ["value"]), bands, Metric.FLOAT32
    )
    return labelled_df.selectExpr(
        "line_id", "value AS rating", "centroid_id", "float(distance) AS distance"
    )


def assign_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gives every employee the nearest persona, the distance and its coordinates as text, or nulls if incomplete."""
    personas = load_centroid_set(spark, data_dir, "personas")
    centroid_labels_df = personas.to_table(spark).select(
        "centroid_id", format_vector(F.col("coords")).alias("centroid_label")
    )
    labelled_df = assign(
        with_features(read_table(spark, data_dir, "staff"), MEASURES), personas
    )
    joined_df = labelled_df.join(F.broadcast(centroid_labels_df), "centroid_id", "left")
    return joined_df.select("employee_id", "centroid_id", "distance", "centroid_label")


def assign_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each skill vector to its exact nearest neighbour in a codebook with hundreds of entries."""
    codebook_df = read_centroid_rows(spark, data_dir, "skill_codebook")
    labelled_df = assign_from_table(
        read_skill_points(spark, data_dir), codebook_df, N_SKILLS, ["employee_id"]
    )
    return labelled_df.select("employee_id", "centroid_id", "distance")


def approx_assign_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each skill vector to an approximate nearest neighbour, searching only a subset of the codebook."""
    labelled_df = assign_approximately(
        read_skill_points(spark, data_dir),
        load_centroid_set(spark, data_dir, "skill_codebook"),
    )
    return labelled_df.select("employee_id", "centroid_id", "distance")


def borderline_points(
    spark: SparkSession, data_dir: str, closeness: float = 0.9
) -> DataFrame:
    """Return employees with low-confidence labels, whose second-nearest persona is almost as close as the nearest."""
    labelled_df = assign_with_runner_up(
        read_staff_points(spark, data_dir),
        load_centroid_set(spark, data_dir, "personas"),
    )
    borderline_df = labelled_df.filter(
        F.col("distance") >= closeness * F.col("runner_up_distance")
    )
    is_tie = (F.col("distance") == F.col("runner_up_distance")).alias("is_tie")
    return borderline_df.select(
        "employee_id",
        "centroid_id",
        "distance",
        "runner_up_id",
        "runner_up_distance",
        is_tie,
    )


def impute_from_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign employees with some missing features to the nearest persona and impute those values from its centroid."""
    imputed_df = impute(
        read_table(spark, data_dir, "staff"),
        MEASURES,
        load_centroid_set(spark, data_dir, "personas"),
    )
    return imputed_df.select("employee_id", "n_missing", "centroid_id", *MEASURES)
