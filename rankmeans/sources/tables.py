"""Schemas, readers and point extraction for the workforce tables used by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import repartition_if_small
from rankmeans.operators.points import points_from_array, points_from_columns

MEASURES = ("morale", "rating", "projects", "workload", "tenure")
EXPORT_FIELDS = (*MEASURES, "absence", "promoted", "remote")
RATING_FIELD = EXPORT_FIELDS.index("rating")
LINEITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
N_MEASURES = len(MEASURES)
N_SKILLS = 32
EMBEDDING_WIDTH = 64

CENTROID_WIDTHS = {
    "rating_bands": 1,
    "personas": N_MEASURES,
    "personas_revised": N_MEASURES,
    "skill_codebook": N_SKILLS,
}

_MEASURE_COLUMNS = (
    "morale double, rating double, projects int, workload int, tenure int"
)
_GROUPING_SCHEMA = "line_id bigint, grouping_id bigint, revision int, line string"

SCHEMAS = {
    "export_lines": "line_id bigint, employer_id bigint, file_name string, landed_at timestamp, line string",
    "staff": (
        f"employee_id bigint, employer_id bigint, department string, {_MEASURE_COLUMNS}, "
        "pay double, fte double, resigned boolean, remark string"
    ),
    "reviews": (
        "review_id bigint, employee_id bigint, employer_id bigint, reviewed_at timestamp, entered_at timestamp, "
        f"erased boolean, {_MEASURE_COLUMNS}"
    ),
    "skill_vectors": "employee_id bigint, skills array<double>",
    "scalar_groupings": _GROUPING_SCHEMA,
    "vector_groupings": _GROUPING_SCHEMA,
    "centroid_sets": "centroid_id bigint, set_name string, coords array<double>",
    "employers": "employer_id bigint, employer_name string, sector string, wanted_k int",
    "customer": "c_custkey bigint, c_acctbal double",
    "lineitem": "l_quantity double, l_extendedprice double, l_discount double, l_tax double",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` with the schema declared in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_centroid_rows(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Read the ``(centroid_id, coords)`` rows of a predefined centroid set."""
    return (
        read_table(spark, data_dir, "centroid_sets")
        .filter(F.col("set_name") == set_name)
        .drop("set_name")
    )


def load_centroid_set(spark: SparkSession, data_dir: str, set_name: str) -> Centroids:
    """One hand-chosen set of centroids, collected behind a check of its size."""
    return Centroids.from_table(
        read_centroid_rows(spark, data_dir, set_name), CENTROID_WIDTHS[set_name]
    )


def read_staff_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the employees that have all five measures as points."""
    return points_from_columns(read_table(spark, data_dir, "staff"), MEASURES)


def read_skill_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the skill assessments with no missing scores as points."""
    return points_from_array(
        read_table(spark, data_dir, "skill_vectors"), "skills", N_SKILLS
    )


def read_review_points(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated, non-erased reviews that have all five measures, keeping ``review_id`` and ``columns``."""
    reviews_df = read_table(spark, data_dir, "reviews").filter(~F.col("erased"))
    return points_from_columns(
        reviews_df.select("review_id", *columns, *MEASURES).distinct(), MEASURES
    )


def read_text_table(
    spark: SparkSession, data_dir: str, name: str = "export_lines"
) -> DataFrame:
    """Read a table of raw lines, repartitioning small inputs across all cores because parsing is expensive."""
    return repartition_if_small(read_table(spark, data_dir, name), "line_id")
