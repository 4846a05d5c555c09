"""Jobs that read CSV input and write clusters as text files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.csv_jobs import cluster_csv, cluster_csv_column, cluster_csv_rows
from rankmeans.frames import explode_by_dimension, checkpoint
from rankmeans.functions.cluster_text import (
    SCALAR_LINE_FORMAT,
    VECTOR_LINE_FORMAT,
    ClusterLineFormat,
    format_vector,
)
from rankmeans.functions.numbers import split_fields
from rankmeans.operators.assign import assign
from rankmeans.operators.points import points_from_columns
from rankmeans.operators.saved_clusters import collect_members
from rankmeans.sources.cluster_files import read_member_lists, write_member_lists
from rankmeans.sources.delimited import get_first_numeric_width, read_lines, write_lines
from rankmeans.sources.storage import new_scratch_path, work_folder
from rankmeans.sources.tables import (
    RATING_FIELD,
    load_centroid_set,
    read_table,
    read_staff_points,
)


def cluster_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    column: int = RATING_FIELD,
    k: int = 3,
    strict: bool = False,
) -> DataFrame:
    """Cluster the exports by rating and then by all columns, write both results as text, and return the centroids."""
    out_dir = out_dir or new_scratch_path(spark, "cluster-file")
    with _stage_exports_as_text(spark, data_dir) as path:
        scalar_df, vector_df = cluster_csv(
            spark,
            path,
            out_dir,
            column,
            k,
            strict,
            _infer_export_width(spark, data_dir),
        )
    scalar_df = scalar_df.selectExpr(
        "'scalar' AS job",
        "cluster_id",
        "array(double(centroid)) AS centroid",
        "n_members",
    )
    combined_df = scalar_df.unionByName(vector_df.withColumn("job", F.lit("vector")))
    return explode_by_dimension(combined_df, "centroid").select(
        "job", "cluster_id", "dim", "centroid", "n_members"
    )


def scalar_kmeans_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    column: int = RATING_FIELD,
    k: int = 3,
    strict: bool = False,
) -> DataFrame:
    """Cluster one export column, write each cluster and its members as one line, and return a cluster summary."""
    out_dir = out_dir or new_scratch_path(spark, "scalar-clusters")
    with _stage_exports_as_text(spark, data_dir) as path:
        return cluster_csv_column(spark, path, out_dir, column, k, strict)


def vector_kmeans_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 3,
    strict: bool = False,
) -> DataFrame:
    """Cluster all export columns, write each cluster and its members as one line, and return the centroids."""
    out_dir = out_dir or new_scratch_path(spark, "vector-clusters")
    with _stage_exports_as_text(spark, data_dir) as path:
        clusters_df = cluster_csv_rows(
            spark, path, out_dir, k, strict, _infer_export_width(spark, data_dir)
        )
    return explode_by_dimension(clusters_df, "centroid").select(
        "cluster_id", "dim", "centroid", "n_members"
    )


def delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports as text files and count lines by number of fields, to show which record layouts occur."""
    with _stage_exports_as_text(spark, data_dir) as path:
        by_width = read_lines(spark, path).groupBy(
            F.size(split_fields(F.col("line"))).alias("n_fields")
        )
        return checkpoint(
            by_width.agg(
                F.count("*").alias("n_lines"),
                F.max(F.length("line")).alias("longest_line"),
            )
        )


def export_scalar_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sorted members of each rating band, partitioned by employer, and return the lines as read back."""
    points = points_from_columns(read_table(spark, data_dir, "staff"), ["rating"])
    bands = load_centroid_set(spark, data_dir, "rating_bands")
    return _export_clusters(
        points,
        bands,
        SCALAR_LINE_FORMAT,
        out_dir or new_scratch_path(spark, "rating-members"),
    )


def export_vector_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sorted members of each persona, partitioned by employer, and return the lines as read back."""
    points = read_staff_points(spark, data_dir)
    personas = load_centroid_set(spark, data_dir, "personas")
    return _export_clusters(
        points,
        personas,
        VECTOR_LINE_FORMAT,
        out_dir or new_scratch_path(spark, "persona-members"),
    )


def member_lists(spark: SparkSession, data_dir: str, page_size: int = 500) -> DataFrame:
    """Return the sorted ratings in each band across all employers, paginated to bound the row size."""
    points = points_from_columns(read_table(spark, data_dir, "staff"), ["rating"])
    labelled_df = assign(points, load_centroid_set(spark, data_dir, "rating_bands"))
    pages_df = collect_members(
        labelled_df, ["centroid_id"], "rating", "employee_id", page_size
    )
    member_cols = {
        "n_members": F.size("members").cast("bigint"),
        "members": format_vector(F.col("members")),
    }
    return pages_df.withColumns(member_cols).select(
        "centroid_id", "page_no", "n_members", "members"
    )


@contextmanager
def _stage_exports_as_text(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Stage the export lines as temporary headerless text files and yield their path."""
    with work_folder(spark) as staging_dir:
        write_lines(
            read_table(spark, data_dir, "export_lines"), f"{staging_dir}/exports"
        )
        yield f"{staging_dir}/exports"


def _infer_export_width(spark: SparkSession, data_dir: str) -> int | None:
    """Infer the field count from the first numeric line. Only this depends on line order, so staging needs no sort."""
    return get_first_numeric_width(read_table(spark, data_dir, "export_lines"))


def _export_clusters(
    points: DataFrame, centroids: Centroids, fmt: ClusterLineFormat, out_dir: str
) -> DataFrame:
    spark = points.sparkSession
    line = F.col("line")
    sort_cols = ["features", "employee_id"]
    centroids_df = (
        centroids.distinct()
        .to_table(spark)
        .select("centroid_id", fmt.item(F.col("coords")).alias("centroid"))
    )
    labelled_df = assign(points, centroids).join(
        F.broadcast(centroids_df), "centroid_id", "left"
    )
    members_df = labelled_df.select(
        "employer_id",
        "centroid",
        *sort_cols,
        fmt.item(F.col("features")).alias("member"),
    )
    write_member_lists(members_df, ["employer_id"], sort_cols, out_dir)

    lines_df = read_member_lists(spark, out_dir, "employer_id").withColumn(
        "centroid", fmt.head(line)
    )
    counts_df = lines_df.withColumn("n_members", fmt.n_members(line))
    return counts_df.join(F.broadcast(centroids_df), "centroid").select(
        "employer_id", "centroid_id", "n_members", "line"
    )
