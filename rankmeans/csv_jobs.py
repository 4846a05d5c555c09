"""Jobs that cluster a headerless numeric CSV and write the clusters as text files.

Each output directory contains ``clusters``, with one line per cluster, and ``rejected``, a Parquet table of invalid
lines and their rejection reasons. Output is published only after it has been fully written and verified by reading it
back. An existing directory is never overwritten.

The input is parsed once into a temporary table, so each downstream step reads only the columns it needs.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.frames import checkpoint, stored
from rankmeans.functions.cluster_text import (
    FLOAT32_LINE_FORMAT,
    VECTOR_LINE_FORMAT,
    ClusterLineFormat,
)
from rankmeans.functions.distances import Metric
from rankmeans.operators.assign import assign
from rankmeans.operators.kmeans import cluster_table, describe_tiers, fit_points
from rankmeans.operators.lloyd import Fit, Rules
from rankmeans.operators.points import points_from_columns, value_counts
from rankmeans.operators.seeding import SeedRule
from rankmeans.sources import delimited, storage
from rankmeans.sources.cluster_files import count_members, write_cluster_files

SCALAR_SEEDING = SeedRule.FROM_TOP
VECTOR_SEEDING = SeedRule.FROM_BOTTOM

# Fitting caches each split of the temporary table as one block, using 8 bytes per coordinate regardless of file size.
MAX_COORDINATES_IN_TASK = 4_000_000


class CsvClusters(NamedTuple):
    scalar: DataFrame
    vector: DataFrame


def cluster_csv(
    spark: SparkSession,
    path: str,
    out_dir: str,
    column: int = 1,
    k: int = 3,
    strict: bool = False,
    width: int | None = None,
) -> CsvClusters:
    """Cluster one column into ``out_dir/scalar`` and all columns into ``out_dir/vector``, publishing atomically."""
    VECTOR_SEEDING.check(k)
    lines_df = delimited.with_value_and_numeric_fields(
        delimited.read_lines(spark, path), column, "float"
    )
    width = width or delimited.infer_width(spark, path) or 1
    validated_df = delimited.truncate_to_width(lines_df, F.lit(width))
    with storage.publishing(spark, out_dir) as staging_dir, _materialize_parsed_lines(
        validated_df, width
    ) as parsed_df:
        scalar_df = _cluster_values(
            parsed_df.withColumn("problem", F.col("value_problem")),
            f"{staging_dir}/scalar",
            k,
            strict,
        )
        return CsvClusters(
            scalar_df,
            _cluster_numbers(parsed_df, f"{staging_dir}/vector", k, strict, width),
        )


def cluster_csv_column(
    spark: SparkSession,
    path: str,
    out_dir: str,
    column: int = 1,
    k: int = 3,
    strict: bool = False,
) -> DataFrame:
    """Cluster the values at the zero-based ``column`` index as 32-bit floats.

    Returns ``cluster_id``, ``centroid``, ``n_members``, ``min_member`` and ``max_member``. In ``strict`` mode, raises
    if any line lacks a valid number in that column or the input has fewer than ``k`` lines.
    """
    SCALAR_SEEDING.check(k)
    lines_df = delimited.with_field_value(
        delimited.read_lines(spark, path), column, "float"
    )
    with storage.publishing(spark, out_dir) as staging_dir, _materialize_parsed_lines(
        lines_df
    ) as parsed_df:
        return _cluster_values(parsed_df, staging_dir, k, strict)


def cluster_csv_rows(
    spark: SparkSession,
    path: str,
    out_dir: str,
    k: int = 3,
    strict: bool = False,
    width: int | None = None,
) -> DataFrame:
    """Cluster rows as vectors of doubles. By default, ``width`` is inferred from the first all-numeric line.

    Extra fields are ignored when computing distances but are included in the written members. Returns ``cluster_id``,
    ``centroid`` (an array) and ``n_members``. In ``strict`` mode, raises if any line is empty, too short or
    non-numeric, or if the input has fewer than ``k`` lines.
    """
    VECTOR_SEEDING.check(k)
    lines_df = delimited.with_numeric_fields(delimited.read_lines(spark, path))
    width = width or delimited.infer_width(spark, path) or 1
    validated_df = delimited.truncate_to_width(lines_df, F.lit(width))
    with storage.publishing(spark, out_dir) as staging_dir, _materialize_parsed_lines(
        validated_df, width
    ) as parsed_df:
        return _cluster_numbers(parsed_df, staging_dir, k, strict, width)


def _materialize_parsed_lines(
    validated_df: DataFrame, width: int = 1
) -> AbstractContextManager[DataFrame]:
    """Materialize lines in a temporary table for a ``with`` block. Only invalid lines retain their id and raw text."""
    is_invalid = F.coalesce(
        *(name for name in validated_df.columns if name.endswith("problem"))
    ).isNotNull()
    invalid_only_cols = {
        name: F.when(is_invalid, F.col(name)) for name in ("line_id", "line")
    }
    pruned_df = validated_df.drop("n_fields", "features").withColumns(invalid_only_cols)
    return stored(pruned_df, rows_per_task=max(1, MAX_COORDINATES_IN_TASK // width))


def _cluster_values(
    parsed_df: DataFrame, folder: str, k: int, strict: bool
) -> DataFrame:
    delimited.quarantine_invalid_lines(parsed_df, f"{folder}/rejected", strict)
    value_counts_df = checkpoint(value_counts(parsed_df, "value"))
    fit = fit_points(
        value_counts_df, 1, k, SCALAR_SEEDING, Rules(Metric.FLOAT32), copies="copies"
    )
    if strict and not fit.centroids:
        raise ValueError(f"the input has fewer than {k} lines")
    points_df = points_from_columns(parsed_df, ["value"]).withColumn(
        "member", F.col("features")
    )
    _write_and_verify_clusters(
        points_df, fit, Metric.FLOAT32, FLOAT32_LINE_FORMAT, f"{folder}/clusters"
    )
    float_cols = {
        name: F.col(name).cast("float")
        for name in ("centroid", "min_member", "max_member")
    }
    return describe_tiers(value_counts_df, fit.centroids, Metric.FLOAT32).withColumns(
        float_cols
    )


def _cluster_numbers(
    parsed_df: DataFrame, folder: str, k: int, strict: bool, width: int
) -> DataFrame:
    delimited.quarantine_invalid_lines(parsed_df, f"{folder}/rejected", strict)
    points_df = delimited.filter_valid_lines(parsed_df).withColumn(
        "features", F.slice("numbers", 1, width)
    )
    fit = fit_points(points_df, width, k, VECTOR_SEEDING)
    if strict and not fit.centroids:
        raise ValueError(f"the input has fewer than {k} lines")
    _write_and_verify_clusters(
        points_df.withColumn("member", F.col("numbers")),
        fit,
        Metric.EUCLIDEAN,
        VECTOR_LINE_FORMAT,
        f"{folder}/clusters",
    )
    return cluster_table(parsed_df.sparkSession, fit).selectExpr(
        "int(centroid_id) AS cluster_id", "centroid", "n_members"
    )


def _write_and_verify_clusters(
    points_df: DataFrame,
    fit: Fit,
    metric: Metric,
    line_format: ClusterLineFormat,
    folder: str,
) -> None:
    """Write the clusters and read them back. If the fit converged, verify that the sizes match the fitted sizes."""
    write_cluster_files(
        assign(points_df, fit.centroids, metric), fit.centroids, line_format, folder
    )
    written_sizes = count_members(points_df.sparkSession, folder, line_format)
    expected_sizes = dict(zip(fit.centroids.ids.tolist(), fit.sizes.tolist()))
    if fit.converged and written_sizes != expected_sizes:
        raise OSError(
            f"the clusters have the sizes {expected_sizes}, but {folder} reads back as {written_sizes}"
        )
