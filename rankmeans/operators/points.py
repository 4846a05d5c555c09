"""Build feature vectors from the columns of a typed DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmeans.functions.numbers import all_finite, is_finite


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all columns are finite, and false or null otherwise."""
    return reduce(and_, (is_finite(F.col(name)) for name in columns))


def with_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``features``, the columns as an array of doubles, or null if any value is null or non-finite."""
    return df.withColumn(
        "features", F.when(is_complete(columns), _assemble_features(columns))
    )


def points_from_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter to rows where all ``columns`` are finite, and assemble those columns into ``features``."""
    return df.filter(is_complete(columns)).withColumn(
        "features", _assemble_features(columns)
    )


def points_from_array(df: DataFrame, column: str, n_dims: int) -> DataFrame:
    """Filter to rows whose array has exactly ``n_dims`` elements, all finite, and replace it with ``features``."""
    valid_df = df.filter((F.size(column) == n_dims) & all_finite(F.col(column)))
    return valid_df.withColumn(
        column, F.col(column).cast("array<double>")
    ).withColumnRenamed(column, "features")


def value_counts(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return each distinct finite value per key as a one-dimensional point, with its count in ``copies``.

    Equal values always share a cluster, so a single-column fit can use these counts instead of the raw rows.
    """
    counts = (
        df.filter(is_complete([column]))
        .groupBy(*keys, column)
        .agg(F.count("*").alias("copies"))
    )
    return counts.withColumn("features", _assemble_features([column]))


def aggregate_per_dimension(
    agg_func: str, n_dims: int, vector_col: str = "features"
) -> Column:
    """Apply a SQL aggregate such as ``avg`` element-wise to a vector column, returning an array."""
    return F.expr(
        f"array({', '.join(f'{agg_func}({vector_col}[{dim}])' for dim in range(n_dims))})"
    )


def compute_group_means(
    points: DataFrame, keys: Sequence[str], n_dims: int
) -> DataFrame:
    """Return the ``centroid`` and ``n_members`` of each group. Only partial aggregates are shuffled."""
    return points.groupBy(*keys).agg(
        aggregate_per_dimension("avg", n_dims).alias("centroid"),
        F.count("*").alias("n_members"),
    )


def _assemble_features(columns: Sequence[str]) -> Column:
    return F.array(*(F.col(name).cast("double") for name in columns))
