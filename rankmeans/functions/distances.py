"""Distances between points.

The Spark and NumPy implementations both sum terms in dimension order, so they produce identical ties.

Spark expressions are built as SQL strings. The distances to even a few centroids have hundreds of terms, and a string
reaches the JVM in one call, whereas the Column API needs several calls per term.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from enum import Enum
from math import isfinite

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmeans.frames import with_column_no_pushdown

# Unrolled distance expressions compile to straight-line code. Above these limits the generated methods are too long for
# the JVM to optimise, and a matrix product is faster anyway.
MAX_UNROLLED_WIDTH = 16
MAX_UNROLLED_TERMS = 100
_TERMS_PER_COMPARISON = 3


class Metric(Enum):
    """Supported distance metrics."""

    EUCLIDEAN = "euclidean"
    MANHATTAN = "manhattan"
    FLOAT32 = "float32"
    """Absolute difference for a single float32 column. Differences and means are rounded to 32-bit precision."""

    def sql(self, left: Sequence[str], right: Sequence[str]) -> str:
        """Build SQL for the distance between two points, each given as one SQL expression per coordinate."""
        diffs = [f"({a} - {b})" for a, b in zip(left, right, strict=True)]
        if self is Metric.EUCLIDEAN and len(diffs) > 1:
            return f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)})"
        abs_sum = " + ".join(f"abs{diff}" for diff in diffs)
        return f"double(float({abs_sum}))" if self is Metric.FLOAT32 else f"({abs_sum})"

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the distances between two arrays of points, with coordinates along the last axis."""
        width = left.shape[-1]
        with np.errstate(over="ignore"):
            diffs = (left[..., dim] - right[..., dim] for dim in range(width))
            if self is Metric.EUCLIDEAN and width > 1:
                return np.sqrt(sum(diff * diff for diff in diffs))
            return self.narrowed(sum(np.abs(diff) for diff in diffs))

    def narrowed(self, values: np.ndarray) -> np.ndarray:
        """Round doubles to the precision of this metric."""
        return (
            values.astype(np.float32).astype(np.float64)
            if self is Metric.FLOAT32
            else values
        )


def can_unroll(n_centroids: int, width: int) -> bool:
    """Check whether the distance expressions for ``n_centroids`` centroids are small enough to unroll."""
    return (
        width <= MAX_UNROLLED_WIDTH
        and n_centroids * (width + _TERMS_PER_COMPARISON) <= MAX_UNROLLED_TERMS
    )


def to_sql_literals(values: Iterable[float]) -> list[str]:
    """Convert doubles to SQL literals without loss of precision."""
    return [
        f"{value!r}D" if isfinite(value) else f"double('{value}')"
        for value in map(float, values)
    ]


def array_elements_sql(array_expr: str, width: int) -> list[str]:
    """Return one SQL expression per element of an array column."""
    return [f"{array_expr}[{dim}]" for dim in range(width)]


def distance_sql(left: str, right: str, width: int) -> str:
    """Build SQL for the Euclidean distance between two array expressions of length ``width``."""
    if width <= MAX_UNROLLED_WIDTH:
        return Metric.EUCLIDEAN.sql(
            array_elements_sql(left, width), array_elements_sql(right, width)
        )
    return f"sqrt(aggregate(zip_with({left}, {right}, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap))"


def distance(left: str, right: str, width: int) -> Column:
    """Return the row-wise Euclidean distance between two array columns."""
    return F.expr(distance_sql(left, right, width))


def with_distance_columns(
    points_df: DataFrame, centroids: Sequence[Sequence[str]], metric: Metric
) -> tuple[DataFrame, list[str]]:
    """Add a column with the distance from ``features`` to each of a few centroids, and their minimum as ``_least``.

    Centroid coordinates are given as SQL expressions. Returns the DataFrame and the names of the distance columns.
    """
    # Non-nullable coordinates keep the generated code short.
    coordinate_cols = {
        f"_x{dim}": F.expr(f"coalesce(features[{dim}], 0D)")
        for dim in range(len(centroids[0]))
    }
    distance_cols = {
        f"_gap{slot}": F.expr(metric.sql(list(coordinate_cols), centroid))
        for slot, centroid in enumerate(centroids)
    }
    min_distance = F.expr(
        f"IF(features IS NULL, NULL, least({', '.join(distance_cols)}, double('inf')))"
    )
    return points_df.withColumns(coordinate_cols).withColumns(distance_cols).withColumn(
        "_least", min_distance
    ).drop(*coordinate_cols), list(distance_cols)


def with_nearest_centroid(
    distances_df: DataFrame, distance_cols: Sequence[str], ids: Sequence[str]
) -> DataFrame:
    """Replace the columns added by :func:`with_distance_columns` with the nearest ``centroid_id`` and its ``distance``.

    Ties go to the last centroid. Both columns come from a generator, which stops Spark from inlining all the distance
    expressions into downstream filters and joins.
    """
    when_clauses = " ".join(
        reversed(
            [
                f"WHEN {name} THEN {id_}"
                for name, id_ in zip(distance_cols, ids, strict=True)
            ]
        )
    )
    nearest_expr = f"inline(array(struct(CASE _least {when_clauses} END AS centroid_id, _least AS distance)))"
    passthrough_cols = (
        name
        for name in distances_df.columns
        if name not in (*distance_cols, "_least", "centroid_id", "distance")
    )
    return distances_df.selectExpr(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_cols), nearest_expr
    )


def with_distance_array(
    points_df: DataFrame, coords: np.ndarray, name: str
) -> DataFrame:
    """Add an array column with the Euclidean distance from ``features`` to each row of ``coords``."""
    n_centroids, width = coords.shape
    if n_centroids and can_unroll(n_centroids, width):
        distances_df, distance_cols = with_distance_columns(
            points_df, [to_sql_literals(row) for row in coords], Metric.EUCLIDEAN
        )
        return with_column_no_pushdown(
            distances_df, name, F.array(*distance_cols)
        ).drop(*distance_cols, "_least")
    centroids_sql = f"CAST({matrix_sql(coords)} AS array<array<double>>)"
    distances = F.expr(
        f"transform({centroids_sql}, other -> {distance_sql('features', 'other', width)})"
    )
    return with_column_no_pushdown(points_df, name, distances)


def vector_sql(values: Iterable[float]) -> str:
    """Build an ``array<double>`` SQL literal."""
    return f"array({', '.join(to_sql_literals(values))})"


def matrix_sql(matrix: np.ndarray) -> str:
    """Build an ``array<array<double>>`` SQL literal."""
    return f"array({', '.join(vector_sql(row) for row in matrix)})"
