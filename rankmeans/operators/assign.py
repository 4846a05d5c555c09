"""Assigns points to their nearest centroid. The centroids are sent to every task to avoid a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmeans.centroids import MAX_COORDINATES, Centroids, TooManyCentroidsError
from rankmeans.frames import with_column_no_pushdown
from rankmeans.functions.blocks import to_matrix, find_nearest_indices
from rankmeans.functions.distances import (
    Metric,
    can_unroll,
    array_elements_sql,
    to_sql_literals,
    matrix_sql,
    with_distance_array,
    with_distance_columns,
    with_nearest_centroid,
)
from rankmeans.functions.numbers import is_finite
from rankmeans.operators.pivot_search import assign_within_groups

SearchFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Takes a matrix of points and returns a centroid index and the distance to that centroid for each point."""


def assign(
    points: DataFrame, centroids: Centroids, metric: Metric = Metric.EUCLIDEAN
) -> DataFrame:
    """Add the ``centroid_id`` of the nearest centroid and the ``distance`` to it. Ties go to the highest id.

    Both are null for rows with null ``features``, and for all rows if there are no centroids. Small sets of
    low-dimensional centroids are compared in generated code, and all others by matrix multiplication on Arrow batches.
    Both paths give the same result.
    """
    centroids = Centroids(centroids.ids, metric.narrowed(centroids.coords)).distinct()
    if not centroids:
        return points.withColumns(
            {
                "centroid_id": F.lit(None).cast("bigint"),
                "distance": F.lit(None).cast("double"),
            }
        )
    if not can_unroll(len(centroids), centroids.width):
        return with_search_result(points, find_nearest_in_batches(centroids, metric))
    distances_df, distance_cols = with_distance_columns(
        points, [to_sql_literals(row) for row in centroids.coords], metric
    )
    return with_nearest_centroid(
        distances_df, distance_cols, [f"{id_}L" for id_ in centroids.ids]
    )


def assign_or_empty(
    points: DataFrame, centroids: Centroids, metric: Metric = Metric.EUCLIDEAN
) -> DataFrame:
    """Like :func:`assign`, but return an empty DataFrame if there are no centroids."""
    assigned_df = assign(points, centroids, metric)
    return assigned_df if centroids else assigned_df.limit(0)


def find_nearest_in_batches(
    centroids: Centroids, metric: Metric = Metric.EUCLIDEAN
) -> Column:
    """Return the ``(centroid_id, distance)`` nearest to ``features``. Multiple such columns share one Python round trip."""
    return search_in_batches(
        centroids, lambda block: find_nearest_indices(block, centroids.coords, metric)
    )


def search_in_batches(centroids: Centroids, search_fn: SearchFn) -> Column:
    """Apply ``search_fn`` to ``features`` as an Arrow UDF and return a ``(centroid_id, distance)`` struct column."""

    def search_batch(features):
        is_null = features.is_null().to_numpy(zero_copy_only=False)
        indices = np.zeros(len(features), np.intp)
        distances = np.zeros(len(features))
        indices[~is_null], distances[~is_null] = search_fn(
            to_matrix(features, centroids.width)
        )
        fields = [
            pa.array(centroids.ids[indices], mask=is_null),
            pa.array(distances, mask=is_null),
        ]
        return pa.StructArray.from_arrays(fields, names=["centroid_id", "distance"])

    return F.arrow_udf(search_batch, "centroid_id bigint, distance double")("features")


def with_search_result(points: DataFrame, search_result: Column) -> DataFrame:
    """Expand a ``(centroid_id, distance)`` struct into columns that downstream filters will not recompute."""
    return points.drop("centroid_id", "distance").select(
        "*", F.inline(F.array(search_result))
    )


def assign_from_table(
    points: DataFrame,
    centroids_df: DataFrame,
    width: int,
    point_key: Sequence[str],
    metric: Metric = Metric.EUCLIDEAN,
    max_coordinates: int = MAX_COORDINATES,
) -> DataFrame:
    """Like :func:`assign`, for a ``(centroid_id, coords)`` table of any size. ``point_key`` identifies a point.

    Falls back to a join-based search if the table is too large to send to every task.
    """
    try:
        return assign(
            points, Centroids.from_table(centroids_df, width, max_coordinates), metric
        )
    except TooManyCentroidsError:
        points, centroids_df = (
            df.withColumn("_everything", F.lit(0)) for df in (points, centroids_df)
        )
        return assign_within_groups(
            points, centroids_df, ["_everything"], point_key, width, metric
        ).drop("_everything")


def find_nearest_by_part(
    points: np.ndarray,
    parts: np.ndarray,
    centroids_by_part: Mapping[int, Centroids],
    metric: Metric,
) -> np.ndarray:
    """Return the index of each point's nearest centroid within its part, or 0 if the part has none. Runs in a task."""
    indices = np.zeros(len(points), np.int32)
    for part in np.unique(parts):
        if centroids_by_part.get(part):
            indices[parts == part], _ = find_nearest_indices(
                points[parts == part], centroids_by_part[part].coords, metric
            )
    return indices


def assign_with_runner_up(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Like :func:`assign`, but also add ``runner_up_id`` and ``runner_up_distance`` for the second-nearest centroid.

    Centroids with identical coordinates are deduplicated first. Both columns are null if there is no second centroid.
    """
    centroids = centroids.distinct()
    candidate_exprs = (
        f"struct(_gaps[{i}] AS distance, {-i}, {id_}L AS id)"
        for i, id_ in enumerate(centroids.ids)
    )
    distances_df = with_distance_array(points, centroids.coords, "_gaps")
    ranked_df = with_column_no_pushdown(
        distances_df,
        "_in_order",
        F.expr(f"sort_array(array({', '.join(candidate_exprs)}))"),
    )
    nearest = F.get("_in_order", 0)
    runner_up = F.get("_in_order", 1)
    assignment_cols = {
        "centroid_id": nearest["id"],
        "distance": nearest["distance"],
        "runner_up_id": runner_up["id"],
        "runner_up_distance": runner_up["distance"],
    }
    return ranked_df.withColumns(assignment_cols).drop("_gaps", "_in_order")


def impute(df: DataFrame, columns: Sequence[str], centroids: Centroids) -> DataFrame:
    """Impute each row's null and non-finite values from the centroid that is nearest on its observed columns.

    Returns only the rows with some but not all values missing, along with ``n_missing`` and the ``centroid_id`` used.
    """
    width = len(columns)
    observed_values = F.array(
        *(
            F.when(is_finite(F.col(name)), F.col(name).cast("double"))
            for name in columns
        )
    )
    incomplete_df = (
        df.withColumn("_known", observed_values)
        .withColumn(
            "n_missing",
            F.expr(
                " + ".join(
                    f"int({value} IS NULL)"
                    for value in array_elements_sql("_known", width)
                )
            ),
        )
        .filter(F.col("n_missing").between(1, width - 1))
    )
    # A value imputed from a centroid contributes zero to the distance to that centroid.
    centroid_exprs = array_elements_sql("other", width)
    imputed_exprs = [
        f"coalesce({observed}, {fallback})"
        for observed, fallback in zip(
            array_elements_sql("_known", width), centroid_exprs
        )
    ]
    candidate_expr = f"struct({Metric.EUCLIDEAN.sql(imputed_exprs, centroid_exprs)}, -slot, slot AS slot, array({', '.join(imputed_exprs)}) AS filled)"
    nearest = F.expr(
        f"array_min(transform({matrix_sql(centroids.coords)}, (other, slot) -> {candidate_expr}))"
    )
    imputed_cols = {
        name: F.col("_best.filled")[dim] for dim, name in enumerate(columns)
    }
    assignment_cols = {"centroid_id": centroids.id_array()[F.col("_best.slot")]}
    return (
        incomplete_df.withColumn("_best", nearest)
        .withColumns(imputed_cols | assignment_cols)
        .drop("_known", "_best")
    )
