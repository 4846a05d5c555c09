"""Exact nearest-centroid search within groups, where each group may have any number of centroids.

Most groups have only a few. These are joined to the points as an array, and distances are computed in generated code.

Groups with many centroids are searched through a bounded sample of them, the *pivots*. Any remaining centroids are
assigned to their nearest pivot, and the resulting cells are searched recursively, one level per shuffle. The triangle
inequality prunes cells that cannot contain a closer centroid, so each point visits only a few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankmeans.frames import checkpoint, get_shuffle_partitions
from rankmeans.functions.blocks import (
    to_matrix,
    find_nearest_indices,
    iter_point_slices,
)
from rankmeans.functions.distances import (
    Metric,
    can_unroll,
    array_elements_sql,
    with_distance_columns,
    with_nearest_centroid,
)
from rankmeans.operators.skew import lookup_join, salt_hot_keys

PIVOTS_PER_CELL = 2048
_MAX_INLINE_CENTROIDS = 8

# Widen bounds by this factor so that floating-point error, even in float32, never prunes a tied centroid.
_SAFETY_FACTOR = 1 + 1e-6


def assign_within_groups(
    points: DataFrame,
    centroids: DataFrame,
    keys: Sequence[str],
    point_key: Sequence[str],
    n_dims: int,
    metric: Metric = Metric.EUCLIDEAN,
    pivots_per_cell: int = PIVOTS_PER_CELL,
    unnest: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add the ``centroid_id`` and ``distance`` of the nearest centroid that has the same keys as the point.

    ``centroids`` must have the keys, ``coords`` and a globally unique ``centroid_id``; ties go to the highest id.
    ``point_key`` uniquely identifies a point. Points in groups without centroids are dropped. Rows that contain
    multiple points are joined first and then expanded into individual points by ``unnest``.
    """
    keys = list(keys)
    centroids = centroids.groupBy(*keys, "coords").agg(
        F.max("centroid_id").alias("centroid_id")
    )
    inline_limit = max(
        n for n in range(_MAX_INLINE_CENTROIDS + 1) if n == 0 or can_unroll(n, n_dims)
    )
    centroid_lists = checkpoint(
        _collect_pivots(_sample_pivots(centroids, keys, inline_limit + 1), keys)
    )
    max_list_size = centroid_lists.agg(F.max(F.size("_listed"))).first()[0] or 1
    joined = unnest(lookup_join(points, centroid_lists, keys))
    if max_list_size <= inline_limit:
        return _assign_nearest_inline(joined, max_list_size, n_dims, metric)

    is_large = F.size("_listed") > inline_limit
    large_group_centroids = lookup_join(
        centroids, centroid_lists.filter(is_large).select(*keys), keys
    )
    search = _PivotSearch(n_dims, metric, pivots_per_cell)
    assigned = search.run(
        joined.filter(is_large).drop("_listed"), large_group_centroids, keys, point_key
    )
    return (
        assigned.unionByName(
            _assign_nearest_inline(
                joined.filter(~is_large), inline_limit, n_dims, metric
            )
        )
        if inline_limit
        else assigned
    )


def _sample_pivots(centroids: DataFrame, cell_keys: list[str], n: int) -> DataFrame:
    """Sample up to ``n`` centroids per cell. Spark applies the limit before the shuffle, which avoids skew."""
    row_number = F.row_number().over(
        Window.partitionBy(*cell_keys).orderBy(F.xxhash64("centroid_id"), "centroid_id")
    )
    return (
        centroids.withColumn("_place", row_number)
        .filter(F.col("_place") <= n)
        .drop("_place")
    )


def _collect_pivots(pivots: DataFrame, cell_keys: list[str]) -> DataFrame:
    """Return one row per cell, with its pivots collected into a ``_listed`` array sorted by id."""
    fields = [
        name for name in pivots.columns if name not in (*cell_keys, "centroid_id")
    ]
    return pivots.groupBy(*cell_keys).agg(
        F.sort_array(F.collect_list(F.struct("centroid_id", *fields))).alias("_listed")
    )


def _assign_nearest_inline(
    points: DataFrame, max_list_size: int, n_dims: int, metric: Metric
) -> DataFrame:
    # Pad shorter lists by repeating their last centroid.
    entries = [f"_listed[least({i}, size(_listed) - 1)]" for i in range(max_list_size)]
    coords = {
        f"_coords{i}": F.expr(f"{entry}.coords") for i, entry in enumerate(entries)
    }
    distances_df, distance_cols = with_distance_columns(
        points.withColumns(coords),
        [array_elements_sql(name, n_dims) for name in coords],
        metric,
    )
    return with_nearest_centroid(
        distances_df, distance_cols, [f"{entry}.centroid_id" for entry in entries]
    ).drop("_listed", *coords)


@dataclass(frozen=True)
class _PivotSearch:
    width: int
    metric: Metric
    pivots_per_cell: int

    def run(
        self,
        points: DataFrame,
        centroids: DataFrame,
        cell_keys: list[str],
        point_key: Sequence[str],
    ) -> DataFrame:
        queries = points.withColumn("_bound", F.lit(inf))
        level_results = []
        centroids = checkpoint(centroids)
        while True:
            pivots = checkpoint(
                _sample_pivots(centroids, cell_keys, self.pivots_per_cell)
            )
            non_pivots = centroids.join(pivots, "centroid_id", "left_anti")
            if non_pivots.isEmpty():
                level_results.append(self._meet(queries, pivots, cell_keys))
                break
            to_assign = non_pivots.selectExpr(
                *cell_keys, "centroid_id AS own_id", "coords AS features"
            )
            assigned = checkpoint(self._meet(to_assign, pivots, cell_keys))
            radii = assigned.groupBy("centroid_id").agg(
                F.max("distance").alias("radius")
            )
            level_results.append(
                checkpoint(
                    self._meet(
                        queries, pivots.join(radii, "centroid_id", "left"), cell_keys
                    )
                )
            )

            cell_keys = ["_cell"]
            centroids = assigned.selectExpr(
                "centroid_id AS _cell", "own_id AS centroid_id", "features AS coords"
            )
            bound = F.least("_bound", "distance").alias("_bound")
            queries = level_results[-1].select(
                *points.columns, bound, F.explode("_next_cells").alias("_cell")
            )

        columns = [*points.columns, "centroid_id", "distance"]
        candidates = reduce(
            DataFrame.union, (level.select(*columns) for level in level_results)
        )
        if len(level_results) == 1:
            return candidates
        best = F.min_by(
            F.struct(*columns), F.struct("distance", F.bitwise_not("centroid_id"))
        )
        return candidates.groupBy(*point_key).agg(best.alias("best")).select("best.*")

    def _meet(
        self, points: DataFrame, pivots: DataFrame, cell_keys: list[str]
    ) -> DataFrame:
        """Add the nearest pivot in each point's cell and, if the pivots have a ``radius``, the ``_next_cells`` to search.

        A join would copy the pivot list into every row, so each list is unioned in and sorted before its cell's points.
        """
        salted, pivot_lists = salt_hot_keys(
            points, _collect_pivots(pivots, cell_keys), cell_keys
        )
        combined = salted.unionByName(pivot_lists, allowMissingColumns=True)
        sorted_df = (
            combined.repartition(
                get_shuffle_partitions(points.sparkSession), *cell_keys, "_salt"
            )
            .sortWithinPartitions(*cell_keys, "_salt", F.col("_listed").isNull())
            .select(*points.columns, "_listed")
        )
        added_fields = StructType.fromDDL(
            "centroid_id bigint, distance double, _next_cells array<bigint>"
        )
        return sorted_df.mapInArrow(
            self._answer, StructType([*sorted_df.drop("_listed").schema, *added_fields])
        )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = None
        for batch in batches:
            for pivot_row, end in pairwise(
                [-1, *np.flatnonzero(batch["_listed"].is_valid()), len(batch)]
            ):
                pivots = (
                    batch["_listed"][pivot_row].values if pivot_row >= 0 else pivots
                )
                if points := batch[pivot_row + 1 : end].drop_columns("_listed"):
                    yield self._answer_cell(points, pivots)

    def _answer_cell(
        self, points: pa.RecordBatch, pivots: pa.StructArray
    ) -> pa.RecordBatch:
        ids = pivots.field("centroid_id").to_numpy()
        coords = to_matrix(pivots.field("coords"), self.width)
        features = to_matrix(points["features"], self.width)
        indices, distances = find_nearest_indices(features, coords, self.metric)

        next_cells = [None] * len(points)
        if "radius" in pivots.type.names:
            # A centroid assigned to a pivot is within its radius and no closer to any other pivot. Pivots with no
            # assigned centroids have a NaN radius, so the comparison is false and their cells are pruned.
            radii = pivots.field("radius").to_numpy(zero_copy_only=False)
            bounds = np.minimum(points["_bound"].to_numpy(), distances)[:, None]
            for chunk in iter_point_slices(len(points), len(coords)):
                search_radius = bounds[chunk] + np.minimum(
                    radii, bounds[chunk] + distances[chunk, None]
                )
                in_range = (
                    self.metric.between(features[chunk, None], coords[None])
                    <= search_radius * _SAFETY_FACTOR
                )
                next_cells[chunk] = [ids[mask] for mask in in_range]

        next_cells_array = pa.array(next_cells, pa.list_(pa.int64()))
        result_cols = {
            "centroid_id": ids[indices],
            "distance": distances,
            "_next_cells": next_cells_array,
        }
        return pa.record_batch(
            dict(zip(points.column_names, points.columns)) | result_cols
        )
