"""A cached training set, and the Spark job that runs one k-means iteration over it.

An iteration shuffles only partial aggregates, a few rows per task. Every iteration reads the same cached DataFrame,
so lineage does not grow and a lost partition is simply recomputed.

Several fits can share a scan. Each point belongs to one *part* (a logical subset, not a Spark partition), and each fit
specifies which parts it covers.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from contextlib import AbstractContextManager, ExitStack
from functools import cached_property
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rankmeans.frames import cached
from rankmeans.functions.distances import MAX_UNROLLED_WIDTH, Metric, can_unroll
from rankmeans.functions.numbers import all_finite
from rankmeans.operators import block_passes, row_passes
from rankmeans.operators.lloyd import FitBatch, PassTotals

# Below this many coordinates, task scheduling overhead exceeds the compute time.
COORDINATES_PER_TASK = 400_000


class TrainingSet(AbstractContextManager):
    """Context manager that caches training points for the duration of a ``with`` block.

    The keyword arguments are column names or SQL expressions. ``part`` is a small non-negative integer. ``copies`` is
    the number of identical points a row represents. ``weight`` is the sample weight of each of those points when
    computing means; it does not affect sizes or ranks.
    """

    def __init__(
        self,
        points: DataFrame,
        width: int,
        *,
        part: str | None = None,
        copies: str | None = None,
        weight: str | None = None,
    ) -> None:
        self.width = width
        self._narrow = width <= MAX_UNROLLED_WIDTH
        # Cache low-dimensional points as one non-nullable column per coordinate to keep the generated code small.
        coord_cols = row_passes.coordinate_columns(width)
        coord_exprs = [
            f"coalesce(features[{dim}], 0D) AS {name}"
            for dim, name in enumerate(coord_cols)
        ]
        df = points.withColumn("_hash", _validate_and_hash_point(width)).selectExpr(
            *(coord_exprs if self._narrow else ["features"]),
            "_hash AS hash",
            f"int({part or 0}) AS part",
            f"bigint({copies or 1}) AS copies",
            *([f"double({weight}) AS weight"] if weight else []),
        )
        with ExitStack() as caches:
            df = caches.enter_context(cached(df))
            counts = _collect_part_stats(df)
            self.sizes: dict[int, int] = {row.part: row.n for row in counts}
            self.n_coordinates = sum(row.n_rows for row in counts) * width
            df, self._n_tasks = _rebalance_partitions(
                df, self.n_coordinates, counts, caches
            )
            self._rows = df.withColumn(
                "weight", F.expr("copies * weight" if weight else "double(copies)")
            )
            self._row_caches = caches.pop_all()
            self._block_cache = ExitStack()

    def __exit__(self, *exc_info: object) -> None:
        self._block_cache.close()
        self._row_caches.close()

    @property
    def size(self) -> int:
        """The total number of points. See ``sizes`` for the count per part."""
        return sum(self.sizes.values())

    @property
    def points(self) -> DataFrame:
        """The cached points: ``part``, ``features``, ``copies``, ``weight`` (summed over copies) and ``hash``."""
        features = (
            F.array(*row_passes.coordinate_columns(self.width))
            if self._narrow
            else F.col("features")
        )
        return self._rows.select(
            "part", features.alias("features"), "copies", "weight", "hash"
        )

    def tally(
        self,
        coords: Mapping[int, np.ndarray],
        metric: Metric,
        parts: Mapping[int, Collection[int]],
    ) -> dict[int, PassTotals]:
        """Aggregate cluster totals for several fits in one scan, given their centroids and parts keyed by fit ID."""
        batch = self._line_up(coords, metric, parts)
        totals_by_fit = {
            fit_id: PassTotals.zeros(*centroids.shape)
            for fit_id, centroids in coords.items()
        }
        if not any(batch.fits_of_part):
            return totals_by_fit
        if can_unroll(batch.most_centroids, self.width):
            stats_df = row_passes.aggregate_cluster_stats(self._rows, batch)
        else:
            stats_df = block_passes.aggregate_blocks(self._blocks, batch, self._n_tasks)
        for fit_id, slot, *values in stats_df.collect():
            for totals, value in zip(totals_by_fit[fit_id], values):
                totals[slot] += value
        return totals_by_fit

    def in_doubt(
        self,
        coords: Mapping[int, np.ndarray],
        parts: Mapping[int, Collection[int]],
        max_shifts: Mapping[int, float],
    ) -> TrainingSet:
        """Return the boundary points that could be reassigned if a fit's centroids moved by up to its maximum shift.

        The result has one part per fit.
        """
        batch = self._line_up(coords, Metric.EUCLIDEAN, parts)
        margins = {fit_id: 2 * max_shift for fit_id, max_shift in max_shifts.items()}
        if not any(batch.fits_of_part):
            boundary_df = self.points.limit(0)
        elif can_unroll(batch.most_centroids, self.width):
            boundary_df = row_passes.in_doubt(self._rows, batch, margins)
        else:
            boundary_df = block_passes.in_doubt(self._blocks, batch, margins)
        return TrainingSet(
            boundary_df,
            self.width,
            part="part",
            copies="copies",
            weight="weight / copies",
        )

    def _line_up(
        self,
        coords: Mapping[int, np.ndarray],
        metric: Metric,
        parts: Mapping[int, Collection[int]],
    ) -> FitBatch:
        fit_ids_by_part: list[list[int]] = [
            [] for _ in range(max(self.sizes, default=-1) + 1)
        ]
        for fit_id in coords:
            for part in self.sizes.keys() & parts[fit_id]:
                fit_ids_by_part[part].append(fit_id)
        return FitBatch(dict(coords), fit_ids_by_part, self.width, metric)

    @cached_property
    def _blocks(self) -> DataFrame:
        blocks = self._block_cache.enter_context(
            cached(block_passes.pack_blocks(self.points, self.width))
        )
        if not self._narrow:
            # Later iterations over high-dimensional points only read blocks, so materialize them and unpersist rows.
            blocks.count()
            self._row_caches.close()
        return blocks


def _validate_and_hash_point(width: int) -> Column:
    """Hash ``features``, failing the job on an invalid vector that would otherwise corrupt the means."""
    is_valid = (F.size("features") == width) & all_finite(F.col("features"))
    return F.when(is_valid, F.xxhash64("features")).otherwise(
        F.raise_error(f"features must be {width} finite numbers")
    )


def _collect_part_stats(df: DataFrame) -> list[Row]:
    """Collect each part's point count, row count, highest partition ID and non-empty partition count (up to 64)."""
    agg_exprs = (
        "sum(copies) AS n",
        "count(*) AS n_rows",
        "max(partition) AS last_partition",
        "bit_count(bit_or(shiftleft(1L, partition))) AS n_filled",
    )
    partition_ids_df = df.selectExpr(
        "part", "copies", "spark_partition_id() AS partition"
    )
    return partition_ids_df.groupBy("part").agg(*map(F.expr, agg_exprs)).collect()


def _rebalance_partitions(
    df: DataFrame, n_coordinates: int, counts: list[Row], caches: ExitStack
) -> tuple[DataFrame, int]:
    """Repartition if most cores would be idle, or coalesce small partitions, since either cost recurs every iteration.

    Return the DataFrame and an upper bound on its number of non-empty partitions.
    """
    max_tasks = max(1, ceil(n_coordinates / COORDINATES_PER_TASK))
    parallelism = min(max_tasks, df.sparkSession.sparkContext.defaultParallelism)
    if 2 * max((row.n_filled for row in counts), default=1) <= min(parallelism, 64):
        return caches.enter_context(cached(df.repartition(parallelism))), parallelism
    n_partitions = max((row.last_partition + 1 for row in counts), default=1)
    return (
        (df.coalesce(max_tasks), max_tasks)
        if max_tasks <= n_partitions
        else (df, n_partitions)
    )
