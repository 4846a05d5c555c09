"""K-means passes based on matrix multiplication, for high-dimensional or numerous centroids.

The points are packed once into dense blocks, one block per row, which NumPy can read with no per-point overhead.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.functions.blocks import (
    to_list_array,
    to_matrix,
    compute_approx_distances,
    iter_point_slices,
)
from rankmeans.operators.lloyd import PointBlock, FitBatch
from rankmeans.operators.points import aggregate_per_dimension

# Up to this many values, the per-task partial aggregates are left for the caller to merge. Above it, a shuffle merges them.
MAX_PARTIAL_TOTALS = 250_000
_COORDINATES_PER_BLOCK = 1 << 16


def pack_blocks(points: DataFrame, width: int) -> DataFrame:
    """Pack points with ``part``, ``copies``, ``weight`` and ``hash`` columns into blocks, each from a single part."""
    rows_per_block = max(1, _COORDINATES_PER_BLOCK // width)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, *metadata = (
                batch[name].to_numpy() for name in ("part", "copies", "weight", "hash")
            )
            batch_block = PointBlock(to_matrix(batch["features"], width), *metadata)
            for part in np.unique(parts):
                part_rows = np.flatnonzero(parts == part)
                for block_rows in np.array_split(
                    part_rows, ceil(len(part_rows) / rows_per_block)
                ):
                    fields = {
                        name: [values[block_rows].tobytes()]
                        for name, values in batch_block._asdict().items()
                    }
                    yield pa.record_batch({"part": [part], **fields})

    return points.mapInArrow(
        pack_batches,
        "part int, points binary, copies binary, weights binary, hashes binary",
    )


def aggregate_blocks(blocks: DataFrame, fit_batch: FitBatch, n_tasks: int) -> DataFrame:
    """Aggregate statistics for each non-empty cluster, keyed by ``fit`` and ``slot``. A key may have several partial rows."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats_by_fit = {}
        for fit_id, block in _unpack_blocks(batches, fit_batch):
            stats = block.tally(fit_batch.coords[fit_id], fit_batch.metric)
            stats_by_fit[fit_id] = (
                stats_by_fit[fit_id].plus(stats) if fit_id in stats_by_fit else stats
            )
        for fit_id, stats in stats_by_fit.items():
            cluster_indices = np.flatnonzero(stats.sizes).astype(np.int32)
            totals = {
                name: values.tolist()
                for name, values in stats.only(cluster_indices)._asdict().items()
            }
            yield pa.record_batch(
                {
                    "fit": np.full_like(cluster_indices, fit_id),
                    "slot": cluster_indices,
                    **totals,
                }
            )

    schema = "fit int, slot int, sizes bigint, weights double, sums array<double>, sse double, marks array<bigint>"
    partial_df = blocks.mapInArrow(aggregate_partition, schema)
    if (
        n_tasks * sum(coords.size for coords in fit_batch.coords.values())
        <= MAX_PARTIAL_TOTALS
    ):
        return partial_df
    sums_agg = aggregate_per_dimension("sum", fit_batch.width, "sums")
    marks_agg = aggregate_per_dimension("sum", 2, "marks")
    return partial_df.groupBy("fit", "slot").agg(
        F.sum("sizes"), F.sum("weights"), sums_agg, F.sum("sse"), marks_agg
    )


def in_doubt(
    blocks: DataFrame, fit_batch: FitBatch, margins: Mapping[int, float]
) -> DataFrame:
    """Return the points whose two smallest Euclidean distances are within a fit's margin, with the fit id as ``part``."""

    def filter_ambiguous_points(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fit_id, (points, copies, weights, _) in _unpack_blocks(batches, fit_batch):
            is_ambiguous = np.empty(len(points), bool)
            for point_slice in iter_point_slices(
                len(points), len(fit_batch.coords[fit_id])
            ):
                distances, error_bound = compute_approx_distances(
                    fit_batch.coords[fit_id], points[point_slice]
                )
                n_outside_margin = (
                    distances
                    > distances.min(axis=0) + margins[fit_id] + 2 * error_bound
                ).sum(axis=0)
                is_ambiguous[point_slice] = n_outside_margin < len(distances) - 1
            fields = {
                "features": to_list_array(points[is_ambiguous]),
                "copies": copies[is_ambiguous],
                "weight": weights[is_ambiguous],
            }
            yield pa.record_batch(
                {"part": np.full(is_ambiguous.sum(), fit_id, np.int32), **fields}
            )

    return blocks.mapInArrow(
        filter_ambiguous_points,
        "part int, features array<double>, copies bigint, weight double",
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], fit_batch: FitBatch
) -> Iterator[tuple[int, PointBlock]]:
    """Deserialize each block and yield ``(fit_id, block)`` for every fit that uses its part."""
    dtypes = (np.float64, np.int64, np.float64, np.int64)
    for batch in batches:
        for part, *fields in zip(*batch.columns):
            points, *metadata = (
                np.frombuffer(field.as_buffer(), dtype)
                for field, dtype in zip(fields, dtypes)
            )
            for fit_id in fit_batch.fits_of_part[part.as_py()]:
                yield fit_id, PointBlock(points.reshape(-1, fit_batch.width), *metadata)
