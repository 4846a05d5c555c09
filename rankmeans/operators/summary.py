"""A small weighted summary (coreset) of a dataset that approximately preserves clustering cost.

Points are divided into boxes by repeatedly splitting the boxes with the largest sum of squared errors (SSE), and each
box is replaced by its mean. Distant outliers are therefore isolated early. Each partition is summarized independently
and the summaries are merged by tree reduction, so the data is read once and only summaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankmeans.functions.blocks import to_list_array, to_matrix

# Intermediate summaries are this many times larger than the final one, so they add little approximation error.
_HEADROOM = 4
_POINTS_PER_STEP = 200_000
FAN_IN = 32


def summarize_points(
    points: DataFrame, width: int, size: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Return at most ``size`` rows of ``point_no``, ``features`` and ``weight``, the number of points represented."""
    weighted_df = points.selectExpr("features", "1D AS weight")
    n_partitions = weighted_df.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = ceil(n_partitions / fan_in)
        weighted_df = _summarize_partitions(
            weighted_df, width, size * _HEADROOM
        ).repartition(n_partitions)
    return _summarize_partitions(weighted_df, width, size)


def _summarize_partitions(weighted_df: DataFrame, width: int, size: int) -> DataFrame:
    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                (to_matrix(batch["features"], width), batch["weight"].to_numpy())
            )
            if sum(len(weights) for _, weights in buffer) >= size + _POINTS_PER_STEP:
                buffer = [_compute_box_means(*map(np.concatenate, zip(*buffer)), size)]
        if buffer:
            means, weights = _compute_box_means(
                *map(np.concatenate, zip(*buffer)), size
            )
            point_nos = np.arange(len(means), dtype=np.int32)
            yield pa.record_batch(
                {
                    "point_no": point_nos,
                    "features": to_list_array(means),
                    "weight": weights,
                }
            )

    return weighted_df.mapInArrow(
        summarize_batches, "point_no int, features array<double>, weight double"
    )


def _compute_box_means(
    points: np.ndarray, weights: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the points into at most ``size`` boxes and return each box's weighted mean and total weight."""
    coordinates = np.ascontiguousarray(points.T)
    row_indices = np.arange(len(points))
    box_ids, n_boxes = np.zeros(len(points), np.intp), 1
    while True:
        box_weights = np.bincount(box_ids, weights)
        means = (
            np.array([np.bincount(box_ids, weights * values) for values in coordinates])
            / box_weights
        )
        residuals = coordinates - means[:, box_ids]
        sse = np.array(
            [np.bincount(box_ids, weights * values * values) for values in residuals]
        )
        # Split each box at its mean, along the dimension with the highest variance.
        is_above_mean = residuals[sse.argmax(axis=0)[box_ids], row_indices] > 0
        splittable = np.flatnonzero(
            np.bincount(box_ids, is_above_mean) % np.bincount(box_ids)
        )
        boxes_to_split = splittable[np.argsort(-sse.sum(axis=0)[splittable])][
            : min(size - n_boxes, ceil(n_boxes / 2))
        ]
        if not len(boxes_to_split):
            return means.T.clip(points.min(axis=0), points.max(axis=0)), box_weights
        upper_box_ids = np.arange(n_boxes)
        upper_box_ids[boxes_to_split] = n_boxes + np.arange(len(boxes_to_split))
        box_ids, n_boxes = np.where(
            is_above_mean, upper_box_ids[box_ids], box_ids
        ), n_boxes + len(boxes_to_split)
