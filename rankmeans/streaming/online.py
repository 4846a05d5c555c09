"""Online k-means that tracks drift by exponentially decaying the weight of older months."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rankmeans.centroids import Centroids
from rankmeans.frames import create_local_df
from rankmeans.operators.assign import assign
from rankmeans.operators.points import compute_group_means
from rankmeans.streaming.months import (
    MonthlyBatch,
    update_monthly_state,
    read_latest_month_state,
)


def follow_drift(
    reviews: DataFrame,
    features: Sequence[str],
    start: Centroids,
    folder: str,
    decay: float = 0.5,
) -> None:
    """Update the centroids for each month that has reviews, and save them with their weights.

    At the start of a month, all weights are multiplied by ``decay``. Points are assigned to the centroids as of the
    start of the month, and each centroid becomes the weighted mean of its previous position and its assigned points.
    Centroids with no assigned points do not move.
    """

    def update_state(state: dict, batch: MonthlyBatch) -> dict:
        coords = Centroids.from_json(state["centroids"]).coords
        weights = np.array(state["weights"])
        if batch.begin_month:
            state = state | {"at_month_start": state["centroids"]}
            weights = weights * decay
        labelled_df = assign(batch.points, Centroids.from_json(state["at_month_start"]))
        for centroid_id, mean, n in compute_group_means(
            labelled_df, ["centroid_id"], start.width
        ).collect():
            index = start.ids.searchsorted(centroid_id)
            coords[index] = np.average(
                [coords[index], mean], axis=0, weights=[weights[index], n]
            )
            weights[index] += n
        return state | {
            "centroids": Centroids(start.ids, coords).to_json(),
            "weights": weights.tolist(),
        }

    update_monthly_state(reviews, features, folder, _initial_state(start), update_state)


def read_current_centroids(
    spark: SparkSession, start: Centroids, folder: str
) -> DataFrame:
    """Return the current ``centroid`` and ``weight`` for each ``centroid_id``."""
    _, state = read_latest_month_state(spark, folder) or (None, _initial_state(start))
    rows = zip(
        state["centroids"]["ids"], state["centroids"]["coords"], state["weights"]
    )
    return create_local_df(
        spark, rows, "centroid_id bigint, centroid array<double>, weight double"
    )


def _initial_state(start: Centroids) -> dict:
    return {"centroids": start.to_json(), "weights": [0.0] * len(start)}
