"""Save and load fitted models and in-progress fit state. Centroids are stored at full precision."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from rankmeans.centroids import Centroids
from rankmeans.functions.distances import Metric
from rankmeans.operators.kmeans import Model
from rankmeans.operators.lloyd import Fit, PassTotals
from rankmeans.sources import storage


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save everything needed to assign rows to clusters to a new folder."""
    payload = {
        "features": model.features,
        "metric": model.metric.value,
        "centroids": model.centroids.to_json(),
    }
    with storage.publishing(spark, folder) as staging_dir:
        storage.write_json(spark, f"{staging_dir}/model.json", payload)


def load_model(spark: SparkSession, folder: str) -> Model:
    payload = storage.read_json(spark, f"{folder}/model.json")
    return Model(
        tuple(payload["features"]),
        Centroids.from_json(payload["centroids"]),
        Metric(payload["metric"]),
    )


def write_fit(spark: SparkSession, fit: Fit, parameters: dict, folder: str) -> None:
    """Write a fit's state and parameters to a staging folder that the caller publishes."""
    payload = {
        "parameters": parameters,
        "passes": fit.passes,
        "converged": fit.converged,
        "finished": fit.finished,
        "centroids": fit.centroids.to_json(),
        "sizes": fit.sizes.tolist(),
        "weights": fit.weights.tolist(),
        "joined": fit.joined.to_json(),
        "tally": {
            name: totals.tolist() for name, totals in fit.tally._asdict().items()
        },
        "signatures": fit.signatures,
    }
    storage.write_json(spark, f"{folder}/fit.json", payload)


def read_fit(spark: SparkSession, folder: str, parameters: dict) -> Fit:
    """Read a fit saved by :func:`write_fit`. Raise ``ValueError`` if it was saved with different parameters."""
    payload = storage.read_json(spark, f"{folder}/fit.json")
    if payload["parameters"] != parameters:
        raise ValueError(
            f"{folder} was made with the parameters {payload['parameters']}, not {parameters}"
        )
    return Fit(
        Centroids.from_json(payload["centroids"]),
        np.array(payload["sizes"]),
        np.array(payload["weights"]),
        Centroids.from_json(payload["joined"]),
        PassTotals(
            **{name: np.array(totals) for name, totals in payload["tally"].items()}
        ),
        payload["passes"],
        payload["converged"],
        payload["finished"],
        tuple(payload["signatures"]),
    )
