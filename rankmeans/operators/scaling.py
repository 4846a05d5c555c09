"""Feature transformations fitted to the data: standardization and principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.functions.blocks import to_list_array, to_matrix
from rankmeans.functions.distances import array_elements_sql, to_sql_literals
from rankmeans.operators.points import aggregate_per_dimension

FACTORS_PER_MERGE = 64


class Scaler(NamedTuple):
    """The mean and population standard deviation of every dimension."""

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, width: int) -> Scaler:
        aggregates = points.agg(
            *(
                aggregate_per_dimension(name, width)
                for name in ("avg", "stddev_pop", "min", "max")
            )
        ).first()
        mean, stddev, minimum, maximum = (
            np.array([value or 0.0 for value in values]) for values in aggregates
        )
        # Merging partial aggregates can give a constant dimension a nonzero standard deviation due to rounding error.
        is_constant = minimum == maximum
        return cls(
            np.where(is_constant, minimum, mean), np.where(is_constant, 0.0, stddev)
        )

    def apply(self, points: DataFrame) -> DataFrame:
        """Center and scale ``features``. Dimensions that were constant become 0, so they do not affect distances."""
        terms = zip(
            array_elements_sql("features", len(self.mean)),
            to_sql_literals(self.mean),
            to_sql_literals(self.deviation),
            self.deviation,
        )
        scaled = (
            f"({value} - {mean}) / {stddev_sql}" if stddev else "0D"
            for value, mean, stddev_sql, stddev in terms
        )
        return points.withColumn("features", F.expr(f"array({', '.join(scaled)})"))

    def restore(self, coords: np.ndarray) -> np.ndarray:
        """Convert centroids back to the original scale."""
        return coords * self.deviation + self.mean


class Projection(NamedTuple):
    """A PCA projection: the mean of the points, and their unit-length principal components as matrix columns."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, width: int, n_components: int) -> Projection:
        """Fit the projection in two scans, one for the mean and one for a QR factorization.

        The per-partition R factors are merged by tree reduction. Unlike a scatter matrix, they do not square the
        range of the data, so the smaller components stay accurate despite extreme outliers. Each component's sign is
        chosen so that its largest-magnitude element is positive.
        """
        mean = np.array(
            [
                value or 0.0
                for value in points.agg(aggregate_per_dimension("avg", width)).first()[
                    0
                ]
            ]
        )

        def compute_r_factor(
            origin: np.ndarray | float, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            r_factor = np.zeros((width, width))
            for batch in batches:
                r_factor = np.linalg.qr(
                    np.vstack([r_factor, to_matrix(batch["features"], width) - origin]),
                    mode="r",
                )
            yield pa.record_batch({"features": to_list_array(r_factor)})

        points, schema = points.select("features"), "features array<double>"
        factors = points.mapInArrow(partial(compute_r_factor, mean), schema)
        n_factors = points.rdd.getNumPartitions()
        while n_factors > FACTORS_PER_MERGE:
            n_factors = ceil(n_factors / FACTORS_PER_MERGE)
            factors = factors.repartition(n_factors).mapInArrow(
                partial(compute_r_factor, 0.0), schema
            )
        (merged,) = compute_r_factor(0.0, factors.toArrow().to_batches())
        axes = np.linalg.svd(to_matrix(merged["features"], width)).Vh[:n_components].T
        return cls(
            mean,
            axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(n_components)]),
        )

    def apply(self, points: DataFrame) -> DataFrame:
        """Replace ``features`` with their projection onto the principal components."""
        terms = enumerate(
            zip(
                array_elements_sql("features", len(self.mean)),
                to_sql_literals(self.mean),
            )
        )
        centered = {
            f"_centred{dim}": F.expr(f"coalesce({x} - {mean}, 0D)")
            for dim, (x, mean) in terms
        }
        projected = (
            " + ".join(
                f"{x} * {weight}" for x, weight in zip(centered, to_sql_literals(axis))
            )
            for axis in self.axes.T
        )
        return (
            points.withColumns(centered)
            .withColumn("features", F.expr(f"array({', '.join(projected)})"))
            .drop(*centered)
        )
