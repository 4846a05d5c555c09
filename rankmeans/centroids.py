"""An in-memory set of centroids, small enough to broadcast to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.frames import create_local_df

# Maximum number of centroid coordinates to collect to the driver (32 MB of doubles).
MAX_COORDINATES = 4_000_000


class TooManyCentroidsError(ValueError):
    """Raised when a centroid table is too large to collect and broadcast."""


@dataclass(frozen=True, eq=False)
class Centroids:
    """Centroids sorted by ascending id. Distance ties are broken in favour of the highest id.

    A centroid's index in this order is called its *slot*.
    """

    ids: np.ndarray
    coords: np.ndarray

    @classmethod
    def of(cls, ids: ArrayLike, coords: ArrayLike) -> Centroids:
        """Create validated centroids from ids and coordinates. The ids do not need to be sorted."""
        ids = np.asarray(ids, dtype=np.int64)
        coords = np.asarray(coords, dtype=np.float64)
        if coords.ndim != 2 or not np.isfinite(coords).all():
            raise ValueError("centroids must be equally wide lists of finite numbers")
        if not len(coords) == len(ids) == len(np.unique(ids)):
            raise ValueError("every centroid needs an id of its own")
        order = np.argsort(ids)
        return cls(ids[order], coords[order])

    @classmethod
    def numbered(cls, coords: ArrayLike) -> Centroids:
        """Create centroids with sequential ids from 0, in input order."""
        coords = np.asarray(coords, dtype=np.float64)
        return cls(np.arange(len(coords)), coords)

    @classmethod
    def ordered(cls, coords: ArrayLike) -> Centroids:
        """Deduplicate the rows of ``coords``, sort them lexicographically and assign sequential ids from 0."""
        coords = np.asarray(coords, dtype=np.float64)
        return cls.numbered(
            np.reshape(sorted(set(map(tuple, coords.tolist()))), (-1, coords.shape[1]))
        )

    @classmethod
    def none(cls, width: int) -> Centroids:
        """Create an empty set, used as both the initial and final centroids of a fit with too few points."""
        return cls.numbered(np.empty((0, width)))

    @classmethod
    def from_table(
        cls, df: DataFrame, width: int, max_coordinates: int = MAX_COORDINATES
    ) -> Centroids:
        """Collect ``(centroid_id, coords)`` rows, raising :class:`TooManyCentroidsError` above the size limit."""
        max_centroids = max_coordinates // width
        rows = df.select("centroid_id", "coords").limit(max_centroids + 1).collect()
        if len(rows) > max_centroids:
            raise TooManyCentroidsError(
                f"more than {max_centroids} centroids of width {width}; assign_from_table has no such limit"
            )
        if any(len(row.coords or ()) != width for row in rows):
            raise ValueError(f"every centroid must have {width} coordinates")
        return cls.of(
            [row.centroid_id for row in rows],
            np.reshape([row.coords for row in rows], (-1, width)),
        )

    @classmethod
    def from_json(cls, data: dict) -> Centroids:
        return cls.of(data["ids"], np.reshape(data["coords"], (-1, data["width"])))

    def to_json(self) -> dict:
        return {
            "width": self.width,
            "ids": self.ids.tolist(),
            "coords": self.coords.tolist(),
        }

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``(centroid_id, coords)`` row per centroid."""
        return create_local_df(
            spark,
            zip(self.ids, self.coords),
            "centroid_id bigint, coords array<double>",
        )

    @property
    def width(self) -> int:
        return self.coords.shape[1]

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, slots: ArrayLike) -> Centroids:
        return Centroids(self.ids[slots], self.coords[slots])

    def __eq__(self, other: object) -> bool:
        if not isinstance(other, Centroids):
            return NotImplemented
        return np.array_equal(self.ids, other.ids) and np.array_equal(
            self.coords, other.coords
        )

    def distinct(self) -> Centroids:
        """Deduplicate centroids by coordinates, keeping the highest id because it wins every tie-break."""
        last_slot_by_coords = {
            tuple(row): slot for slot, row in enumerate(self.coords.tolist())
        }
        return self[sorted(last_slot_by_coords.values())]

    def slot_of(self, id_col: str) -> Column:
        """Return the zero-based slot of the centroid id in ``id_col``."""
        return F.array_position(self.id_array(), F.col(id_col)).cast("int") - 1

    def id_array(self) -> Column:
        """Return the ids as an array literal, in slot order."""
        return F.expr(f"array({', '.join(map(str, self.ids))})").cast("array<bigint>")
