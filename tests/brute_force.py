"""Brute-force reference implementations of the clustering algorithms, independent of Spark and the library."""

from __future__ import annotations

import re
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from math import fsum, isfinite
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

MEASURES = ["morale", "rating", "projects", "workload", "tenure"]
DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def finite(values: list | None) -> bool:
    return bool(values) and all(
        value is not None and isfinite(value) for value in values
    )


def column_points(
    rows: list[dict], columns: list[str] = MEASURES
) -> tuple[list[dict], np.ndarray]:
    """Return the rows whose ``columns`` are all finite, and those columns as a matrix."""
    rows = [row for row in rows if finite([row[name] for name in columns])]
    return rows, np.array(
        [[row[name] for name in columns] for row in rows], float
    ).reshape(-1, len(columns))


def array_points(
    rows: list[dict], key: str, column: str, n_dims: int
) -> tuple[list[int], np.ndarray]:
    """Return the sorted keys of the rows with a finite vector of length ``n_dims``, and those vectors as a matrix."""
    pairs = sorted(
        (row[key], row[column])
        for row in rows
        if finite(row[column]) and len(row[column]) == n_dims
    )
    return [key for key, _ in pairs], np.array(
        [vector for _, vector in pairs], float
    ).reshape(-1, n_dims)


def staff(data_dir: str) -> tuple[list[dict], np.ndarray]:
    return column_points(read_rows(data_dir, "staff"))


def read_skill_points(data_dir: str) -> tuple[list[int], np.ndarray]:
    return array_points(
        read_rows(data_dir, "skill_vectors"), "employee_id", "skills", 32
    )


def read_review_points(data_dir: str) -> tuple[list[dict], np.ndarray]:
    reviews_by_id = {
        row["review_id"]: row
        for row in read_rows(data_dir, "reviews")
        if not row["erased"]
    }
    return column_points(list(reviews_by_id.values()))


def centroid_set(data_dir: str, set_name: str = "personas") -> dict[int, tuple]:
    rows = read_rows(data_dir, "centroid_sets")
    return dict(
        sorted(
            (row["centroid_id"], tuple(row["coords"]))
            for row in rows
            if row["set_name"] == set_name
        )
    )


def parse_line(line: str, dtype: type = float) -> list[float | None]:
    """Parse the fields of a CSV line as numbers, with None for invalid or non-finite values."""
    fields = line.rstrip(",").split(",") if line.strip(",") else []
    with np.errstate(over="ignore"):
        values = [
            float(dtype(field)) if DECIMAL_PATTERN.fullmatch(field) else None
            for field in fields
        ]
    return [value if finite([value]) else None for value in values]


def export_lines(data_dir: str, dtype: type = float) -> list[dict]:
    """Return the export lines sorted by ``line_id``, each with its parsed ``fields``."""
    rows = sorted(read_rows(data_dir, "export_lines"), key=lambda row: row["line_id"])
    return [row | {"fields": parse_line(row["line"], dtype)} for row in rows]


def field_points(lines: list[dict], field_index: int) -> np.ndarray:
    values = (line["fields"][field_index : field_index + 1] for line in lines)
    return np.array([value for value in values if finite(value)]).reshape(-1, 1)


def line_points(lines: list[dict]) -> tuple[list[dict], np.ndarray]:
    """Return the numeric lines with at least as many fields as the first one, and their leading fields as a matrix."""
    valid_lines = [line for line in lines if finite(line["fields"])]
    n_dims = len(valid_lines[0]["fields"]) if valid_lines else 1
    valid_lines = [line for line in valid_lines if len(line["fields"]) >= n_dims]
    return valid_lines, np.array(
        [line["fields"][:n_dims] for line in valid_lines]
    ).reshape(-1, n_dims)


def compute_rank_seeds(
    points: np.ndarray, k: int, rule: str = "from_bottom"
) -> list[tuple]:
    n = len(points)
    if not 1 <= k <= n:
        return []
    bucket_size = n // k
    starts = {
        "from_top": [
            start for start in range(n) if start == 0 or (n - start) % bucket_size == 0
        ],
        "from_bottom": [
            start for start in range(n - bucket_size) if start % bucket_size == 0
        ],
        "exact_k": [
            start for start in range(k * bucket_size) if start % bucket_size == 0
        ],
    }[rule]
    return [
        tuple(row)
        for row in np.sort(points, axis=0)[
            [start + bucket_size // 2 for start in starts]
        ]
    ]


def euclidean(points: np.ndarray, centre: np.ndarray | tuple) -> np.ndarray:
    return np.sqrt(np.cumsum((points - centre) ** 2, axis=1)[:, -1])


def manhattan(points: np.ndarray, centre: tuple) -> np.ndarray:
    return np.cumsum(np.abs(points - centre), axis=1)[:, -1]


def float32_gap(points: np.ndarray, centre: tuple) -> np.ndarray:
    return np.abs(points[:, 0].astype(np.float32) - np.float32(centre[0]))


def nearest(
    points: np.ndarray, centroids: dict[int, tuple], distance=euclidean
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid id and distance, breaking ties by the highest id."""
    labels = np.full(len(points), -1)
    min_distances = np.full(len(points), np.inf)
    for id_ in sorted(centroids):
        distances = distance(points, centroids[id_])
        labels = np.where(distances <= min_distances, id_, labels)
        min_distances = np.minimum(distances, min_distances)
    return labels, min_distances


class LloydIteration(NamedTuple):
    before: dict[int, tuple]
    labels: np.ndarray
    distances: np.ndarray
    means: dict[int, tuple]
    """The updated centroids, keyed by the id their members were assigned to."""

    def clusters(self) -> list[tuple[tuple, np.ndarray]]:
        """Return the updated centroids in lexicographic order, each with its membership mask."""
        return [
            (self.means[id_], self.labels == id_)
            for id_ in sorted(self.means, key=self.means.get)
        ]

    def distances_to_means(self, points: np.ndarray) -> np.ndarray:
        return euclidean(points, np.array([self.means[label] for label in self.labels]))


def run_lloyd(
    points: np.ndarray,
    start: list[tuple] | dict[int, tuple],
    distance=euclidean,
    centre=None,
    limit=None,
):
    """Return all Lloyd iterations. Ids are preserved if ``start`` is a dict. ``centre`` takes a membership mask."""

    def compute_mean(mask: np.ndarray) -> list[float]:
        exact_mean = [fsum(column) / mask.sum() for column in points[mask].T.tolist()]
        return (
            np.float32(exact_mean).tolist() if distance is float32_gap else exact_mean
        )

    def assign_ids(centroids: dict[int, tuple]) -> dict[int, tuple]:
        return (
            centroids
            if isinstance(start, dict)
            else dict(enumerate(sorted(set(centroids.values()))))
        )

    history, centroids = [], assign_ids(
        start if isinstance(start, dict) else dict(enumerate(start))
    )
    while (
        centroids
        and len(points)
        and len(history) != limit
        and not (history and history[-1].before == centroids)
    ):
        labels, distances = nearest(points, centroids, distance)
        means = {
            int(id_): tuple((centre or compute_mean)(labels == id_))
            for id_ in np.unique(labels)
        }
        history.append(LloydIteration(centroids, labels, distances, means))
        centroids = assign_ids(means)
    return history


def fit(
    points: np.ndarray, k: int = 3, rule: str = "from_bottom", **options
) -> list[tuple[tuple, np.ndarray]]:
    """Run Lloyd's algorithm from rank seeds and return the final clusters."""
    history = run_lloyd(points, compute_rank_seeds(points, k, rule), **options)
    return history[-1].clusters() if history else []


def assign_labels(
    points: np.ndarray, clusters: list[tuple[tuple, np.ndarray]]
) -> list[tuple[int, float]]:
    """Return each point's nearest cluster index and distance, or an empty list if there are no clusters."""
    return (
        list(
            zip(*nearest(points, {i: centre for i, (centre, _) in enumerate(clusters)}))
        )
        if clusters
        else []
    )


def coordinate_rows(clusters: list[tuple[tuple, np.ndarray]]) -> list[tuple]:
    """Return ``(cluster index, dimension, coordinate, size)`` rows."""
    return [
        (i, *coord, mask.sum())
        for i, (centre, mask) in enumerate(clusters)
        for coord in enumerate(centre)
    ]


def tier_rows(values: np.ndarray, k: int = 3, distance=euclidean) -> list[tuple]:
    """Return ``(cluster index, centroid, size, min value, max value)`` rows."""
    clusters = enumerate(fit(values, k, "from_top", distance=distance))
    return [
        (i, centre[0], mask.sum(), values[mask].min(), values[mask].max())
        for i, (centre, mask) in clusters
    ]


def optimal_tier_rows(values: np.ndarray) -> list[tuple]:
    """Search all pairs of cut points using exact arithmetic. Rows match :func:`tier_rows`, with the cost appended."""
    distinct, counts = (
        array.tolist() for array in np.unique(values, return_counts=True)
    )
    cum_count, cum_sum, cum_squares = (
        [
            0,
            *accumulate(
                count * Fraction(value) ** power
                for value, count in zip(distinct, counts)
            ),
        ]
        for power in range(3)
    )

    def compute_tier_stats(start: int, end: int) -> tuple:
        size = cum_count[end] - cum_count[start]
        mean = (cum_sum[end] - cum_sum[start]) / (cum_count[end] - cum_count[start])
        cost = cum_squares[end] - cum_squares[start] - size * mean**2
        return float(mean), int(size), distinct[start], distinct[end - 1], cost

    if not distinct:
        return []
    candidates = combinations(range(1, len(distinct)), min(2, len(distinct) - 1))
    splits = (
        [compute_tier_stats(*bounds) for bounds in pairwise([0, *cuts, len(distinct)])]
        for cuts in candidates
    )
    best_split = min(splits, key=lambda split: sum(cost for *_, cost in split))
    return [(i, *stats, float(cost)) for i, (*stats, cost) in enumerate(best_split)]
