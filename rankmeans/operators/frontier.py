"""Speed up late k-means passes by scanning only the points near a cluster boundary, while keeping the totals exact.

Larger datasets need more passes to converge, and the centroids barely move in most of them. As long as every centroid
stays within ``reach`` of its position in a snapshot, a point can change cluster only if its two smallest centroid
distances differed by at most ``2 * reach`` in that snapshot. These points form the *frontier*. All other points are
aggregated once, and subsequent passes scan only the frontier. As the centroid shifts shrink further, the same pruning
is applied recursively to the frontier. The bound is from G. Hamerly, "Making k-means even faster", SDM 2010.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from contextlib import AbstractContextManager, ExitStack
from math import inf, sqrt
from typing import NamedTuple

import numpy as np

from rankmeans.functions.blocks import find_nearest_indices
from rankmeans.functions.distances import Metric
from rankmeans.operators.lloyd import PassTotals
from rankmeans.operators.training import TrainingSet

# Below this many coordinates, a full pass is too cheap to justify building a frontier.
MIN_COORDINATES = 50_000_000

# A frontier's reach is this multiple of the most recent centroid shift.
_MARGIN_STEPS = 10
# The reach must be below this fraction of the RMS distance to a centroid, or of the parent frontier's reach.
_SHRINK_FACTOR = 0.25


class _FrontierSnapshot(NamedTuple):
    """One fit's centroid positions when the frontier was built, and the totals of the points outside the frontier."""

    coords: np.ndarray
    reach: float
    settled: PassTotals

    def settled_at(self, coords: np.ndarray) -> PassTotals:
        slots, _ = _match_centroids(self.coords, coords)
        return self.settled.only(slots).remeasured(self.coords[slots], coords)


class FrontierScanner(AbstractContextManager):
    """Run successive passes for several fits keyed by id, each over its own ``parts`` of a training set."""

    def __init__(
        self,
        training: TrainingSet,
        metric: Metric,
        parts: Mapping[int, Collection[int]],
        max_relative_reach: float = _SHRINK_FACTOR,
    ) -> None:
        self._training = training
        self._metric = metric
        self._parts = parts
        use_frontier = (
            metric is Metric.EUCLIDEAN and training.n_coordinates >= MIN_COORDINATES
        )
        self._max_relative_reach = max_relative_reach if use_frontier else 0.0
        self._last_full_pass: dict[int, tuple[np.ndarray, PassTotals]] = {}
        self._anchors: dict[int, _FrontierSnapshot] = {}
        self._frontier: FrontierScanner | None = None
        self._caches = ExitStack()

    def __exit__(self, *exc_info: object) -> None:
        self._caches.close()

    def tally(self, coords: Mapping[int, np.ndarray]) -> dict[int, PassTotals]:
        """Run one pass with the centroids of the active fits and return the totals for each fit."""
        if self._frontier and not all(
            self._within_reach(fit, fit_coords) for fit, fit_coords in coords.items()
        ):
            self._caches.close()
            self._frontier, self._last_full_pass = None, {}
        if self._last_full_pass and self._max_relative_reach and not self._frontier:
            self._draw_frontier(coords)

        if self._frontier:
            frontier_totals = self._frontier.tally(coords)
            return {
                fit: frontier_totals[fit].plus(
                    self._anchors[fit].settled_at(fit_coords)
                )
                for fit, fit_coords in coords.items()
            }
        totals = self._training.tally(coords, self._metric, self._parts)
        self._last_full_pass = {fit: (coords[fit], totals[fit]) for fit in coords}
        return totals

    def _within_reach(self, fit: int, coords: np.ndarray) -> bool:
        _, shift = _match_centroids(self._anchors[fit].coords, coords)
        return shift <= self._anchors[fit].reach

    def _draw_frontier(self, coords: Mapping[int, np.ndarray]) -> None:
        """Build a frontier from the last full pass if the centroid shifts from it to ``coords`` are small enough."""
        prev_coords = {}
        totals = {}
        rms_distance = {}
        relative_shift = 0.0
        for fit in coords:
            prev_coords[fit], totals[fit] = self._last_full_pass[fit]
            rms_distance[fit] = (
                sqrt(totals[fit].sse.sum() / totals[fit].weights.sum())
                if totals[fit].sse.any()
                else 1.0
            )
            _, shift = _match_centroids(prev_coords[fit], coords[fit])
            relative_shift = max(relative_shift, shift / rms_distance[fit])
        relative_reach = _MARGIN_STEPS * relative_shift
        if not 0 < relative_reach < self._max_relative_reach:
            return

        reaches = {fit: relative_reach * rms_distance[fit] for fit in coords}
        points = self._caches.enter_context(
            self._training.in_doubt(prev_coords, self._parts, reaches)
        )
        if 2 * points.size > sum(
            fit_totals.sizes.sum() for fit_totals in totals.values()
        ):
            # Over half the points are on the frontier, so pruning would save little. Retry when the shifts are smaller.
            self._caches.close()
            self._max_relative_reach = relative_reach * _SHRINK_FACTOR
            return
        scanner = FrontierScanner(
            points,
            self._metric,
            {fit: [fit] for fit in coords},
            relative_reach * _SHRINK_FACTOR,
        )
        self._frontier = self._caches.enter_context(scanner)
        frontier_totals = scanner.tally(prev_coords)
        self._anchors = {
            fit: _FrontierSnapshot(
                prev_coords[fit], reaches[fit], totals[fit].minus(frontier_totals[fit])
            )
            for fit in coords
        }


def _match_centroids(
    prev_coords: np.ndarray, coords: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each centroid's previous slot and the maximum shift, which is infinite unless the match is one-to-one."""
    slots, shifts = find_nearest_indices(coords, prev_coords, Metric.EUCLIDEAN)
    return slots, (
        float(shifts.max()) if sorted(slots) == list(range(len(prev_coords))) else inf
    )
