"""The update step of Lloyd's algorithm: recompute centroids, merge duplicates, drop empty clusters, check convergence.

A *pass* assigns every point to its nearest centroid and aggregates the clusters into :class:`PassTotals`. See S. P.
Lloyd, "Least squares quantization in PCM", IEEE Transactions on Information Theory 28(2), 1982.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from hashlib import blake2b
from typing import NamedTuple

import numpy as np

from rankmeans.centroids import Centroids
from rankmeans.functions.blocks import find_nearest_indices
from rankmeans.functions.distances import Metric

# Checksums use two signed slices of each point's 64-bit hash, narrow enough to sum 2^44 in a long without overflow.
CHECKSUM_BITS = 20


class PassTotals(NamedTuple):
    """The aggregates of one pass, with one entry per centroid."""

    sizes: np.ndarray
    weights: np.ndarray
    sums: np.ndarray
    sse: np.ndarray
    """The weighted sum of squared distances from the members to their assigned centroid."""
    marks: np.ndarray
    """Integer checksums of the members' hashes. Unlike ``sums``, they are independent of summation order."""

    @classmethod
    def zeros(cls, n_centroids: int, width: int) -> PassTotals:
        sizes = np.zeros(n_centroids, np.int64)
        checksums = np.zeros((n_centroids, 2), np.int64)
        return cls(
            sizes,
            np.zeros(n_centroids),
            np.zeros((n_centroids, width)),
            np.zeros(n_centroids),
            checksums,
        )

    def plus(self, other: PassTotals) -> PassTotals:
        return PassTotals(*(left + right for left, right in zip(self, other)))

    def minus(self, subset: PassTotals) -> PassTotals:
        """Subtract the totals of a subset of the same points."""
        remaining = PassTotals(*(left - right for left, right in zip(self, subset)))
        for totals in (remaining.weights, remaining.sums, remaining.sse):
            totals[remaining.sizes == 0] = 0
        return remaining

    def remeasured(self, old_coords: np.ndarray, new_coords: np.ndarray) -> PassTotals:
        """Return the same totals with ``sse`` computed relative to ``new_coords`` instead of ``old_coords``."""
        shift = new_coords - old_coords
        residual = self.sums - self.weights[:, None] * old_coords
        return self._replace(
            sse=self.sse
            + self.weights * np.vecdot(shift, shift)
            - 2 * np.vecdot(shift, residual)
        )

    def only(self, slots: np.ndarray) -> PassTotals:
        return PassTotals(*(totals[slots] for totals in self))

    def means(self) -> np.ndarray:
        return self.sums / self.weights[:, None]

    def signature(self) -> str:
        """Return a hash of the cluster assignments that is independent of cluster numbering."""
        clusters = sorted(zip(self.sizes.tolist(), self.marks.tolist()))
        return blake2b(repr(clusters).encode(), digest_size=16).hexdigest()


class FitBatch(NamedTuple):
    """The fits that share a pass: their centroids by fit id, and the ids of the fits that cover each part."""

    coords: dict[int, np.ndarray]
    fits_of_part: list[list[int]]
    width: int
    metric: Metric

    @property
    def most_centroids(self) -> int:
        return max(map(len, self.coords.values()))


class PointBlock(NamedTuple):
    """The points held in memory by one task, each with its copy count, weight and hash."""

    points: np.ndarray
    copies: np.ndarray
    weights: np.ndarray
    hashes: np.ndarray

    @classmethod
    def weighted(cls, points: np.ndarray, copies: np.ndarray) -> PointBlock:
        """Create a block weighted by ``copies``. It is fitted in isolation, so seeded random numbers work as hashes."""
        return cls(
            points,
            copies,
            copies.astype(float),
            np.random.PCG64(0).random_raw(len(points)).view(np.int64),
        )

    def tally(self, coords: np.ndarray, metric: Metric) -> PassTotals:
        """Run one pass over this block and return its totals."""
        slots, distances = find_nearest_indices(self.points, coords, metric)

        def sum_by_cluster(values: np.ndarray) -> np.ndarray:
            return np.bincount(slots, values, len(coords))

        hash_slices = (
            self.hashes << offset >> (64 - CHECKSUM_BITS)
            for offset in (0, CHECKSUM_BITS)
        )
        return PassTotals(
            sum_by_cluster(self.copies).astype(np.int64),
            sum_by_cluster(self.weights),
            np.array(
                [sum_by_cluster(self.weights * values) for values in self.points.T]
            ).T,
            sum_by_cluster(self.weights * distances * distances),
            np.array(
                [sum_by_cluster(hash_slice) for hash_slice in hash_slices],
                dtype=np.int64,
            ).T,
        )


@dataclass(frozen=True)
class Rules:
    """Fit options and stopping criteria. By default, a fit runs until a pass changes nothing."""

    metric: Metric = Metric.EUCLIDEAN
    keep_ids: bool = False
    """Preserve centroid ids. Otherwise, each pass deduplicates the centroids and renumbers them lexicographically."""
    max_passes: int | None = None
    """The maximum number of passes to run."""
    min_shift: float | None = None
    """Treat the fit as converged once no centroid moves farther than this."""
    min_gain: float | None = None
    """Stop and keep the previous state once a pass reduces the cost by no more than this fraction."""

    def __post_init__(self) -> None:
        if self.max_passes is not None and self.max_passes < 1:
            raise ValueError(f"max_passes must be at least 1, got {self.max_passes}")


@dataclass(frozen=True, eq=False)
class Fit:
    """The state of a fit after a pass."""

    centroids: Centroids
    """The updated centroids, which are the cluster means from the pass. ``sizes`` and ``weights`` align with these."""
    sizes: np.ndarray
    weights: np.ndarray
    joined: Centroids
    """The centroids that points were assigned to in the pass, before the update. ``tally`` aligns with these."""
    tally: PassTotals
    passes: int = 0
    converged: bool = False
    finished: bool = False
    signatures: tuple[str, ...] = ()

    @classmethod
    def start(cls, centroids: Centroids) -> Fit:
        """Return the state before the first pass. A fit with no centroids is already finished."""
        zero_totals = PassTotals.zeros(len(centroids), centroids.width)
        return cls(
            centroids,
            zero_totals.sizes,
            zero_totals.weights,
            centroids,
            zero_totals,
            finished=not centroids,
        )

    @property
    def cost(self) -> float:
        """The sum of squared distances from the points to their assigned centroids."""
        return float(self.tally.sse.sum())

    @property
    def cost_about_means(self) -> float:
        """The sum of squared Euclidean distances from the points to the means of their clusters."""
        means = self.tally.means()
        centered_sse = self.tally.sse - self.tally.weights * (
            (means - self.joined.coords) ** 2
        ).sum(axis=1)
        # In a cluster of identical points, any remaining SSE is only floating-point error from its mean.
        tolerance = 1e-14 * self.tally.sse + 1e-26 * self.tally.weights * (
            means**2
        ).sum(axis=1)
        return float(centered_sse[centered_sse > tolerance].sum())

    def after(self, totals: PassTotals, rules: Rules) -> Fit:
        """Return the next state, given the totals of a pass with the current centroids."""
        non_empty = totals.sizes > 0
        assigned = self.centroids[non_empty]
        totals = totals.only(non_empty)
        if (
            rules.min_gain is not None
            and self.passes
            and totals.sse.sum() >= (1 - rules.min_gain) * self.cost
        ):
            return replace(self, converged=True, finished=True)

        # Spark sums doubles in nondeterministic order, so the same members can give means that differ in the last bit.
        # The signature is unaffected by this. If it repeats after several passes, the fit is in an infinite cycle.
        signature = totals.signature()
        means = (
            assigned.coords
            if signature in self.signatures[-1:]
            else _compute_means(totals, assigned, rules.metric)
        )
        if rules.keep_ids:
            centroids = Centroids(assigned.ids, means)
            sizes = totals.sizes
            weights = totals.weights
        else:
            centroids, sizes, weights = _merge_duplicate_centroids(means, totals)

        converged = centroids == self.centroids
        if rules.min_shift is not None:
            converged |= bool(
                (rules.metric.between(means, assigned.coords) <= rules.min_shift).all()
            )
        passes = self.passes + 1
        finished = (
            converged
            or not centroids
            or signature in self.signatures
            or passes == rules.max_passes
        )
        return Fit(
            centroids,
            sizes,
            weights,
            assigned,
            totals,
            passes,
            converged,
            finished,
            (*self.signatures, signature),
        )


def run_kmeans_on_block(block: PointBlock, seeds: Centroids, rules: Rules) -> Fit:
    """Run k-means to completion on points that fit in a single task's memory."""
    fit = Fit.start(seeds)
    while not fit.finished:
        fit = fit.after(block.tally(fit.centroids.coords, rules.metric), rules)
    return fit


def _compute_means(
    totals: PassTotals, assigned: Centroids, metric: Metric
) -> np.ndarray:
    means = metric.narrowed(totals.means())
    if not np.isfinite(means).all():
        raise OverflowError(
            "the points of a cluster add up to more than a double can hold"
        )
    # Keep a centroid unchanged if all its members coincide with it, since sum / count can introduce rounding error.
    return np.where(totals.sse[:, None] == 0, assigned.coords, means)


def _merge_duplicate_centroids(
    means: np.ndarray, totals: PassTotals
) -> tuple[Centroids, np.ndarray, np.ndarray]:
    centroids = Centroids.ordered(means)
    slot_by_coords = {
        tuple(row): slot for slot, row in enumerate(centroids.coords.tolist())
    }
    slots = np.array(
        [slot_by_coords[tuple(row)] for row in means.tolist()], dtype=np.intp
    )
    return (
        centroids,
        np.bincount(slots, totals.sizes).astype(np.int64),
        np.bincount(slots, totals.weights),
    )
