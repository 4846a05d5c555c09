"""Centroid initialization.

*Rank seeds* are deterministic: the sorted values are split into sections of size ``N div k``, and the middle value of
each section is a seed. Each dimension is sorted independently, so a seed is usually not one of the input points.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import Enum
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import create_local_df
from rankmeans.functions.distances import Metric, vector_sql
from rankmeans.operators.assign import assign
from rankmeans.operators.lloyd import PointBlock, Rules, run_kmeans_on_block
from rankmeans.operators.selection import (
    OrderStatistics,
    to_coordinate_series,
    compute_order_statistics,
)
from rankmeans.operators.training import TrainingSet

_SAMPLING_PASSES = 3
_CANDIDATES_PER_SEED_AND_PASS = 16


class SeedRule(Enum):
    """Strategy for choosing the sections that produce seeds. Only ``EXACT_K`` always produces ``k`` seeds."""

    FROM_TOP = "from_top"
    """Sections run downward from the maximum value. Produces more than ``k`` seeds unless ``k`` divides ``N``."""
    FROM_BOTTOM = "from_bottom"
    """Sections run upward and must end before the maximum value. Produces ``k - 1`` seeds if ``k`` divides ``N``."""
    EXACT_K = "exact_k"
    """The lowest ``k`` sections."""

    @property
    def least_k(self) -> int:
        """The minimum ``k`` that produces a seed."""
        return 2 if self is SeedRule.FROM_BOTTOM else 1

    def check(self, k: int) -> None:
        """Raise ``ValueError`` if ``k`` is too small to produce a seed for any input."""
        if k < self.least_k:
            raise ValueError(
                f"{self.value} seeding needs a k of at least {self.least_k}, got {k}"
            )

    def ranks(self, n: int, k: int) -> list[int]:
        """Return the ascending zero-based ranks of the seeds among ``n`` values, or an empty list if ``n < k``."""
        self.check(k)
        if n < k:
            return []
        section_size = n // k
        if self is SeedRule.FROM_TOP:
            starts = [0, *reversed(range(n - section_size, 0, -section_size))]
        else:
            n_sections = k if self is SeedRule.EXACT_K else (n - 1) // section_size
            starts = [section * section_size for section in range(n_sections)]
        return [start + section_size // 2 for start in starts]


class SeedRequest(NamedTuple):
    """A request for one set of rank seeds, computed from the points in one ``part``."""

    k: int
    rule: SeedRule
    part: int = 0


def compute_rank_seeds(
    training: TrainingSet, requests: Sequence[SeedRequest]
) -> list[Centroids]:
    """Return each request's distinct seeds in lexicographic order. Scans are shared across requests and dimensions."""
    width = training.width
    ranks_by_request = [
        rule.ranks(training.sizes.get(part, 0), k) for k, rule, part in requests
    ]
    ranks_by_part: dict[int, set[int]] = {}
    for request, ranks in zip(requests, ranks_by_request):
        ranks_by_part.setdefault(request.part, set()).update(ranks)

    values = to_coordinate_series(training.points, width, "part", "copies")
    order_stats = compute_order_statistics(
        values,
        len(training.sizes) * width,
        lambda series, _: ranks_by_part.get(series // width, ()),
    )
    return [
        Centroids.ordered(_build_seed_matrix(order_stats, request.part, width, ranks))
        for request, ranks in zip(requests, ranks_by_request)
    ]


def list_rank_seeds(
    points: DataFrame, width: int, k_values: Sequence[int], rule: SeedRule
) -> DataFrame:
    """Return all rank seeds, including duplicates: ``k``, ``seed_no``, ``section_size``, ``rank_no`` and ``seed``."""
    order_stats = compute_order_statistics(
        to_coordinate_series(points, width),
        width,
        lambda _, n: {rank for k in k_values for rank in rule.ranks(n, k)},
    )
    n = order_stats[0].n if order_stats else 0
    rows = (
        (k, seed_no, n // k, rank, _build_seed_matrix(order_stats, 0, width, [rank])[0])
        for k in k_values
        for seed_no, rank in enumerate(rule.ranks(n, k))
    )
    schema = (
        "k int, seed_no int, section_size bigint, rank_no bigint, seed array<double>"
    )
    return create_local_df(points.sparkSession, rows, schema)


def approximate_rank_seeds(
    points: DataFrame, k: int, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the ``FROM_BOTTOM`` seeds in one scan, returning ``seed_no``, ``dim``, ``target_rank`` and ``seed``.

    Each seed is a value from its dimension whose rank is within ``rank_error * N + 1`` of the target. ``N`` is unknown
    before the scan, so the quantile sketch is queried on a fixed grid. The grid uses up to half of the error budget,
    and the sketch up to a quarter.
    """
    SeedRule.FROM_BOTTOM.check(k)
    n_steps = int(np.ceil(1 / rank_error))
    quantile_grid = F.expr(vector_sql(np.linspace(0, 1, n_steps + 1)))
    return (
        points.select(F.posexplode("features").alias("dim", "value"))
        .groupBy("dim")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", quantile_grid, 4 * n_steps).alias("quantiles"),
        )
        .filter(F.col("n") >= k)
        .withColumn("size", F.expr(f"n div {k}"))
        .withColumn(
            "seed_no", F.expr("explode(sequence(0, int((n - 1) div size) - 1))")
        )
        .withColumn("target_rank", F.expr("seed_no * size + size div 2"))
        .withColumn(
            "seed",
            F.expr(f"quantiles[int((target_rank + 0.5D) / n * {n_steps} + 0.5D)]"),
        )
        .select("seed_no", "dim", "target_rank", "seed")
    )


def farthest_first_seeds(
    points: DataFrame, id_col: str, k: int, initial_centroids: Centroids
) -> Centroids:
    """Extend ``initial_centroids`` to ``k`` seeds by farthest-first traversal, using one scan per added seed.

    Ties go to the lowest id, so with no initial centroids that point is the first seed. Stops early if every point
    is already a seed.
    """
    seeds = Centroids.numbered(initial_centroids.coords)
    while len(seeds) < k:
        farthest = (
            assign(points, seeds)
            .orderBy(F.desc("distance"), id_col)
            .select("features", "distance")
            .first()
        )
        if farthest is None or farthest.distance == 0:
            break
        seeds = Centroids.numbered([*seeds.coords, farthest.features])
    return seeds


def uniform_hash(id_col: str, *seeds: int) -> Column:
    """Return a pseudorandom value in (0, 1] for each row that is deterministic across runs and task retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(id_col, *map(F.lit, seeds)), 11) + 1
    ) / 2.0**53


def kmeans_parallel_seeds(
    points: DataFrame, id_col: str, width: int, k: int, n_starts: int, seed: int
) -> list[Centroids]:
    """Generate reproducible random initializations of up to ``k`` seeds each, using k-means||.

    A few scans sample a fixed number of candidates, favoring points far from earlier candidates. Each candidate is
    weighted by the number of points nearest to it, and each initialization is a k-means++ clustering of the weighted
    candidates. See Bahmani et al., "Scalable K-Means++", VLDB 2012. Sampling is based on hashed ids, so it is
    independent of partitioning.
    """
    candidates = Centroids.none(width)
    for sampling_pass in range(max(k, _SAMPLING_PASSES)):
        if sampling_pass >= _SAMPLING_PASSES and len(candidates) >= k:
            break
        uniform = uniform_hash(id_col, seed, sampling_pass)
        # Weighted sampling without replacement: take the smallest exponential variates, with rate = squared distance.
        sampling_key = F.try_divide(
            -F.log(uniform), F.coalesce(F.col("distance") ** 2, F.lit(1.0))
        )
        sorted_points = (
            assign(points, candidates)
            .orderBy(sampling_key.asc_nulls_last(), id_col)
            .select("features")
        )
        sampled = [
            row.features
            for row in sorted_points.take(k * _CANDIDATES_PER_SEED_AND_PASS)
        ]
        merged_candidates = Centroids.ordered(
            np.reshape([*candidates.coords, *sampled], (-1, width))
        )
        if len(merged_candidates) == len(candidates):
            break
        candidates = merged_candidates
    if len(candidates) <= k:
        return [candidates] * n_starts

    counts_by_candidate = dict(
        assign(points, candidates).groupBy("centroid_id").count().collect()
    )
    sizes = np.array([counts_by_candidate.get(id_, 0) for id_ in candidates.ids])
    rng = np.random.default_rng(seed)
    block = PointBlock.weighted(candidates.coords, sizes)
    return [
        run_kmeans_on_block(
            block, greedy_kmeans_plus_plus(block, k, rng), Rules()
        ).centroids
        for _ in range(n_starts)
    ]


def greedy_kmeans_plus_plus(
    candidates: PointBlock, k: int, rng: np.random.Generator
) -> Centroids:
    """Run greedy k-means++: each seed is the best of a few samples that favor candidates far from existing seeds."""
    seeds = []
    min_sq_distances = np.full(len(candidates.points), np.inf)
    sampling_weights = candidates.weights
    while len(seeds) < k and sampling_weights.any():
        trials = rng.choice(
            candidates.points,
            size=2 + int(np.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        trial_sq_distances = np.minimum(
            min_sq_distances,
            Metric.EUCLIDEAN.between(trials[:, None], candidates.points[None]) ** 2,
        )
        best = (trial_sq_distances @ candidates.weights).argmin()
        seeds.append(trials[best])
        min_sq_distances = trial_sq_distances[best]
        sampling_weights = trial_sq_distances[best] * candidates.weights
    return Centroids.ordered(seeds)


def _build_seed_matrix(
    order_stats: Mapping[int, OrderStatistics],
    part: int,
    width: int,
    ranks: Sequence[int],
) -> np.ndarray:
    return np.reshape(
        [
            order_stats[part * width + dim].values[rank]
            for rank in ranks
            for dim in range(width)
        ],
        (-1, width),
    )
