"""Tests for seeding, tie-breaking and stopping criteria on in-memory points."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankmeans import Centroids, Fit, Metric, Rules, SeedRule
from rankmeans.functions.blocks import find_nearest_indices
from rankmeans.operators.lloyd import PointBlock, run_kmeans_on_block
from tests import brute_force as brute


def make_block(points):
    return PointBlock.weighted(np.array(points, float), np.ones(len(points), np.int64))


@pytest.mark.parametrize(
    "n, k, from_top, from_bottom",
    [
        (9, 3, [1, 4, 7], [1, 4]),
        (10, 3, [1, 2, 5, 8], [1, 4, 7]),
        (5, 3, [0, 1, 2, 3, 4], [0, 1, 2, 3]),
        (2, 3, [], []),
        (14_999, 3, [2499, 2501, 7500, 12499], [2499, 7498, 12497]),
    ],
)
def test_seed_ranks(n, k, from_top, from_bottom):
    assert SeedRule.FROM_TOP.ranks(n, k) == from_top
    assert SeedRule.FROM_BOTTOM.ranks(n, k) == from_bottom


@pytest.mark.parametrize("rule", SeedRule)
def test_seed_ranks_match_brute_force(rule):
    for n in range(40):
        for k in range(rule.least_k, n + 2):
            assert rule.ranks(n, k) == [
                rank
                for (rank,) in brute.compute_rank_seeds(
                    np.arange(n)[:, None], k, rule.value
                )
            ]
    with pytest.raises(ValueError, match="at least"):
        rule.ranks(10, rule.least_k - 1)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=4, max_size=30
    ),
    st.integers(2, 4),
)
def test_fit_matches_brute_force_on_grid_with_ties(points, k):
    block = make_block(points)
    seeds = brute.compute_rank_seeds(block.points, k)
    fit = run_kmeans_on_block(block, Centroids.ordered(seeds), Rules())
    iterations = brute.run_lloyd(block.points, seeds)
    assert fit.converged and fit.passes == len(iterations)
    clusters = list(zip(map(tuple, fit.centroids.coords), fit.sizes))
    assert clusters == [
        (centroid, mask.sum()) for centroid, mask in iterations[-1].clusters()
    ]


def test_fit_converges_despite_floating_point_noise_in_sums():
    block = make_block([[0.1], [0.2], [0.7], [0.9]])
    fit = Fit.start(Centroids.ordered([[0.0], [1.0]]))
    while not fit.finished:
        stats = block.tally(fit.centroids.coords, Metric.EUCLIDEAN)
        fit = fit.after(
            stats._replace(sums=stats.sums * (1 + fit.passes * 1e-15)), Rules()
        )
    assert fit.converged and fit.passes == 2


def test_cycling_fit_stops_without_converging():
    block = make_block([[0], [1], [2]])
    fit = Fit.start(Centroids.ordered([[0.0], [3.0]]))
    for coords in ([[0.0], [3.0]], [[0.0], [1.0]], [[0.0], [3.0]]):
        assert not fit.finished
        fit = fit.after(block.tally(np.array(coords), Metric.EUCLIDEAN), Rules())
    assert fit.finished and not fit.converged


def test_early_stopping():
    block = make_block(np.arange(1000)[:, None])
    initial_centroids = Centroids.ordered([[0.0], [1.0]])
    all_rules = (Rules(max_passes=2), Rules(min_shift=20), Rules())
    capped_fit, coarse_fit, full_fit = (
        run_kmeans_on_block(block, initial_centroids, rules) for rules in all_rules
    )
    assert (capped_fit.passes, capped_fit.converged) == (2, False)
    assert (
        coarse_fit.converged
        and full_fit.converged
        and 2 < coarse_fit.passes < full_fit.passes
    )


@pytest.mark.parametrize("offset", [0.0, 1e9, 1e160])
def test_matmul_nearest_search_is_exact_with_ties_and_large_offsets(offset):
    rng = np.random.default_rng(3)
    points, coords = (rng.integers(0, 3, (n, 20)) / 10 + offset for n in (500, 60))
    coords[-1] = coords[0]
    indices, distances = find_nearest_indices(points, coords, Metric.EUCLIDEAN)
    expected = brute.nearest(points, dict(enumerate(coords)))
    assert (indices.tolist(), distances.tolist()) == tuple(
        array.tolist() for array in expected
    )


@pytest.mark.parametrize(
    "ids, coords",
    [([1, 1], [[0.0], [1.0]]), ([1], [[np.nan]]), ([1, 2], [[0.0]]), ([1], [0.0])],
)
def test_rejects_invalid_centroids(ids, coords):
    with pytest.raises(ValueError):
        Centroids.of(ids, coords)
