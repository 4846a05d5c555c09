"""Test k-means on Spark against known results and for consistency across execution strategies."""

from __future__ import annotations

import numpy as np
import pytest

from rankmeans import (
    Centroids,
    Fit,
    Metric,
    Model,
    Rules,
    SeedRule,
    fit_column,
    fit_columns,
    fit_points,
)
from rankmeans.frames import create_local_df
from rankmeans.operators import block_passes, frontier, training
from rankmeans.operators.kmeans import passes, iter_joint_passes, run_kmeans_jointly
from rankmeans.operators.quality import evaluate_k_values
from rankmeans.operators.training import TrainingSet
from rankmeans.operators.variants import fit_best_of_restarts, fit_on_sample
from rankmeans.sources.models import load_model, save_model
from tests import brute_force as brute
from tests.support import assert_rows_equal, make_points_df


@pytest.mark.parametrize(
    "values, k, centroids, sizes, n_passes",
    [
        pytest.param(
            [1, 2, 3, 10, 11, 12, 20, 21, 22],
            3,
            [2, 11, 21],
            [3, 3, 3],
            1,
            id="seeds are the fixpoint",
        ),
        pytest.param(
            [1, 2, 3, 10, 11, 12, 20, 21, 22, 23],
            3,
            [1.5, 3, 11, 21.5],
            [2, 1, 3, 4],
            2,
            id="extra seed",
        ),
        pytest.param([0, 1, 2, 3, 5, 6], 2, [1, 14 / 3], [3, 3], 2, id="a tie goes up"),
        pytest.param([5] * 6, 3, [5], [6], 1, id="equal seeds merge"),
        pytest.param([0.1] * 3, 1, [0.1], [3], 1, id="equal values keep their mean"),
        pytest.param([1, None, np.nan, np.inf, 2], 3, [], [], 0, id="too few values"),
    ],
)
def test_fit_single_column(spark, values, k, centroids, sizes, n_passes):
    _, fit = fit_column(create_local_df(spark, zip(values), "value double"), "value", k)
    assert (fit.centroids.coords.ravel().tolist(), fit.sizes.tolist(), fit.passes) == (
        centroids,
        sizes,
        n_passes,
    )


DIAGONAL_POINTS = [(0, 0), (1, 1), (10, 10), (11, 11), (20, 20), (21, 21)]


@pytest.mark.parametrize(
    "points, seeding, centres, sizes",
    [
        pytest.param(
            [*DIAGONAL_POINTS, (22, 22)],
            SeedRule.FROM_BOTTOM,
            [0.5, 10.5, 21],
            [2, 2, 3],
            id="three groups",
        ),
        pytest.param(
            DIAGONAL_POINTS,
            SeedRule.FROM_BOTTOM,
            [0.5, 15.5],
            [2, 4],
            id="one seed too few",
        ),
        pytest.param(
            DIAGONAL_POINTS,
            SeedRule.EXACT_K,
            [0.5, 10.5, 20.5],
            [2, 2, 2],
            id="exactly k seeds",
        ),
        pytest.param(
            [(x, 6 - x) for x in range(7)],
            SeedRule.FROM_BOTTOM,
            [3],
            [7],
            id="empty clusters vanish",
        ),
    ],
)
def test_fit_multiple_columns(spark, points, seeding, centres, sizes):
    _, fit = fit_columns(
        create_local_df(spark, points, "x int, y double"), ["x", "y"], 3, seeding
    )
    assert (fit.centroids.coords.tolist(), fit.sizes.tolist()) == (
        [[centre] * 2 for centre in centres],
        sizes,
    )


def test_fit_is_independent_of_partitioning_and_releases_cache(spark):
    points_df = make_points_df(
        spark,
        np.random.default_rng(0).normal(size=(300, 2))
        + np.arange(300)[:, None] % 3 * 4,
    )
    single_partition_fit, multi_partition_fit = (
        fit_points(points_df.repartition(n), 2, 3, SeedRule.EXACT_K) for n in (1, 7)
    )
    assert single_partition_fit.signatures == multi_partition_fit.signatures
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize(
    "width, n_centroids, collected",
    [(3, 4, 10**6), (3, 40, 10**6), (20, 4, 10**6), (20, 4, 0)],
    ids=str,
)
def test_all_pass_strategies_produce_same_totals(
    spark, monkeypatch, width, n_centroids, collected
):
    monkeypatch.setattr(block_passes, "MAX_PARTIAL_TOTALS", collected)
    monkeypatch.setattr(training, "COORDINATES_PER_TASK", 100)
    rng = np.random.default_rng(1)
    points = rng.integers(0, 4, (400, width)).astype(float)
    coords = [rng.integers(0, 4, (n, width)).astype(float) for n in (n_centroids, 2)]
    ids = np.arange(400)
    parts_per_fit = [[0, 1], [1, 3, 9]]

    points_df = make_points_df(spark, points)
    with TrainingSet(
        points_df, width, part="id % 4", copies="id % 3 + 1", weight="id % 2 + 0.5"
    ) as training_set:
        totals_by_fit = training_set.tally(
            dict(enumerate(coords)), Metric.EUCLIDEAN, dict(enumerate(parts_per_fit))
        )
    for totals, centroids, parts in zip(totals_by_fit.values(), coords, parts_per_fit):
        labels, distances = brute.nearest(points, dict(enumerate(centroids)))
        counts = (
            (labels == np.arange(len(centroids))[:, None])
            * np.isin(ids % 4, parts)
            * (ids % 3 + 1)
        )
        weights = counts * (ids % 2 + 0.5)
        assert totals.sizes.tolist() == counts.sum(axis=1).tolist()
        assert totals.sums.tolist() == (weights @ points).tolist()
        assert totals.sse == pytest.approx(weights @ distances**2)


@pytest.mark.parametrize("width", [2, 20])
def test_frontier_scan_matches_full_scan_on_every_pass(spark, monkeypatch, width):
    monkeypatch.setattr(frontier, "MIN_COORDINATES", 0)
    scan_sizes, original_tally = [], TrainingSet.tally
    monkeypatch.setattr(
        TrainingSet,
        "tally",
        lambda self, *args: scan_sizes.append(self.size) or original_tally(self, *args),
    )
    # The centroids have nearly equal first coordinates, so their lexicographic order keeps changing.
    padding = ((0, 0), (0, width - 2))
    points = np.pad(np.random.default_rng(4).random((20_000, 2)) * [1, 6], padding)
    seed_sets = [
        np.pad(seeds, padding)
        for seeds in ([(0.4, 4.4), (0.5, 0.8), (0.6, 2.4)], [(0.5, 1.0), (0.6, 4.0)])
    ]

    with TrainingSet(
        make_points_df(spark, points), width, part="id % 2"
    ) as training_set:
        fits = [Fit.start(Centroids.ordered(seeds)) for seeds in seed_sets]
        states = list(iter_joint_passes(training_set, fits, parts=[[0, 1], [1]]))
    for fit_states, input_points, seeds in zip(
        zip(*states), (points, points[1::2]), seed_sets
    ):
        expected = brute.run_lloyd(input_points, list(map(tuple, seeds)))
        assert fit_states[-1].passes == len(expected)
        for fit, expected_pass in zip(fit_states, expected):
            assert fit.sizes.tolist() == [
                mask.sum() for _, mask in expected_pass.clusters()
            ]
            assert fit.cost == pytest.approx(
                (expected_pass.distances**2).sum(), rel=1e-12
            )
    assert np.median(scan_sizes) < len(points) / 4


@pytest.mark.parametrize("width", [2, 20])
def test_fit_recovers_from_cache_eviction_after_every_pass(spark, width):
    points = np.random.default_rng(2).random((60, width))
    seeds, costs = sorted(map(tuple, points[:2])), []
    with TrainingSet(make_points_df(spark, points), width) as training_set:
        for fit in passes(training_set, Fit.start(Centroids.ordered(seeds))):
            costs.append(fit.cost)
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
    assert costs == pytest.approx(
        [
            (expected_pass.distances**2).sum()
            for expected_pass in brute.run_lloyd(points, seeds)
        ]
    )


@pytest.mark.parametrize("odd", [None, [1.0], [1.0, None], [1.0, np.nan]], ids=str)
def test_fit_raises_on_invalid_feature_vector(spark, odd):
    with pytest.raises(Exception, match="features must be 2 finite numbers"):
        fit_points(
            create_local_df(spark, [([0.0, 0.0],), (odd,)], "features array<double>"),
            2,
            2,
        )


def test_fit_without_points_returns_no_centroids(spark):
    seeds = Centroids.numbered([[0.0], [5.0]])
    with TrainingSet(make_points_df(spark, [[1], [4]]), 1) as training_set:
        nonempty_fit, empty_fit = run_kmeans_jointly(
            training_set, [seeds, seeds], Rules(keep_ids=True), [[0], [1]]
        )
    assert (len(nonempty_fit.centroids), len(empty_fit.centroids)) == (2, 0)


def test_lowest_k_is_selected_when_clusters_are_identical(spark):
    points = [[0.0]] + [[0.1]] * 30 + [[9.1]] * 30 + [[9.3]]
    result_df = evaluate_k_values(
        make_points_df(spark, points), 1, [2, 3, 4, 99], max_passes=20
    )
    assert_rows_equal(
        result_df.select("k", "n_clusters", "best"),
        [(2, 2, True), (3, 2, False), (4, 2, False)],
    )


def test_clusters_of_identical_points_have_zero_cost_and_null_score(spark):
    result_df = evaluate_k_values(
        make_points_df(spark, [[0.1]] * 30 + [[9.1]] * 30), 1, [2], max_passes=20
    )
    assert_rows_equal(result_df, [(2, 2, 0.0, None, False)], tolerance=0)


def test_restarts_find_rare_points_in_skewed_data(spark):
    points = [[0.0, 0.0]] * 3000 + [[x, 1.0] for x in range(4)]
    best_fit, costs = fit_best_of_restarts(make_points_df(spark, points), "id", 2, k=6)
    assert sorted(best_fit.sizes) == [1, 1, 1, 1, 3000] and min(costs.values()) == 0


def test_sample_is_deterministic_and_close_to_requested_size(spark):
    points_df = make_points_df(spark, np.arange(20_000)[:, None])
    seeds = Centroids.numbered([[0.0]])
    first_fit, second_fit = (
        fit_on_sample(points_df.repartition(n), "id", seeds, 0.1, 100) for n in (2, 5)
    )
    assert first_fit.signatures == second_fit.signatures and first_fit.sizes[
        0
    ] == pytest.approx(2000, rel=0.1)


def test_saved_model_labels_rows_and_preserves_input_columns(spark, tmp_path):
    model = Model(("b", "a"), Centroids.numbered([[0.1 + 0.2, 0.0], [10.0, 1 / 3]]))
    save_model(spark, model, f"{tmp_path}/model")
    loaded_model = load_model(spark, f"{tmp_path}/model")
    assert loaded_model == model

    conflicting_schema = "centroid_id int, a double, b double, features string"
    df = create_local_df(
        spark, [(1, 4.0, 3.3, "x"), (2, None, 1.0, "y")], conflicting_schema
    )
    labelled_df = loaded_model.label(df)
    assert labelled_df.columns == [*df.columns, "cluster_id", "distance"]
    relabelled_df = loaded_model.label(labelled_df, "again", "how_far")
    assert_rows_equal(
        relabelled_df,
        [
            (1, 4.0, 3.3, "x", 0, 5.0, 0, 5.0),
            (2, None, 1.0, "y", None, None, None, None),
        ],
    )
    with pytest.raises(ValueError, match="already has cluster_id and distance"):
        loaded_model.label(labelled_df)
    with pytest.raises(ValueError, match="lacks these features of the model: b"):
        loaded_model.label(df.drop("b"))
