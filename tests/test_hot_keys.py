"""Test the code paths for large or skewed data, triggered here by lowering the size thresholds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankmeans import Metric, SeedRule
from rankmeans.frames import create_local_df
from rankmeans.operators.assign import assign_from_table
from rankmeans.operators.grouped import fit_groups, find_rejected_groups
from rankmeans.operators.optimal_tiers import compute_optimal_tiers
from rankmeans.operators.ordering import with_preceding_max, with_rank
from rankmeans.operators.pivot_search import assign_within_groups
from rankmeans.operators.selection import compute_order_statistics
from rankmeans.operators.skew import (
    MAX_BROADCAST_SETTING,
    has_hot_key,
    find_hot_keys,
    lookup_join,
    apply_bloom_filter,
)
from rankmeans.operators.summary import summarize_points
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    make_points_df,
    collect_rows,
)


@pytest.fixture
def lopsided(spark, many_tasks):
    """Return a skewed DataFrame in which key 0 has a third of the rows."""
    columns = (
        "id",
        "IF(id % 3 = 0, 0, id % 500) AS key",
        "pmod(hash(id), 50) + id div 99 AS x",
    )
    return spark.range(18_000).selectExpr(*columns)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, no_broadcasts, how):
    lookup_df = spark.range(0, 400).selectExpr("id AS key", "id * 2 AS twice")
    assert collect_rows(find_hot_keys(lopsided, ["key"])) == [(0, 3)]
    salted_df = lookup_join(lopsided, lookup_df, ["key"], how)
    assert_rows_equal(salted_df, collect_rows(lopsided.join(lookup_df, "key", how)))


def test_salted_join_splits_hot_key_and_preserves_columns_of_any_name_and_type(
    spark, lopsided, no_broadcasts
):
    edge_case_cols = (
        "1 AS `a.b`",
        "2 AS _SALT",
        "3 AS n_shares",
        "array(map(id, x)) AS maps",
        "parse_json('[1]') AS extras",
    )
    df = lopsided.selectExpr("*", *edge_case_cols)
    lookup_df = spark.range(1).selectExpr("id AS key", "4 AS _salt_")
    salted_df = lookup_join(df, lookup_df, ["key"])
    assert salted_df.columns == df.join(lookup_df, "key").columns
    assert_rows_equal(
        salted_df.groupBy("`a.b`", "_SALT", "n_shares", "_salt_").count(),
        [(1, 2, 3, 4, 6_024)],
    )
    assert (
        max(
            n
            for _, n in collect_rows(salted_df.groupBy(F.spark_partition_id()).count())
        )
        < 2_250
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(-10_000, 10_000)
    lookup_df = spark.range(-10_000, 10_000, 20)
    retained_ids = {
        id_
        for (id_,) in collect_rows(
            apply_bloom_filter(df, lookup_df, ["id"], n_words=128)
        )
    }
    assert retained_ids >= set(range(-10_000, 10_000, 20)) and len(retained_ids) < 2_400
    assert (
        apply_bloom_filter(
            df, lookup_df.selectExpr("int(id) AS id"), ["id"], n_words=128
        ).count()
        == 20_000
    )


def test_bloom_filtered_join_matches_plain_join(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_SETTING, "1024")
    df = session.range(3_000).selectExpr(
        "id", "nullif(id % 1000, 7) AS key", "'mine' AS _word"
    )
    lookup_df = session.range(0, 2_000, 7).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = lookup_join(df, lookup_df, ["key"])
    assert "bit_or" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, collect_rows(df.join(lookup_df, "key")))


def test_preceding_max_matches_window_function_with_hot_key(lopsided):
    assert has_hot_key(lopsided, ["key"]) and not has_hot_key(
        lopsided.filter("key > 0"), ["key"]
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = lopsided.withColumn("best", F.max("x").over(window))
    assert_rows_equal(
        with_preceding_max(lopsided, ["key"], ["id"], "x", "best"),
        collect_rows(expected_df),
    )


def test_rank_matches_window_function_with_hot_key(lopsided):
    window = Window.partitionBy("key")
    expected_df = lopsided.select(
        "*",
        F.row_number().over(window.orderBy("x", "id")) - 1,
        F.count("*").over(window),
    )
    assert_rows_equal(
        with_rank(lopsided, ["x", "id"], ["key"]), collect_rows(expected_df)
    )


def test_order_statistics_handle_numeric_edge_cases(spark):
    rng = np.random.default_rng(0)
    series = [
        rng.normal(size=500) * 10.0 ** rng.integers(-20, 25, 500),
        1e9 + rng.integers(0, 300, 500) * 2.0**-23,
        np.where(np.arange(500) % 3, rng.random(500), 0.5),
        np.array([0.0, -0.0, 5e-324, -5e-324, 1.7e308, -1.7e308]),
    ]
    rows = [
        (series_id, value, 1 + idx % 3)
        for series_id, values in enumerate(series)
        for idx, value in enumerate(values)
    ]
    values_df = create_local_df(spark, rows, "series int, value double, copies bigint")
    stats_by_series = compute_order_statistics(
        values_df, 5, lambda _, n: range(0, n, 1 + n // 40), budget=2000
    )
    assert list(stats_by_series) == [0, 1, 2, 3]
    for series_id, stats in stats_by_series.items():
        sorted_values = np.sort(
            np.repeat(series[series_id], 1 + np.arange(len(series[series_id])) % 3)
        )
        assert stats.values == {
            rank: sorted_values[rank]
            for rank in range(0, len(sorted_values), 1 + len(sorted_values) // 40)
        }


@pytest.mark.parametrize(
    "values",
    [
        pytest.param(np.random.default_rng(1).random(150), id="even"),
        pytest.param(
            1e9 + np.random.default_rng(2).integers(0, 999, 150), id="far from zero"
        ),
        pytest.param(
            np.append(np.random.default_rng(3).normal(size=150), 1e15), id="outlier"
        ),
        pytest.param(np.arange(100.0), id="equally good cuts"),
        pytest.param(np.array([1.0, 1.0, 1.0 + 1e-12]), id="two values"),
    ],
)
def test_optimal_tiers_match_brute_force_with_coarse_bins(spark, values):
    df = create_local_df(spark, zip(values), "value double")
    assert_rows_equal(
        compute_optimal_tiers(df, "value", budget=24), brute.optimal_tier_rows(values)
    )


@pytest.mark.parametrize("width, metric", [(3, Metric.EUCLIDEAN), (1, Metric.FLOAT32)])
def test_pivot_search_is_exact_for_groups_with_many_centroids(spark, width, metric):
    rng = np.random.default_rng(5)
    if metric is Metric.EUCLIDEAN:
        points, coords, distance_fn = (
            *(rng.integers(0, 8, (n, 3)).astype(float) for n in (600, 200)),
            brute.euclidean,
        )
    else:
        # For distant points, float32 rounding makes neighbouring centroids equidistant.
        points = np.float32(
            rng.normal(size=(600, 1)) * 10.0 ** rng.integers(0, 9, (600, 1))
        ).astype(float)
        coords, distance_fn = (
            np.float32(rng.random((200, 1))).astype(float),
            brute.float32_gap,
        )
    points_df = make_points_df(spark, points).withColumn("key", F.expr("id % 3"))
    centroids_df = make_points_df(spark, coords).toDF("centroid_id", "coords")
    centroids_df = centroids_df.withColumn("key", F.expr("bigint(centroid_id < 4)"))

    expected = []
    for key, centroid_ids in enumerate([range(4, 200), range(4)]):
        expected += zip(
            range(key, 600, 3),
            *brute.nearest(
                points[key::3], {id_: coords[id_] for id_ in centroid_ids}, distance_fn
            ),
        )
    result_df = assign_within_groups(
        points_df, centroids_df, ["key"], ["id"], width, metric, pivots_per_cell=8
    )
    assert_rows_equal(
        result_df.select("id", "centroid_id", "distance"), expected, tolerance=0
    )


def test_oversized_centroid_table_is_joined_instead_of_collected(spark):
    points, coords = (np.random.default_rng(n).random((n, 20)) for n in (50, 70))
    centroids_df = make_points_df(spark, coords).toDF("centroid_id", "coords")
    result_df = assign_from_table(
        make_points_df(spark, points), centroids_df, 20, ["id"], max_coordinates=100
    )
    assert_rows_equal(
        result_df.drop("features"),
        zip(range(50), *brute.nearest(points, dict(enumerate(coords)))),
        tolerance=0,
    )


def test_distributed_fit_of_large_groups_matches_single_task_fit(spark):
    rng = np.random.default_rng(6)
    # (number of points, number of dimensions, k) for each group.
    group_specs = {
        "a": (90, 2, 3),
        "b": (61, 2, 2),
        "c": (70, 2, 3),
        "d": (40, 3, 3),
        "few": (7, 2, 3),
        "no k": (80, 2, 0),
    }
    rows = [
        (key, k, id_, 1 + id_ % 2, rng.integers(0, 5, width) + id_ % 3 * 20.0)
        for key, (n, width, k) in group_specs.items()
        for id_ in range(n)
    ]
    points_df = create_local_df(
        spark, rows, "key string, k int, id bigint, copies int, features array<double>"
    )
    single_task_fit = fit_groups(points_df, "key", "id", SeedRule.FROM_BOTTOM)
    distributed_fit = fit_groups(
        points_df,
        "key",
        "id",
        SeedRule.FROM_BOTTOM,
        max_coordinates_in_task=100,
        groups_per_wave=2,
    )
    assert_rows_equal(distributed_fit.clusters, collect_rows(single_task_fit.clusters))
    assert {
        row[0] for row in collect_rows(distributed_fit.clusters)
    } == group_specs.keys() - {"no k"}

    expected_groups_df = create_local_df(
        spark, [("a", 3), ("absent", 3)], "key string, k int"
    )
    rejected_df = find_rejected_groups(
        distributed_fit.sizes, expected_groups_df, "key", SeedRule.FROM_BOTTOM
    )
    assert_rows_equal(
        rejected_df,
        [("no k", 0, 120, "k_too_small"), ("absent", 3, 0, "too_few_points")],
    )


def test_summary_preserves_single_outlier_through_tree_aggregation(spark):
    points = np.random.default_rng(7).normal(size=(30_000, 2))
    points[::3], points[1] = 0.5, 1e6
    _, means, weights = map(
        np.array,
        zip(
            *collect_rows(
                summarize_points(
                    make_points_df(spark, points).repartition(9), 2, 300, 3
                )
            )
        ),
    )
    assert (
        len(means) == 300
        and weights.sum() == len(points)
        and [1e6, 1e6] in means.tolist()
    )
    centroids = brute.run_lloyd(means, [(1e6, 1e6), *map(tuple, points[2:9])])[-1].means
    true_cost = (brute.nearest(points, centroids)[1] ** 2).sum()
    assert weights @ brute.nearest(means, centroids)[1] ** 2 == pytest.approx(
        true_cost, rel=0.1
    )
