"""Check that approximation and training jobs stay within their stated error bounds of the brute-force reference."""

from __future__ import annotations

import json
from collections import Counter
from math import ceil, floor

import numpy as np
import pandas as pd
import pytest

from rankmeans.plans import fits, insight, labels, prediction, ranks, streams, wide
from rankmeans.sources.tables import load_centroid_set
from tests import brute_force as brute
from tests.support import assert_rows_equal, collect_rows, get_test_data_dir


def load_leading_points(data_dir):
    leading_fields = (line["fields"][:5] for line in brute.export_lines(data_dir))
    return np.array(
        [
            fields
            for fields in leading_fields
            if len(fields) == 5 and brute.finite(fields)
        ]
    ).reshape(-1, 5)


def cost(points, centroids, weights=1.0):
    return (weights * brute.nearest(points, centroids)[1] ** 2).sum()


def collect_vectors_by_key(pdf, key, column):
    """Group rows by ``key`` and collect ``column`` into one vector per group, ordered by ``dim``."""
    return {
        id_: tuple(group.sort_values("dim")[column]) for id_, group in pdf.groupby(key)
    }


def assert_sizes_and_costs(result, points, centroids):
    assignments, distances = brute.nearest(points, centroids)
    expected = [
        (
            id_,
            *dim_and_value,
            (assignments == id_).sum(),
            (distances[assignments == id_] ** 2).sum(),
        )
        for id_, centroid in centroids.items()
        for dim_and_value in enumerate(centroid)
    ]
    assert_rows_equal(result, expected)


def area_under_roc(risks, outcomes):
    risk_ranks = pd.Series(risks).rank().to_numpy()
    n_positive = outcomes.sum()
    return (risk_ranks[outcomes].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~outcomes).sum()
    )


def test_approx_vector_seeds(spark, data_dir):
    sorted_values = np.sort(brute.read_skill_points(data_dir)[1], axis=0)
    n = len(sorted_values)
    bucket_size = len(sorted_values) // 8
    rows = sorted(collect_rows(ranks.approx_vector_seeds(spark, data_dir)))
    n_seeds = (n - 1) // bucket_size if bucket_size else 0
    assert [row[:3] for row in rows] == [
        (i, dim, i * bucket_size + bucket_size // 2)
        for i in range(n_seeds)
        for dim in range(32)
    ]
    for _, dim, target_rank, seed in rows:
        assert (
            np.abs(np.flatnonzero(sorted_values[:, dim] == seed) - target_rank).min()
            <= n / 1000 + 1
        )
    assert all(earlier[3] <= later[3] for earlier, later in zip(rows, rows[32:]))


def test_approx_assign_codebook(spark, data_dir):
    (ids, points), codebook = brute.read_skill_points(data_dir), brute.centroid_set(
        data_dir, "skill_codebook"
    )
    result = (
        labels.approx_assign_codebook(spark, data_dir)
        .toPandas()
        .sort_values("employee_id")
    )
    assert result["employee_id"].tolist() == ids
    assigned_centroids = np.reshape(
        [codebook[id_] for id_ in result["centroid_id"]], (-1, 32)
    )
    distances = brute.euclidean(points, assigned_centroids)
    min_distances = brute.nearest(points, codebook)[1]
    assert result["distance"].tolist() == distances.tolist()
    assert (distances == min_distances).sum() >= 0.95 * len(ids)
    assert (distances**2 <= 1.05 * min_distances**2).all()


def test_approx_cluster_spread(spark, data_dir):
    points = load_leading_points(data_dir)
    assignments, distances = brute.nearest(points, brute.centroid_set(data_dir))
    rows = collect_rows(insight.approx_cluster_spread(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == Counter(assignments)
    for id_, n, n_distinct, *estimates in rows:
        assert n_distinct == pytest.approx(
            len(np.unique(points[assignments == id_], axis=0)), rel=0.02
        )
        sorted_distances = np.sort(distances[assignments == id_])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low, high = np.clip(
                [floor((quantile - 0.005) * n) - 1, ceil((quantile + 0.005) * n)],
                0,
                n - 1,
            )
            assert sorted_distances[low] <= estimate <= sorted_distances[high]


def test_weighted_point_summary(spark, data_dir):
    points = load_leading_points(data_dir)
    result = insight.weighted_point_summary(spark, data_dir).toPandas()
    summary = result[brute.MEASURES].to_numpy(float)
    weights = result["weight"].to_numpy()
    assert sorted(result["point_no"]) == list(
        range(min(2000, len(np.unique(points, axis=0))))
    )
    assert (weights > 0).all() and weights.sum() == len(points)
    for k in range(1, min(9, len(points))):
        assert (points.min(axis=0) <= summary).all() and (
            summary <= points.max(axis=0)
        ).all()
        centroids = brute.run_lloyd(
            summary, brute.compute_rank_seeds(summary, k, "exact_k")
        )[-1].means
        assert cost(summary, centroids, weights) == pytest.approx(
            cost(points, centroids), rel=0.1
        )


def test_sampled_kmeans(spark, data_dir):
    _, points = brute.staff(data_dir)
    result = fits.sampled_kmeans(spark, data_dir)
    centroids = collect_vectors_by_key(result.toPandas(), "centroid_id", "centroid")
    assert_sizes_and_costs(result, points, centroids)
    for baseline in brute.run_lloyd(points, brute.centroid_set(data_dir))[-1:]:
        assert cost(points, centroids) <= 1.05 * cost(points, baseline.means)


def test_kmeans_best_of_restarts(spark, data_dir, tmp_path):
    ids, points = brute.read_skill_points(data_dir)
    result = (
        wide.kmeans_best_of_restarts(spark, data_dir, f"{tmp_path}/out")
        .toPandas()
        .sort_values("employee_id")
    )
    assignments = result["cluster_id"].to_numpy()
    total_cost = (result["distance"] ** 2).sum()
    assert result["employee_id"].tolist() == ids
    assert sorted(set(assignments)) == list(
        range(min(12, len(np.unique(points, axis=0))))
    )

    means = {
        id_: tuple(points[assignments == id_].mean(axis=0)) for id_ in set(assignments)
    }
    assigned_means = np.reshape([means[id_] for id_ in assignments], (-1, 32))
    np.testing.assert_allclose(
        result["distance"], brute.euclidean(points, assigned_means), atol=1e-9
    )
    assert cost(points, means) >= 0.99 * total_cost
    for baseline in brute.run_lloyd(
        points, brute.compute_rank_seeds(points, 12, "exact_k")
    )[-1:]:
        assert total_cost <= 1.05 * cost(points, baseline.means)
        costs = json.loads((tmp_path / "out" / "costs.json").read_text())
        assert len(costs) >= 5 and total_cost <= min(costs.values()) * (1 + 1e-9)


def test_train_codebook(spark, data_dir, tmp_path):
    (_, points), initial = brute.read_skill_points(data_dir), brute.centroid_set(
        data_dir, "skill_codebook"
    )
    result = wide.train_codebook(spark, data_dir, f"{tmp_path}/centroid_sets.parquet")
    trained = collect_vectors_by_key(result.toPandas(), "code_no", "centroid")
    assert (
        list(trained)
        == sorted(set(brute.nearest(points, trained)[0]))
        == list(range(len(trained)))
    )
    assert len(trained) <= len(initial)
    assert_sizes_and_costs(result, points, trained)
    assert cost(points, trained) <= cost(points, initial)
    for next_iteration in brute.run_lloyd(points, trained, limit=1):
        assert (next_iteration.distances_to_means(points) ** 2).sum() >= 0.99 * cost(
            points, trained
        )
    assert list(
        map(tuple, load_centroid_set(spark, str(tmp_path), "skill_codebook").coords)
    ) == list(trained.values())


def test_soft_segments(spark, data_dir, tmp_path):
    rows, points = brute.staff(data_dir)
    result = prediction.soft_segments(spark, data_dir, f"{tmp_path}/out").toPandas()
    if not rows:
        assert result.empty
        return

    def m_step(responsibilities):
        means = np.array(
            [np.average(points, axis=0, weights=resp) for resp in responsibilities.T]
        )
        variances = [
            np.average((points - mean) ** 2, axis=0, weights=resp)
            for resp, mean in zip(responsibilities.T, means)
        ]
        return responsibilities.mean(axis=0), means, np.maximum(variances, 1e-4)

    def e_step(weights, means, variances):
        terms = (
            np.log(2 * np.pi * variances) + (points[:, None] - means) ** 2 / variances
        )
        log_probs = np.log(weights) - terms.sum(axis=2) / 2
        log_likelihoods = np.logaddexp.reduce(log_probs, axis=1)
        return log_likelihoods.mean(), np.exp(log_probs - log_likelihoods[:, None])

    columns = ("weight", "mean_value", "variance_value")
    weights, means, variances = (
        np.array(list(collect_vectors_by_key(result, "component_no", name).values()))
        for name in columns
    )
    assignments, _ = brute.nearest(points, brute.centroid_set(data_dir))
    one_hot = assignments[:, None] == np.unique(assignments)
    assert (
        len(weights) == one_hot.shape[1]
        and weights[:, 0].sum() == pytest.approx(1)
        and variances.min() >= 1e-4
    )

    log_likelihood, responsibilities = e_step(weights[:, 0], means, variances)
    assert log_likelihood >= e_step(*m_step(one_hot))[0] - 1e-9
    assert e_step(*m_step(responsibilities))[0] - log_likelihood < 0.01
    written = dict(collect_rows(spark.read.parquet(f"{tmp_path}/out")))
    np.testing.assert_allclose(
        [written[row["employee_id"]] for row in rows], responsibilities, atol=1e-9
    )


def test_attrition_risk_equals_training_set_rate(spark, data_dir):
    outcomes = {row["employee_id"]: row["resigned"] for row in brute.staff(data_dir)[0]}
    scores = collect_rows(prediction.attrition_risk_from_clusters(spark, data_dir))
    assert sorted(row[:2] for row in scores) == [
        (id_, id_ % 5 == 0) for id_ in sorted(outcomes)
    ]
    train_rows = [
        (cluster, outcomes[id_]) for id_, held_out, cluster, _ in scores if not held_out
    ]
    train_rows = [
        (cluster, outcome) for cluster, outcome in train_rows if outcome is not None
    ]
    for cluster, risk in {row[2:] for row in scores}:
        train_outcomes = [
            outcome for row_cluster, outcome in train_rows if row_cluster == cluster
        ] or [outcome for _, outcome in train_rows]
        assert 0 <= cluster < 16 and risk == (
            pytest.approx(np.mean(train_outcomes)) if train_outcomes else None
        )


def test_attrition_risk_meets_holdout_auc_threshold(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.01")
    outcomes = {
        row["employee_id"]: row["resigned"]
        for row in brute.read_rows(data_dir, "staff")
    }
    scores = collect_rows(
        prediction.attrition_risk_from_clusters(spark, data_dir, f"{tmp_path}/out")
    )
    holdout_rows = [
        (risk, outcomes[id_])
        for id_, held_out, _, risk in scores
        if held_out and outcomes[id_] is not None
    ]
    auc = area_under_roc(*map(np.array, zip(*holdout_rows)))
    assert len(holdout_rows) >= 500 and auc >= 0.8
    reported = json.loads((tmp_path / "out" / "validation.json").read_text())
    assert reported == {
        "area_under_roc": pytest.approx(auc),
        "n_held_out": len(holdout_rows),
    }


def test_stream_adaptive_clusters_accounts_for_every_review(spark, data_dir):
    history = streams.stream_adaptive_clusters(spark, data_dir).toPandas()
    assert not history.duplicated(["month_start", "centroid_id"]).any()
    monthly_counts = (
        history.groupby("month_start")
        .agg({"n_members": "sum", "n_strays": "first"})
        .sum(axis=1)
        .to_dict()
    )
    assert monthly_counts == Counter(
        row["entered_at"].date().replace(day=1)
        for row in brute.read_review_points(data_dir)[0]
    )
    assert (history["n_strays"] >= 0).all()
    for _, events in history.sort_values("month_start").groupby("centroid_id")["event"]:
        assert "opened" not in events.tolist()[1:] and not {"merged", "retired"} & set(
            events.tolist()[:-1]
        )
