"""Tests for the numerical stability of fitted scalers and projections."""

from __future__ import annotations

import numpy as np
import pytest

from rankmeans.operators import scaling
from rankmeans.operators.scaling import Projection, Scaler
from rankmeans.plans import fits, prediction
from tests import brute_force as brute
from tests import made_up
from tests.support import assert_rows_equal, make_points_df, collect_rows


@pytest.mark.parametrize("n_parts", [2, 7])
def test_constant_feature_has_zero_stddev_for_any_partitioning(spark, n_parts):
    constants = np.arange(1, 100) / 100
    scaler = Scaler.fit(
        make_points_df(spark, [constants] * 1_001).repartition(n_parts), len(constants)
    )
    assert not scaler.deviation.any() and (scaler.mean == constants).all()


@pytest.mark.parametrize(
    "job",
    [
        prediction.nearest_centroid_classifier,
        fits.kmeans_standardized,
        prediction.attrition_risk_from_clusters,
    ],
)
def test_results_with_constant_feature_are_independent_of_file_count(
    spark, tmp_path, job
):
    results = []
    for n_files in (1, 2, 7):
        made_up.write_tables(input_dir := tmp_path / str(n_files), n_files=1)
        staff_rows = [
            tuple((row | {"morale": 0.74}).values())
            for row in brute.read_rows(str(input_dir), "staff")
        ]
        made_up.write_table(input_dir, "staff", staff_rows, n_files)
        results.append(job(spark, str(input_dir)).toArrow())
    for result in results[1:]:
        assert_rows_equal(result, collect_rows(results[0]))


def test_minor_principal_components_stay_accurate_with_extreme_outlier(
    spark, monkeypatch
):
    monkeypatch.setattr(scaling, "FACTORS_PER_MERGE", 2)
    points = (
        np.random.default_rng(0).normal(size=(500, 32)) * np.linspace(3, 0.5, 32) ** 2
    )
    points[17] = 1e9
    axes = Projection.fit(make_points_df(spark, points).repartition(7), 32, 4).axes
    expected = np.linalg.svd(points - points.mean(axis=0), full_matrices=False).Vh[:4]
    assert np.abs(expected @ axes) == pytest.approx(np.eye(4), abs=1e-5)
