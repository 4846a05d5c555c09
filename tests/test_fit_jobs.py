"""Test iterative jobs with deterministic results against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import date
from math import dist

import numpy as np

from rankmeans.plans import fits, insight, quality, streams, upkeep, wide
from rankmeans.sources.tables import read_table
from tests import brute_force as brute
from tests.support import assert_rows_equal


def load_pay_points(data_dir):
    return brute.column_points(brute.read_rows(data_dir, "staff"), ["pay"])[1]


def build_centroid_movement_rows(initial_centroids, last_pass):
    return [
        (id_, dim, initial_centroids[id_][dim], value, (last_pass.labels == id_).sum())
        for id_, centroid in last_pass.means.items()
        for dim, value in enumerate(centroid)
    ]


def test_customer_balance_tiers(spark, data_dir):
    _, balances = brute.column_points(
        brute.read_rows(data_dir, "customer"), ["c_acctbal"]
    )
    assert_rows_equal(
        fits.customer_balance_tiers(spark, data_dir), brute.tier_rows(balances)
    )


def test_scalar_convergence_trace(spark, data_dir):
    values = load_pay_points(data_dir)
    passes = brute.run_lloyd(values, brute.compute_rank_seeds(values, 3, "from_top"))
    expected = [
        (pass_no, cluster_id, centroid[0], mask.sum(), pass_no == len(passes))
        for pass_no, pass_result in enumerate(passes, 1)
        for cluster_id, (centroid, mask) in enumerate(pass_result.clusters())
    ]
    assert_rows_equal(fits.scalar_convergence_trace(spark, data_dir), expected)


def test_vector_convergence_trace(spark, data_dir):
    _, points = brute.staff(data_dir)
    passes = brute.run_lloyd(points, brute.compute_rank_seeds(points, 3))
    expected = []
    for pass_no, pass_result in enumerate(passes, 1):
        sizes = Counter(pass_result.labels).values()
        cost = (pass_result.distances**2).sum()
        expected.append(
            (pass_no, len(sizes), min(sizes), max(sizes), cost, pass_no == len(passes))
        )
    assert_rows_equal(fits.vector_convergence_trace(spark, data_dir), expected)


def test_compare_seeding_rules(spark, data_dir):
    values, expected = load_pay_points(data_dir), []
    for rule in ("from_top", "from_bottom", "exact_k"):
        if passes := brute.run_lloyd(
            values, seeds := brute.compute_rank_seeds(values, 3, rule)
        ):
            expected.append(
                (
                    rule,
                    len(seeds),
                    len(passes[-1].means),
                    len(passes),
                    (passes[-1].distances ** 2).sum(),
                )
            )
    assert_rows_equal(fits.compare_seeding_rules(spark, data_dir), expected)


def test_kmeans_warm_start(spark, data_dir):
    initial_centroids = brute.centroid_set(data_dir)
    passes = brute.run_lloyd(brute.staff(data_dir)[1], initial_centroids)
    expected = [
        (*row, len(passes))
        for last in passes[-1:]
        for row in build_centroid_movement_rows(initial_centroids, last)
    ]
    assert_rows_equal(fits.kmeans_warm_start(spark, data_dir), expected)


def test_kmeans_early_stop(spark, data_dir):
    columns = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    _, points = brute.column_points(brute.read_rows(data_dir, "lineitem"), columns)
    expected = []
    for pass_no, pass_result in enumerate(
        brute.run_lloyd(points, brute.compute_rank_seeds(points, 3), limit=20), 1
    ):
        converged = all(
            dist(centroid, pass_result.before[id_]) <= 10
            for id_, centroid in pass_result.means.items()
        )
        expected = [
            (*row, pass_no, converged)
            for row in brute.coordinate_rows(pass_result.clusters())
        ]
        if converged:
            break
    assert_rows_equal(fits.kmeans_early_stop(spark, data_dir), expected)


def test_kmeans_standardized(spark, data_dir):
    _, points = brute.staff(data_dir)
    scaled = (
        (points - points.mean(axis=0)) / points.std(axis=0)
        if len(points) > 2
        else points
    )
    clusters = [(points[mask].mean(axis=0), mask) for _, mask in brute.fit(scaled)]
    assert_rows_equal(
        fits.kmeans_standardized(spark, data_dir), brute.coordinate_rows(clusters)
    )


def test_kmeans_weighted(spark, data_dir):
    _, columns = brute.column_points(
        brute.read_rows(data_dir, "staff"), [*brute.MEASURES, "fte"]
    )
    points = columns[columns[:, 5] > 0, :5]
    weights = columns[columns[:, 5] > 0, 5]
    clusters = brute.fit(
        points,
        centre=lambda mask: np.average(points[mask], axis=0, weights=weights[mask]),
    )
    expected = [
        (id_, *rest, weights[clusters[id_][1]].sum())
        for id_, *rest in brute.coordinate_rows(clusters)
    ]
    assert_rows_equal(fits.kmeans_weighted(spark, data_dir), expected)


def test_kmedians(spark, data_dir):
    (_, points), seeds = brute.staff(data_dir), brute.centroid_set(data_dir)

    def median(mask):
        return np.sort(points[mask], axis=0)[mask.sum() // 2]

    passes = brute.run_lloyd(points, seeds, brute.manhattan, median, limit=50)
    expected = [
        (id_, dim, *rest)
        for last in passes[-1:]
        for id_, dim, _, *rest in build_centroid_movement_rows(seeds, last)
    ]
    assert_rows_equal(fits.kmedians(spark, data_dir), expected, tolerance=0)


def test_resumable_wide_kmeans(spark, data_dir):
    _, points = brute.read_skill_points(data_dir)
    passes = brute.run_lloyd(points, brute.compute_rank_seeds(points, 8))
    expected = [
        (*row, len(passes))
        for last in passes[-1:]
        for row in brute.coordinate_rows(last.clusters())
    ]
    assert_rows_equal(wide.resumable_wide_kmeans(spark, data_dir), expected)


def test_kmeans_farthest_first(spark, data_dir):
    ids, points = brute.array_points(
        brute.read_rows(data_dir, "embeddings"), "vec_id", "embedding", 64
    )
    seeds = {}
    while len(seeds) < 10 and (distances := brute.nearest(points, seeds)[1]).any():
        seeds[len(seeds)] = tuple(points[distances.argmax()])
    passes = brute.run_lloyd(points, seeds, limit=20)
    expected = [
        row
        for last in passes[-1:]
        for row in zip(ids, last.labels, last.distances_to_means(points))
    ]
    assert_rows_equal(wide.kmeans_farthest_first(spark, data_dir), expected)


def test_bisecting_kmeans(spark, data_dir):
    ids, points = brute.read_skill_points(data_dir)

    def build_leaf_paths(indices, path):
        if len(path) == 3:
            return [(ids[idx], *path) for idx in indices]
        children = [
            indices[mask] for _, mask in brute.fit(points[indices], 2, "exact_k")
        ] or [indices]
        return [
            leaf
            for child_idx, child in enumerate(children)
            for leaf in build_leaf_paths(child, (*path, child_idx))
        ]

    assert_rows_equal(
        wide.bisecting_kmeans(spark, data_dir),
        build_leaf_paths(np.arange(len(ids)), ()),
    )


def test_reduced_kmeans(spark, data_dir):
    ids, points = brute.read_skill_points(data_dir)
    if len(points) >= 8:
        centred = points - points.mean(axis=0)
        axes = [
            axis * np.sign(max(axis, key=abs))
            for axis in np.linalg.svd(centred, full_matrices=False).Vh[:4]
        ]
        points = centred @ np.transpose(axes)
    expected = [
        (id_, *label)
        for id_, label in zip(ids, brute.assign_labels(points, brute.fit(points, 8)))
    ]
    assert_rows_equal(wide.reduced_kmeans(spark, data_dir), expected)


def test_choose_k(spark, data_dir):
    _, points = brute.staff(data_dir)
    results = []
    for k in range(2, min(9, len(points))):
        last = brute.run_lloyd(
            points, brute.compute_rank_seeds(points, k, "exact_k"), limit=20
        )[-1]
        n_clusters = len(last.means)
        sse = (last.distances_to_means(points) ** 2).sum()
        between_ss = points.var(axis=0).sum() * len(points) - sse
        results.append(
            (
                k,
                n_clusters,
                sse,
                (
                    between_ss / (n_clusters - 1) / (sse / (len(points) - n_clusters))
                    if n_clusters > 1 and sse
                    else None
                ),
            )
        )
    best = max((row for row in results if row[3]), key=lambda row: row[3], default=None)
    assert_rows_equal(
        quality.choose_k(spark, data_dir), [(*row, row == best) for row in results]
    )


def test_cluster_stability(spark, data_dir):
    rows, points = brute.staff(data_dir)
    ids = np.array([row["employee_id"] for row in rows])
    refits = (
        brute.run_lloyd(points[ids % 5 != fold], brute.centroid_set(data_dir))
        for fold in range(5)
    )
    labels_per_point = zip(
        *(brute.nearest(points, passes[-1].means)[0] for passes in refits if passes)
    )
    expected = []
    for id_, votes in zip(ids, map(Counter, labels_per_point)):
        n_votes, majority_label = max((n, label) for label, n in votes.items())
        expected.append((id_, majority_label, n_votes, len(votes)))
    assert_rows_equal(quality.cluster_stability(spark, data_dir), expected)


def test_cluster_silhouette(spark, data_dir):
    _, points = brute.staff(data_dir)
    labels, _ = brute.nearest(points, brute.centroid_set(data_dir))
    clusters = {label: points[labels == label] for label in set(labels)}

    def silhouette(point, point_label):
        totals = {
            label: ((members - point) ** 2).sum() for label, members in clusters.items()
        }
        if len(clusters[point_label]) == 1:
            return 0.0
        intra_dist = totals[point_label] / (len(clusters[point_label]) - 1)
        inter_dist = min(
            total / len(clusters[label])
            for label, total in totals.items()
            if label != point_label
        )
        return (inter_dist - intra_dist) / max(intra_dist, inter_dist)

    expected = [
        (label, len(members), None, None) for label, members in clusters.items()
    ]
    if len(clusters) > 1:
        scores = np.array(list(map(silhouette, points, labels)))
        expected = [
            (label, len(members), scores[labels == label].mean(), scores.mean())
            for label, members in clusters.items()
        ]
    assert_rows_equal(quality.cluster_silhouette(spark, data_dir), expected)


def test_scalar_vector_agreement(spark, data_dir):
    _, points = brute.staff(data_dir)
    vector_clusters = brute.fit(points)
    expected = [
        (
            scalar_id,
            vector_id,
            (scalar_mask & vector_mask).sum(),
            (scalar_mask & vector_mask).sum() / scalar_mask.sum(),
        )
        for scalar_id, (_, scalar_mask) in enumerate(
            brute.fit(points[:, 1:2], rule="from_top")
        )
        for vector_id, (_, vector_mask) in enumerate(vector_clusters)
        if (scalar_mask & vector_mask).any()
    ]
    assert_rows_equal(quality.scalar_vector_agreement(spark, data_dir), expected)


def test_cluster_profile(spark, data_dir):
    _, points = brute.staff(data_dir)
    expected = [
        (
            cluster_id,
            dim,
            len(values),
            values.mean(),
            values.std(),
            values[0],
            values[len(values) // 2],
            values[-1],
            points[:, dim].mean(),
        )
        for cluster_id, (_, mask) in enumerate(brute.fit(points))
        for dim, values in enumerate(np.sort(points[mask], axis=0).T)
    ]
    assert_rows_equal(insight.cluster_profile(spark, data_dir), expected)


def test_label_staff_segments(spark, data_dir, tmp_path):
    rows, points = brute.staff(data_dir)
    clusters = brute.fit(points)
    labels = {
        row["employee_id"]: label
        for row, label in zip(rows, brute.assign_labels(points, clusters))
    }
    employee_ids = [row["employee_id"] for row in brute.read_rows(data_dir, "staff")]
    result_df = upkeep.label_staff_segments(spark, data_dir, f"{tmp_path}/out")
    assert_rows_equal(
        result_df, [(id_, *labels.get(id_, (None, None))) for id_ in employee_ids]
    )

    source_df = read_table(spark, data_dir, "staff")
    written_df = spark.read.schema(source_df.schema).parquet(f"{tmp_path}/out/staff")
    assert source_df.exceptAll(written_df.select(source_df.columns)).isEmpty()
    sizes_df = spark.read.parquet(f"{tmp_path}/out/clusters").select(
        "cluster_id", "n_members"
    )
    assert_rows_equal(
        sizes_df,
        [(cluster_id, mask.sum()) for cluster_id, (_, mask) in enumerate(clusters)],
    )
    assert all(
        (tmp_path / "out" / "staff" / f"cluster_id={cluster_id}").is_dir()
        for cluster_id in range(len(clusters))
    )


def test_fit_save_score(spark, data_dir):
    reviews, points = brute.read_review_points(data_dir)
    labels = brute.assign_labels(points, brute.fit(brute.staff(data_dir)[1]))
    expected = [(row["review_id"], *label) for row, label in zip(reviews, labels)]
    assert_rows_equal(upkeep.fit_save_score(spark, data_dir), expected)


def test_quarterly_refit(spark, data_dir):
    reviews, points = brute.read_review_points(data_dir)
    timestamps = (row["entered_at"] for row in reviews)
    quarters = np.array(
        [date(ts.year, (ts.month - 1) // 3 * 3 + 1, 1) for ts in timestamps]
    )
    initial_centroids, expected = brute.centroid_set(data_dir), []
    for quarter in sorted(set(quarters)):
        last = brute.run_lloyd(points[quarters == quarter], initial_centroids)[-1]
        expected += [
            (quarter, *row)
            for row in build_centroid_movement_rows(initial_centroids, last)
        ]
        initial_centroids = last.means
    assert_rows_equal(upkeep.quarterly_refit(spark, data_dir), expected)


def test_stream_online_kmeans(spark, data_dir):
    reviews, points = brute.read_review_points(data_dir)
    months = np.array([f"{row['entered_at']:%Y-%m}" for row in reviews])
    centroids = brute.centroid_set(data_dir)
    weights = dict.fromkeys(centroids, 0.0)
    for month in sorted(set(months)):
        weights = {id_: weight / 2 for id_, weight in weights.items()}
        labels, _ = brute.nearest(points[months == month], centroids)
        for id_ in set(labels):
            assigned_points = points[months == month][labels == id_]
            weighted_sum = weights[id_] * np.array(
                centroids[id_]
            ) + assigned_points.sum(axis=0)
            weights[id_] += len(assigned_points)
            centroids[id_] = weighted_sum / weights[id_]
    expected = [
        (id_, *coord, weights[id_])
        for id_, centroid in centroids.items()
        for coord in enumerate(centroid)
    ]
    assert_rows_equal(streams.stream_online_kmeans(spark, data_dir), expected)
