"""Test cluster merging, refits of saved groupings, threshold rules and peer groups against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from rankmeans import Metric, assign
from rankmeans.frames import create_local_df
from rankmeans.operators.consolidation import compute_ward_merges
from rankmeans.operators.explanation import label_by_rules
from rankmeans.operators.peer_groups import assign_peer_groups
from rankmeans.operators.saved_fits import fit_groupings
from rankmeans.plans import groups, insight, wide
from rankmeans.sources.tables import load_centroid_set, read_staff_points
from tests import brute_force as brute
from tests.support import assert_rows_equal, collect_rows


def test_consolidate_clusters(spark, data_dir, tmp_path):
    employee_ids, points = brute.read_skill_points(data_dir)
    original_labels = labels = coarse_labels = brute.nearest(
        points, brute.centroid_set(data_dir, "skill_codebook")
    )[0]
    expected = []
    while len(ids := np.unique(labels)) > 1:
        cluster_indices = ids.searchsorted(labels)
        sizes = np.bincount(cluster_indices)
        means = (
            np.transpose([np.bincount(cluster_indices, column) for column in points.T])
            / sizes[:, None]
        )
        high, low = np.tril_indices(len(ids), -1)
        merge_costs = ((means[high] - means[low]) ** 2).sum(axis=1) / (
            1 / sizes[high] + 1 / sizes[low]
        )
        target_id, source_id = (
            ids[side[np.flatnonzero(merge_costs == merge_costs.min())[-1]]]
            for side in (high, low)
        )
        labels = np.where(labels == source_id, target_id, labels)
        coarse_labels = labels if len(ids) > 12 else coarse_labels
        sse = ((points - means[cluster_indices]) ** 2).sum() + merge_costs.min()
        expected.append(
            (
                len(expected) + 1,
                target_id,
                source_id,
                (labels == target_id).sum(),
                len(ids) - 1,
                sse,
            )
        )
    assert_rows_equal(
        wide.consolidate_clusters(spark, data_dir, f"{tmp_path}/out"), expected
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "out"),
        zip(employee_ids, original_labels, coarse_labels),
    )


def test_ward_merges_break_ties_by_highest_ids(spark):
    rows = [(1, [0.0]), (2, [4.0]), (3, [2.0]), (0, [6.0])]
    labelled_df = create_local_df(
        spark, rows, "centroid_id long, features array<double>"
    )
    assert [merge[1:3] for merge in compute_ward_merges(labelled_df, 1)] == [
        (3, 2),
        (3, 1),
        (3, 0),
    ]


def parse_saved_points(job, line):
    if job == "scalar":
        return [[value] for value in brute.parse_line(line, np.float32)]
    well_formed = line.startswith('"(') and line.endswith(')"') and " " not in line
    tuples = line[2:-2].split(')","(') if well_formed else []
    return [
        (
            brute.parse_line(item)
            if item.count(",") == 4 and not item.endswith(",")
            else None
        )
        for item in tuples
    ]


def test_distributed_fit_of_large_grouping_matches_single_task_fit(spark):
    values = np.random.default_rng(0).integers(0, 20, 24) / 10
    rows = [
        (i, i // 4, centroid, values[i::8].tolist())
        for i, centroid in enumerate([0.1, 0.4, 0.4, 9, 0.5, 1])
    ]
    lines_df = create_local_df(
        spark, rows, "line_id long, draft int, centroid float, members array<float>"
    )
    single_task_df = fit_groupings(lines_df, ["draft"], 1, Metric.FLOAT32)
    assert_rows_equal(
        fit_groupings(lines_df, ["draft"], 1, Metric.FLOAT32, max_terms_in_task=0),
        collect_rows(single_task_df),
    )


def test_nested_output_groups_members_by_line_and_centroid(spark):
    rows = [(1, 0, 0.0, [1.0, 9.0, 3.0]), (2, 0, 10.0, [11.0])]
    lines_df = create_local_df(
        spark, rows, "line_id long, draft int, centroid float, members array<float>"
    )
    nested_df = fit_groupings(lines_df, ["draft"], 1, nested=True)
    expected = [
        (1, 1, [0, 2], [[1.0], [3.0]]),
        (1, 2, [1], [[9.0]]),
        (2, 2, [0], [[11.0]]),
    ]
    assert_rows_equal(
        nested_df.select("line_id", "centroid_id", "member_nos", "members"), expected
    )
    flat_df = fit_groupings(lines_df, ["draft"], 1).select(
        "line_id", "centroid_id", "member_no", "features"
    )
    assert_rows_equal(
        flat_df,
        [
            (*ids, *member)
            for *ids, positions, members in expected
            for member in zip(positions, members)
        ],
    )


def count_correct_with_exact_splits(points, labels, depth):
    one_hot = labels[:, None] == np.unique(labels)
    splits = []
    for dim, column in enumerate(points.T if depth and one_hot.shape[1] > 1 else []):
        for threshold in np.unique(column)[:-1]:
            sides = one_hot[column <= threshold], one_hot[column > threshold]
            splits.append(
                (
                    -sum((side.sum(axis=0) ** 2).sum() / len(side) for side in sides),
                    dim,
                    threshold,
                )
            )
    if not splits:
        return one_hot.sum(axis=0).max(initial=0)
    _, dim, threshold = min(splits)
    left_mask = points[:, dim] <= threshold
    return sum(
        count_correct_with_exact_splits(points[mask], labels[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )


def test_explain_clusters_by_rules(spark, data_dir, tmp_path):
    _, points = brute.staff(data_dir)
    labels = brute.nearest(points, brute.centroid_set(data_dir))[0]
    rules = (
        insight.explain_clusters_by_rules(spark, data_dir, f"{tmp_path}/out")
        .toPandas()
        .sort_values("dim")
    )
    test_points = np.vstack(
        [points, np.random.default_rng(0).normal(100, 200, (2_000, 5))]
    )
    match_counts = np.zeros(len(test_points))
    n_correct = 0
    for expected_rule_no, (rule_no, rule) in enumerate(rules.groupby("rule_no")):
        in_bounds = (
            ~(test_points <= rule.low_bound.to_numpy())
            & ~(test_points > rule.high_bound.to_numpy())
        ).all(axis=1)
        covered_labels = labels[in_bounds[: len(points)]].tolist()
        majority = max(
            (covered_labels.count(label), label) for label in set(covered_labels)
        )
        assert set(zip(rule.n_covered, rule.n_correct, rule.centroid_id)) == {
            (len(covered_labels), *majority)
        }
        assert expected_rule_no == rule_no < 16
        match_counts = match_counts + in_bounds
        n_correct = n_correct + majority[0]
    assert (match_counts == bool(len(points))).all()
    assert n_correct >= count_correct_with_exact_splits(
        points, labels, 4
    ) - 0.005 * len(points)

    labelled_df = assign(
        read_staff_points(spark, data_dir),
        load_centroid_set(spark, data_dir, "personas"),
    )
    predicted_label = label_by_rules(spark.read.parquet(f"{tmp_path}/out"))
    assert (
        labelled_df.where(predicted_label == labelled_df.centroid_id).count()
        == n_correct
    )


def bisect_recursively(members):
    if len(members) < 10:
        return [members]
    dim = np.ptp([point for _, point in members], axis=0).argmax()
    members, split_idx = (
        sorted(members, key=lambda member: (member[1][dim], member[0])),
        len(members) // 10 * 5,
    )
    return bisect_recursively(members[:split_idx]) + bisect_recursively(
        members[split_idx:]
    )


def test_small_peer_groups(spark, data_dir, tmp_path):
    by_employer, expected = {
        row["employer_id"]: [] for row in brute.read_rows(data_dir, "staff")
    }, []
    for row, point in zip(*brute.staff(data_dir)):
        by_employer[row["employer_id"]].append((row["employee_id"], point))
    for employer, members in by_employer.items():
        for group_id, group in enumerate(
            bisect_recursively(members) if len(members) >= 5 else []
        ):
            mean = np.mean([point for _, point in group], axis=0)
            expected += [
                (employee, employer, group_id, len(group), *mean)
                for employee, _ in group
            ]
    assert_rows_equal(
        groups.small_peer_groups(spark, data_dir, f"{tmp_path}/out"), expected
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "out/groups"), {row[1:] for row in expected}
    )
    too_small = [
        (employer, len(members))
        for employer, members in by_employer.items()
        if len(members) < 5
    ]
    assert_rows_equal(pq.read_table(tmp_path / "out/too_small"), too_small)


@pytest.mark.usefixtures("many_tasks")
def test_distributed_peer_groups_match_single_task_result(spark):
    features = "array(id % 7 + 0D, id % 11 + 0D) AS features"
    points_df = spark.range(300).selectExpr(
        "id", "greatest(id div 70, 2) AS key", features
    )
    single_task_rows = collect_rows(assign_peer_groups(points_df, "key", "id", 2, 5))
    assert_rows_equal(
        assign_peer_groups(points_df, "key", "id", 2, 5, max_points_in_task=60),
        single_task_rows,
    )
