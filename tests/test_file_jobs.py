"""Check the jobs on raw export lines against the brute-force reference and their own output files."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from rankmeans.plans import files, fits, groups
from rankmeans.sources import cluster_files, long_lines
from tests import brute_force as brute
from tests.support import assert_rows_equal, collect_rows, read_text_lines


@pytest.fixture(autouse=True)
def small_fragments(monkeypatch):
    """Lower the size thresholds so that small test clusters exercise the large-cluster code path."""
    monkeypatch.setattr(long_lines, "ITEMS_PER_FRAGMENT", 25)
    monkeypatch.setattr(cluster_files, "MAX_MEMBERS_IN_TASK", 20)


def read_scalar_clusters(directory):
    parsed_lines = (
        np.float32(line.split(",")).tolist() for line in read_text_lines(directory)
    )
    return sorted((centroid, sorted(members)) for centroid, *members in parsed_lines)


def read_vector_clusters(directory):
    lines = read_text_lines(directory)
    assert all(line.startswith('"(') and line.endswith(')"') for line in lines)
    parsed_lines = (
        [brute.parse_line(item) for item in line[2:-2].split(')","(')] for line in lines
    )
    return sorted((centroid, sorted(members)) for centroid, *members in parsed_lines)


def assert_scalar_output(output_dir, data_dir):
    lines = brute.export_lines(data_dir, np.float32)
    values = brute.field_points(lines, 1)
    clusters = brute.fit(values, rule="from_top", distance=brute.float32_gap)
    expected = [(centroid[0], sorted(values[mask, 0])) for centroid, mask in clusters]
    assert read_scalar_clusters(output_dir / "clusters") == expected
    rejected = pq.read_table(output_dir / "rejected")["line"].to_pylist()
    assert sorted(rejected) == sorted(
        line["line"] for line in lines if not brute.finite(line["fields"][1:2])
    )
    return values, clusters


def assert_vector_output(output_dir, data_dir):
    lines = brute.export_lines(data_dir)
    valid_lines, points = brute.line_points(lines)
    clusters = brute.fit(points)
    for (centroid, members), (expected_centroid, mask) in zip(
        read_vector_clusters(output_dir / "clusters"), clusters, strict=True
    ):
        assert centroid == pytest.approx(expected_centroid)
        assert members == sorted(
            line["fields"] for line, is_member in zip(valid_lines, mask) if is_member
        )
    assert pq.read_table(output_dir / "rejected").num_rows == len(lines) - len(
        valid_lines
    )
    return clusters


def group_by_key(lines, key):
    by_key = defaultdict(list)
    for line in lines:
        by_key[line[key]].append(line)
    return by_key


def test_scalar_kmeans_file(spark, data_dir, tmp_path):
    result = files.scalar_kmeans_file(spark, data_dir, str(tmp_path / "out"))
    values, _ = assert_scalar_output(tmp_path / "out", data_dir)
    assert_rows_equal(result, brute.tier_rows(values, distance=brute.float32_gap))


def test_vector_kmeans_file(spark, data_dir, tmp_path):
    result = files.vector_kmeans_file(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        result, brute.coordinate_rows(assert_vector_output(tmp_path / "out", data_dir))
    )


def test_cluster_file(spark, data_dir, tmp_path):
    result = files.cluster_file(spark, data_dir, str(tmp_path / "out"))
    _, scalar_clusters = assert_scalar_output(tmp_path / "out" / "scalar", data_dir)
    clusters_by_job = {
        "scalar": scalar_clusters,
        "vector": assert_vector_output(tmp_path / "out" / "vector", data_dir),
    }
    assert_rows_equal(
        result,
        [
            (job, *row)
            for job, clusters in clusters_by_job.items()
            for row in brute.coordinate_rows(clusters)
        ],
    )


@pytest.mark.parametrize(
    "job", [files.export_scalar_clusters, files.export_vector_clusters]
)
def test_export_writes_one_complete_line_per_cluster_regardless_of_size(
    spark, data_dir, tmp_path, monkeypatch, job
):
    fragmented_df = job(spark, data_dir, f"{tmp_path}/long")
    monkeypatch.undo()
    expected_df = job(spark, data_dir, f"{tmp_path}/short")
    assert_rows_equal(fragmented_df, collect_rows(expected_df))
    written_lines = [
        line
        for partition_dir in tmp_path.glob("long/employer_id=*")
        for line in read_text_lines(partition_dir)
    ]
    assert_rows_equal(expected_df.select("line"), zip(written_lines))


def test_scalar_kmeans_each_field(spark, data_dir):
    lines = brute.export_lines(data_dir, np.float32)
    expected = [
        (position, *row)
        for position in range(max((len(line["fields"]) for line in lines), default=0))
        for row in brute.tier_rows(
            brute.field_points(lines, position), distance=brute.float32_gap
        )
    ]
    assert_rows_equal(groups.scalar_kmeans_each_field(spark, data_dir), expected)


def test_scalar_kmeans_per_employer(spark, data_dir, tmp_path):
    requested_k = {
        row["employer_id"]: row["wanted_k"]
        for row in brute.read_rows(data_dir, "employers")
    }
    by_employer = group_by_key(brute.export_lines(data_dir, np.float32), "employer_id")
    ratings = {
        employer: brute.field_points(lines, 1)
        for employer, lines in by_employer.items()
    }
    expected = [
        (employer, *row)
        for employer, values in ratings.items()
        for row in brute.tier_rows(
            values,
            3 if requested_k.get(employer) is None else requested_k[employer],
            brute.float32_gap,
        )
    ]
    assert_rows_equal(
        groups.scalar_kmeans_per_employer(spark, data_dir, str(tmp_path / "refused")),
        expected,
    )
    known_employers = requested_k.keys() | {
        employer for employer, values in ratings.items() if len(values)
    }
    rejected_employers = pq.read_table(tmp_path / "refused")["employer_id"].to_pylist()
    assert sorted(rejected_employers) == sorted(
        known_employers - {row[0] for row in expected}
    )


def test_vector_kmeans_per_file(spark, data_dir, tmp_path):
    by_file, expected = group_by_key(brute.export_lines(data_dir), "file_name"), []
    for file_name, lines in by_file.items():
        valid_lines, points = brute.line_points(lines)
        for centroid, mask in brute.fit(points):
            expected += [
                (
                    file_name,
                    valid_lines[mask.argmax()]["line_id"],
                    *dim_and_value,
                    mask.sum(),
                )
                for dim_and_value in enumerate(centroid)
            ]
    assert_rows_equal(
        groups.vector_kmeans_per_file(spark, data_dir, str(tmp_path / "small")),
        expected,
    )
    undersized_files = pq.read_table(tmp_path / "small")["file_name"].to_pylist()
    assert sorted(undersized_files) == sorted(
        by_file.keys() - {row[0] for row in expected}
    )


def test_optimal_scalar_tiers(spark, data_dir):
    values = brute.field_points(brute.export_lines(data_dir), 1)[:, 0]
    assert_rows_equal(
        fits.optimal_scalar_tiers(spark, data_dir), brute.optimal_tier_rows(values)
    )
