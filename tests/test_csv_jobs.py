"""Tests for the CSV clustering jobs and their text output writers."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rankmeans import Centroids, assign, cli, csv_jobs
from rankmeans.csv_jobs import cluster_csv, cluster_csv_column, cluster_csv_rows
from rankmeans.frames import create_local_df
from rankmeans.functions.cluster_text import SCALAR_LINE_FORMAT, VECTOR_LINE_FORMAT
from rankmeans.sources import cluster_files, long_lines, storage
from rankmeans.sources.cluster_files import (
    parse_scalar_clusters,
    parse_vector_clusters,
    read_clusters,
    write_clusters,
    write_member_lists,
)
from rankmeans.sources.delimited import (
    MalformedLineError,
    get_first_numeric_width,
    read_lines,
    write_lines,
)
from tests.support import (
    assert_rows_equal,
    make_points_df,
    collect_rows,
    read_text_lines,
)

# 14,999 ratings as value:count pairs, with three known clusters. The 233 ratings at 0.62 are equidistant from two seeds.
EXPECTED_RATING_COUNTS = """
0.36:22 0.37:55 0.38:50 0.39:52 0.40:57 0.41:59 0.42:56 0.43:50 0.44:44 0.45:115
0.46:211 0.47:173 0.48:292 0.49:332 0.50:353 0.51:345 0.52:309 0.53:324 0.54:350 0.55:358
0.56:322 0.57:333 0.58:225 0.59:255 0.60:221 0.61:234 0.62:233 0.63:236 0.64:235 0.65:201
0.66:222 0.67:245 0.68:222 0.69:193 0.70:213 0.71:196 0.72:211 0.73:223 0.74:260 0.75:238
0.76:216 0.77:263 0.78:214 0.79:241 0.80:251 0.81:255 0.82:237 0.83:269 0.84:294 0.85:316
0.86:273 0.87:326 0.88:235 0.89:296 0.90:313 0.91:287 0.92:269 0.93:269 0.94:263 0.95:258
0.96:249 0.97:276 0.98:263 0.99:258 1.00:283
"""
EXPECTED_CLUSTERS = [
    (0, 0.5212767, 5197, 0.36, 0.61),
    (1, 0.7167611, 4568, 0.62, 0.81),
    (2, 0.90897256, 5234, 0.82, 1.0),
]

THREE_CLUSTERS_CSV = "0,1\n1,0\n10,11\n11,10,\n20,21\n21, 2e1\n22,22,7\n"


@pytest.fixture
def source(tmp_path):
    (tmp_path / "in.csv").write_text(THREE_CLUSTERS_CSV)
    return tmp_path / "in.csv"


@pytest.fixture(params=["joined by tasks", "joined by the file system"])
def either_store(request, spark, tmp_path, monkeypatch):
    """Reduce the fragment size and run on file systems with and without support for concatenating files."""
    monkeypatch.setattr(long_lines, "ITEMS_PER_FRAGMENT", 90)
    if request.param == "joined by the file system":
        concat_fs = storage._file_system(spark, str(tmp_path)).getRawFileSystem()
        monkeypatch.setattr(storage, "_file_system", lambda *_: concat_fs)
        monkeypatch.setattr(long_lines, "_stream_lines", None)


def test_reference_ratings_produce_expected_clusters(spark, source, tmp_path):
    counts = (pair.split(":") for pair in EXPECTED_RATING_COUNTS.split())
    source.write_text("".join(f"1,{value}\n" * int(count) for value, count in counts))
    assert_rows_equal(
        cluster_csv_column(spark, str(source), f"{tmp_path}/out", strict=True),
        EXPECTED_CLUSTERS,
        tolerance=1e-5,
    )
    parsed_df = parse_scalar_clusters(read_lines(spark, f"{tmp_path}/out/clusters"))
    assert_rows_equal(
        parsed_df.select("centroid", F.size("members")),
        [row[1:3] for row in EXPECTED_CLUSTERS],
        tolerance=1e-5,
    )


def test_cli_writes_scalar_and_vector_formats(spark, source, tmp_path, capsys):
    cli.main(["csv", str(source), f"{tmp_path}/out", "--column", "0", "--strict"])
    scalar_lines = read_text_lines(tmp_path / "out/scalar/clusters")
    assert scalar_lines == [
        "0.5,0.0,1.0",
        "10.5,10.0,11.0",
        "20.0,20.0",
        "21.5,21.0,22.0",
    ]
    assert read_text_lines(tmp_path / "out/vector/clusters") == [
        '"(0.5,0.5)","(0.0,1.0)","(1.0,0.0)"',
        '"(10.5,10.5)","(10.0,11.0)","(11.0,10.0)"',
        '"(21.0,21.0)","(20.0,21.0)","(21.0,20.0)","(22.0,22.0,7.0)"',
    ]
    assert "[10.5, 10.5]" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["csv", str(source), f"{tmp_path}/out"])
    assert "already exists" in capsys.readouterr().err


def test_cli_lists_and_runs_builtin_jobs(spark, data_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "assign_vector\n    Gives every employee" in capsys.readouterr().out
    cli.main(["run", "assign_vector", data_dir, "--save", f"{tmp_path}/labels"])
    assert (
        pq.read_table(tmp_path / "labels").num_rows
        == pq.read_table(f"{data_dir}/staff.parquet").num_rows
    )


def test_cli_cleans_up_temporary_files(spark, data_dir, tmp_path):
    shared_dir = Path(storage.get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.rglob("*"))
    cli.main(
        ["run", "vector_kmeans_per_file", data_dir, "--save", f"{tmp_path}/clusters"]
    )
    assert pq.read_table(tmp_path / "clusters").num_rows
    assert not [
        path for path in set(shared_dir.rglob("*")) - paths_before if path.is_file()
    ]


def test_write_lines_avoids_shuffle_and_preserves_byte_order_mark(spark, tmp_path):
    lines_df = create_local_df(
        spark,
        enumerate(["\ufeff1,2", "1,2,3", "\ufeff4", ""]),
        "line_id bigint, line string",
    )
    spark.sparkContext.setJobGroup("layout", "")
    write_lines(lines_df.coalesce(1), f"{tmp_path}/text")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    assert_rows_equal(
        read_lines(spark, f"{tmp_path}/text").select("line"),
        collect_rows(lines_df.select("line")),
    )
    assert [
        len(tracker.getJobInfo(job).stageIds)
        for job in tracker.getJobIdsForGroup("layout")
    ] == [1]
    assert get_first_numeric_width(lines_df) == 3
    assert (
        get_first_numeric_width(
            spark.range(3_000).selectExpr(
                "id AS line_id", "IF(id < 2000, 'x', '1,2') AS line"
            )
        )
        == 2
    )


def test_width_is_inferred_from_first_valid_line_of_first_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("x,y,z\n1,2\n3\n")
    (tmp_path / "in/b.csv").write_text("1,2,3\n" * 50)
    assert_rows_equal(
        cluster_csv_rows(spark, f"{tmp_path}/in", f"{tmp_path}/out"),
        [(0, [1.0, 2.0], 51)],
    )
    rejected = pq.read_table(tmp_path / "out/rejected", columns=["line", "problem"])
    assert collect_rows(rejected) == [("x,y,z", "not_number"), ("3", "short")]


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    "job, line, problem",
    [
        (cluster_csv_column, "3", "missing"),
        (cluster_csv_column, "3,1e39", "not_number"),
        (cluster_csv_rows, "", "empty"),
        (cluster_csv_rows, "3", "short"),
        (cluster_csv_rows, '"3",4', "not_number"),
    ],
)
def test_strict_mode_fails_on_malformed_line_and_leaves_no_output(
    spark, source, tmp_path, job, line, problem
):
    source.write_text(f"{THREE_CLUSTERS_CSV}{line}\n")
    with pytest.raises(MalformedLineError, match=problem):
        job(spark, str(source), f"{tmp_path}/out", strict=True)
    assert list(tmp_path.iterdir()) == [source]


@pytest.mark.parametrize(
    "job, k",
    [
        (cluster_csv_column, 0),
        (cluster_csv_rows, 1),
        (cluster_csv, 1),
        (cluster_csv, 8),
    ],
)
def test_rejects_k_that_yields_no_seeds(spark, source, tmp_path, job, k):
    with pytest.raises(ValueError, match="at least|fewer than"):
        job(spark, str(source), f"{tmp_path}/out", k=k, strict=True)


def test_interrupt_in_second_job_commits_neither_output(
    spark, source, tmp_path, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(csv_jobs, "_cluster_numbers", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        cluster_csv(spark, str(source), f"{tmp_path}/out")
    assert list(tmp_path.iterdir()) == [source]


@pytest.mark.parametrize(
    "layout, width",
    [(SCALAR_LINE_FORMAT, 1), (VECTOR_LINE_FORMAT, 3)],
    ids=["scalar", "vector"],
)
def test_clusters_round_trip_exactly(
    spark, many_tasks, either_store, tmp_path, layout, width
):
    points = np.random.default_rng(0).normal(size=(1500, width)) * 10.0 ** (
        np.arange(1500)[:, None] % 20 - 8
    )
    centroids = Centroids.ordered(points[:3])
    labelled_df = assign(make_points_df(spark, points), centroids).withColumn(
        "member", F.col("features")
    )
    write_clusters(labelled_df, centroids, layout, f"{tmp_path}/out")
    expected_df = labelled_df.join(centroids.to_table(spark), "centroid_id").select(
        "centroid_id", "coords", "member"
    )
    assert_rows_equal(
        read_clusters(spark, f"{tmp_path}/out", layout), collect_rows(expected_df)
    )


def test_long_member_lists_concatenate_fragments_in_order(
    spark, many_tasks, either_store, tmp_path, monkeypatch
):
    monkeypatch.setattr(cluster_files, "MAX_MEMBERS_IN_TASK", 30)
    members_df = spark.range(3000).selectExpr(
        "IF(id % 100 = 0, 2, 1) AS owner",
        "IF(id % 70 = 0, 'few', 'many') AS centroid",
        "-id AS place",
        "string(id) AS member",
    )
    write_member_lists(members_df, ["owner"], ["place"], f"{tmp_path}/out")
    for owner in (1, 2):
        owner_rows = [
            row
            for row in sorted(collect_rows(members_df), key=lambda row: row[2])
            if row[0] == owner
        ]
        expected = [
            ",".join([centroid, *(row[3] for row in owner_rows if row[1] == centroid)])
            for centroid in ("few", "many")
        ]
        assert sorted(read_text_lines(tmp_path / f"out/owner={owner}")) == expected
    with pytest.raises(FileExistsError):
        write_member_lists(members_df, ["owner"], ["place"], f"{tmp_path}/out")


def test_empty_cluster_is_written_as_centroid_only_line(spark, either_store, tmp_path):
    labelled_df = spark.range(1).selectExpr("1L AS centroid_id", "array(3D) AS member")
    write_clusters(
        labelled_df,
        Centroids.numbered([[1.0], [2.0]]),
        SCALAR_LINE_FORMAT,
        f"{tmp_path}/an out é",
    )
    assert read_text_lines(tmp_path / "an out é") == ["1.0", "2.0,3.0"]


def test_malformed_cluster_lines_report_rejection_reason(spark):
    # These lines are intentionally malformed.
    expected_reasons = {
        '"(1,2)"': None,
        " ": "empty",
        '"(1,2)",': "not_tuples",
        '"(1,2,3)"': "wrong_width",
        '"(1,x)"': "not_number",
    }
    parsed_df = parse_vector_clusters(
        create_local_df(spark, zip(expected_reasons), "line string"), 2
    )
    assert dict(collect_rows(parsed_df.select("line", "problem"))) == expected_reasons


def test_short_and_long_lines_in_shared_files_round_trip_with_keys(
    spark, tmp_path, either_store, monkeypatch
):
    monkeypatch.setattr(cluster_files, "MAX_MEMBERS_IN_TASK", 5)
    sizes = {(1, "0.5"): 40, (1, "7.0"): 2, (2, "0.5"): 3, (None, "1.0"): 1}
    rows = [
        (*key, position, str(position))
        for key, size in sizes.items()
        for position in reversed(range(size))
    ]
    members_df = create_local_df(
        spark, rows, "owner bigint, centroid string, place int, member string"
    )
    write_member_lists(
        members_df, ["owner"], ["place"], f"{tmp_path}/out", shared_files=True
    )
    expected = [
        (owner, ",".join([centroid, *map(str, range(size))]))
        for (owner, centroid), size in sizes.items()
    ]
    assert_rows_equal(
        cluster_files.read_shared_member_lists(spark, f"{tmp_path}/out", ["owner"]),
        expected,
    )


@pytest.fixture
def fitted_partitions(monkeypatch):
    """Limit each task to four coordinates and record the input partition sizes of vector fits."""
    partition_sizes = []
    fit_points = csv_jobs.fit_points

    def record_sizes_and_fit(points_df, width, *args, **kwargs):
        if width > 1:
            partition_sizes.extend(
                n
                for _, n in points_df.groupBy(F.spark_partition_id()).count().collect()
            )
        return fit_points(points_df, width, *args, **kwargs)

    monkeypatch.setattr(csv_jobs, "MAX_COORDINATES_IN_TASK", 4)
    monkeypatch.setattr(csv_jobs, "fit_points", record_sizes_and_fit)
    return partition_sizes


def test_cluster_csv_fits_on_bounded_partitions(
    spark, source, tmp_path, fitted_partitions
):
    original_conf = spark.conf.getAll
    clusters = cluster_csv(spark, str(source), f"{tmp_path}/out")
    assert sorted(fitted_partitions) == [1, 2, 2, 2]
    assert [sum(row.n_members for row in result.collect()) for result in clusters] == [
        7,
        7,
    ]
    assert all(result.sparkSession is spark for result in clusters)
    assert spark.conf.getAll == spark.getActiveSession().conf.getAll == original_conf


def test_cluster_csv_rows_fits_on_bounded_partitions(
    spark, source, tmp_path, fitted_partitions
):
    clusters_df = cluster_csv_rows(spark, str(source), f"{tmp_path}/out")
    assert sorted(fitted_partitions) == [1, 2, 2, 2]
    assert sum(row.n_members for row in clusters_df.collect()) == 7
