"""Tests that persisted tables and checkpointed fits stay consistent across interruptions, reruns and replays."""

from __future__ import annotations

from datetime import UTC, date, datetime
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankmeans import Centroids, fit_points
from rankmeans.frames import create_local_df
from rankmeans.operators.resumable import fit_resumably, refit_periods
from rankmeans.plans.upkeep import relabel_for_new_centroids
from rankmeans.sources import storage
from rankmeans.sources.point_store import PointStore
from rankmeans.sources.storage import get_shared_folder
from rankmeans.sources.versions import MergeOnReadTable, VersionedStore
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    make_points_df,
    collect_rows,
    collect_task_metric,
)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_mock_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_mock_session("yarn", {"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", {}))


def test_reload_appends_only_new_lines(spark, tmp_path):
    lines_df = create_local_df(
        spark,
        enumerate(["1,2", "1,x", "1,2", "", "3,4,5"]),
        "line_id bigint, line string",
    )
    store = PointStore(VersionedStore(spark, str(tmp_path)), ["a", "b"])
    store.load(lines_df.filter("line_id < 2"))
    # Simulate uncommitted files left by a killed load.
    lines_df.write.parquet(f"{tmp_path}/_work-0/draft/points")
    store.load(lines_df)
    assert_rows_equal(
        store.points(), [(0, 2, 1.0, 2.0), (2, 2, 1.0, 2.0), (4, 3, 3.0, 4.0)]
    )
    assert_rows_equal(
        store.quarantine(), [(1, 2, "not_number", 1, "1,x"), (3, 0, "empty", None, "")]
    )


def test_no_load_task_reads_entire_parsed_input(spark, tmp_path):
    n_lines, fields = 50_000, list("abcdefgh")
    lines_df = spark.range(n_lines, numPartitions=1).selectExpr(
        "id AS line_id", "repeat(id % 7 || ',', 8) AS line"
    )
    store = PointStore(VersionedStore(spark, str(tmp_path)), fields)
    bytes_read = collect_task_metric(
        spark,
        lambda: store.load(lines_df),
        lambda task: task.inputMetrics().bytesRead(),
    )
    assert max(bytes_read) < n_lines * len(fields) * 8 / 2
    assert store.points().count() == n_lines
    assert sorted(path.name for path in (tmp_path / "v00000000").iterdir()) == [
        "points",
        "quarantine",
    ]


def test_merges_are_idempotent_and_order_independent(spark, tmp_path):
    def make_batch(*rows):
        return create_local_df(spark, rows, "key int, at int, label string")

    table = MergeOnReadTable(
        VersionedStore(spark, str(tmp_path)), "key", ["at"], compact_every=2
    )
    newer_df = make_batch((1, 5, "new"), (2, 5, None))
    older_df = make_batch((1, 1, "old"), (2, 1, "old"), (3, None, "first"))
    for changes_df in (newer_df, older_df, newer_df, older_df):
        table.merge(changes_df)
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            make_batch((1, 9, "half")).withColumn(
                "label", F.raise_error(F.lit("stopped")).cast("string")
            )
        )

    assert_rows_equal(table.read(), [(1, 5, "new"), (2, 5, None), (3, None, "first")])
    assert_rows_equal(table.read(keys=make_batch((3, 0, ""))), [(3, None, "first")])
    assert (
        table.versions.numbers() == [0, 1, 2, 3]
        and (tmp_path / "v00000002/snapshot").is_dir()
    )


def test_relabel_is_atomic_for_readers(spark, data_dir, tmp_path, monkeypatch):
    store = VersionedStore(spark, str(tmp_path))
    original_rename = storage.rename
    snapshots = []

    def read_committed_labels():
        return sorted(
            collect_rows(
                store.read_latest("labels").select("employee_id", "centroid_id")
            )
        )

    def read_then_commit(*args):
        snapshots.extend(read_committed_labels() for _ in store.numbers())
        original_rename(*args)

    def compute_expected_labels(set_name):
        staff_rows, points = brute.staff(data_dir)
        labels, _ = brute.nearest(points, brute.centroid_set(data_dir, set_name))
        return sorted(zip((row["employee_id"] for row in staff_rows), labels))

    monkeypatch.setattr(storage, "rename", read_then_commit)
    relabel_for_new_centroids(spark, data_dir, str(tmp_path))
    assert snapshots == [
        compute_expected_labels("personas")
    ] and read_committed_labels() == compute_expected_labels("personas_revised")


def test_resumed_fit_matches_uninterrupted_fit(spark, tmp_path):
    points_df = make_points_df(
        spark, np.random.default_rng(0).exponential(size=(40, 2))
    )
    partial_fit = fit_resumably(points_df, 2, 3, str(tmp_path), stop_after=2)
    assert (partial_fit.passes, partial_fit.finished) == (2, False) and not (
        tmp_path / "clusters"
    ).exists()
    # Simulate a partial write from a run killed while checkpointing its third iteration.
    (tmp_path / "passes/_work-0/draft").mkdir(parents=True)
    (tmp_path / "passes/_work-0/draft/fit.json").write_text('{"passes": 3, "centr')
    shifted_df = points_df.withColumn(
        "features", F.transform("features", lambda value: value + 1000)
    )
    for input_df, k in ((points_df, 4), (shifted_df, 3)):
        with pytest.raises(ValueError, match="was made with the parameters"):
            fit_resumably(input_df, 2, k, str(tmp_path))

    resumed_fit = fit_resumably(points_df.repartition(3), 2, 3, str(tmp_path))
    uninterrupted_fit = fit_points(points_df, 2, 3)
    assert (
        resumed_fit.signatures == uninterrupted_fit.signatures
        and resumed_fit.passes > 3
    )
    output_paths = sorted((tmp_path / "clusters").iterdir())
    assert (
        fit_resumably(points_df, 2, 3, str(tmp_path)).centroids == resumed_fit.centroids
    )
    assert sorted((tmp_path / "clusters").iterdir()) == output_paths


def test_refit_resumes_after_last_saved_period(spark, tmp_path):
    def refit(*rows):
        timestamped_rows = [
            (datetime(2025, month, 1, tzinfo=UTC), [value]) for month, value in rows
        ]
        points_df = create_local_df(
            spark, timestamped_rows, "at timestamp, features array<double>"
        )
        initial_centroids = Centroids.of([7, 9], [[0.0], [10.0]])
        fits = refit_periods(
            points_df,
            "at",
            "quarter",
            initial_centroids,
            VersionedStore(spark, str(tmp_path)),
        )
        return [
            (
                period,
                seeds.coords.ravel().tolist(),
                fit.centroids.coords.ravel().tolist(),
            )
            for period, seeds, fit in fits
        ]

    expected_q1 = (date(2025, 1, 1), [0.0, 10.0], [1.0, 8.0])
    assert refit((1, 1.0), (3, 8.0)) == [expected_q1]
    assert refit((1, 1.0), (2, 3.0), (3, 8.0), (8, 4.5)) == [
        expected_q1,
        (date(2025, 7, 1), [1.0, 8.0], [4.5]),
    ]
