"""Tests for streaming jobs: crash recovery, late duplicates and micro-batch boundary edge cases."""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rankmeans import Centroids
from rankmeans.frames import create_local_df
from rankmeans.plans import streams
from rankmeans.plans.catalog import JOBS
from rankmeans.sources import storage
from rankmeans.streaming.adaptive import (
    AdaptationConfig,
    adapt_clusters,
    read_cluster_history,
)
from rankmeans.streaming.batches import (
    deduplicate_stream,
    run_micro_batches,
    get_stream_output,
)
from rankmeans.streaming.labels import (
    label_reviews,
    aggregate_by_employer,
    aggregate_by_week,
)
from rankmeans.streaming.membership import (
    compute_current_means,
    track_means,
    track_moves,
)
from rankmeans.streaming.online import read_current_centroids, follow_drift
from rankmeans.streaming.replay import replay
from tests.support import assert_rows_equal, collect_rows

REVIEW_SCHEMA = "review_id bigint, employee_id bigint, reviewed_at timestamp, entered_at timestamp, erased boolean, x double"
LOW, HIGH = 1, 2
CENTROIDS = Centroids.of([LOW, HIGH], [[0.0], [10.0]])


def make_timestamp(day_offset):
    return datetime(2025, 1, 6, tzinfo=UTC) + timedelta(days=day_offset)


def make_review(review_id, x, employee=1, made=0, entered=None, erased=False):
    return (
        review_id,
        employee,
        make_timestamp(made),
        make_timestamp(made if entered is None else entered),
        erased,
        x,
    )


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a job runner that triggers once per input batch and crashes just before and just after the last commit."""
    original_rename = storage.rename

    def crash_before_commit(*args):
        raise OSError("crashed")

    def crash_after_commit(*args):
        original_rename(*args)
        raise OSError("crashed")

    def run_job(job, *batches, columns=REVIEW_SCHEMA):
        for batch_number, rows in enumerate(batches, 1):
            create_local_df(spark, rows, columns).coalesce(1).write.mode(
                "append"
            ).parquet(f"{tmp_path}/inbox")
            stream = spark.readStream.schema(columns).parquet(f"{tmp_path}/inbox")
            for crash in (
                (crash_before_commit, crash_after_commit)
                if batch_number == len(batches)
                else ()
            ):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="crashed"
                ):
                    patch.setattr(storage, "rename", crash)
                    job(stream, str(tmp_path))
            job(stream, str(tmp_path))
        return get_stream_output(spark, str(tmp_path))

    return run_job


def test_each_review_is_labelled_exactly_once(run):
    first_batch = [
        make_review(1, 1.0),
        make_review(1, 1.0),
        make_review(2, None),
        make_review(3, 9.0, erased=True),
    ]
    later_batch = [make_review(4, 5.0, made=900), *first_batch]
    output = run(
        lambda stream, folder: label_reviews(stream, ["x"], CENTROIDS, folder),
        first_batch,
        later_batch,
    )
    assert_rows_equal(
        output.read_appended("labelled"), [(1, 1, LOW, 1.0), (4, 1, HIGH, 5.0)]
    )
    assert_rows_equal(output.read_appended("rejected"), [(2, 1, None)])


def test_weekly_totals_update_past_weeks_and_quarantine_late_reviews(run):
    late_review = make_review(2, 1.0, entered=15)
    output = run(
        lambda stream, folder: aggregate_by_week(
            stream, ["x"], CENTROIDS, timedelta(days=14), folder
        ),
        [make_review(1, 2.0), late_review, make_review(3, 9.0, made=700)],
        [make_review(1, 2.0), late_review, make_review(4, 3.0, made=6, entered=20)],
    )
    expected_totals = [
        (make_timestamp(0).date(), LOW, 2, 13.0, 3.0),
        (make_timestamp(700).date(), HIGH, 1, 1.0, 1.0),
    ]
    assert_rows_equal(output.read_latest("totals"), expected_totals)
    assert_rows_equal(output.read_appended("late").select("review_id"), [(2,)])


def test_employer_totals_count_duplicate_lines_but_not_replayed_batches(run):
    output = run(
        lambda stream, folder: aggregate_by_employer(stream, 1, CENTROIDS, folder),
        [(5, make_timestamp(3), "x,1"), (5, make_timestamp(3), "1")],
        [
            (5, make_timestamp(1), "x,1"),
            (5, make_timestamp(1), "x,4"),
            (5, make_timestamp(9), "1,x"),
        ],
        columns="employer_id long, landed_at timestamp, line string",
    )
    assert_rows_equal(
        output.read_latest("totals"), [(5, LOW, 3, 6.0, make_timestamp(3), 2.0)]
    )
    assert_rows_equal(
        output.read_appended("quarantine").select("line", "problem"),
        [("1", "missing"), ("1,x", "not_number")],
    )


def test_superseded_and_deleted_points_are_fully_retracted_from_means(run):
    output = run(
        lambda stream, folder: track_means(stream, ["x"], CENTROIDS, folder),
        [
            make_review(1, 1e30),
            make_review(2, 9.1, employee=2),
            make_review(3, 1.0, employee=3),
            make_review(4, 0, 4, made=5, erased=True),
        ],
        [
            make_review(5, 9.3, made=1),
            make_review(6, 0, 3, made=1, erased=True),
            make_review(7, 1.0, employee=4),
            make_review(1, 1e30),
        ],
    )
    assert_rows_equal(
        compute_current_means(output.read_latest("totals")), [(HIGH, 0, 2, 9.2)]
    )


def test_track_moves_ignores_stale_and_duplicate_reviews(run):
    first_batch = [make_review(1, 0.0, made=5), make_review(2, 9.0, made=5)]
    output = run(
        lambda stream, folder: track_moves(stream, ["x"], CENTROIDS, folder),
        first_batch,
        [
            *first_batch,
            make_review(3, 0.0, made=4, entered=6),
            make_review(4, 8.0, made=7),
            make_review(0, 1.0, made=7, entered=8),
        ],
    )
    assert_rows_equal(
        output.read_appended("moves"), [(2, 1, LOW, HIGH), (0, 1, HIGH, LOW)]
    )


def test_month_split_across_batches_is_applied_as_single_update(spark, run, tmp_path):
    run(
        lambda stream, folder: follow_drift(stream, ["x"], CENTROIDS, folder),
        [make_review(1, 4.0)],
        [
            make_review(1, 4.0),
            make_review(2, 6.0),
            make_review(3, 2.0, made=1),
            make_review(4, 0.0, made=70),
        ],
    )
    assert_rows_equal(
        read_current_centroids(spark, CENTROIDS, str(tmp_path)),
        [(LOW, [1.5], 2.0), (HIGH, [6.0], 0.5)],
    )


@pytest.mark.parametrize("adaptive", [False, True], ids=["online", "adaptive"])
def test_late_review_is_counted_in_open_month_and_quarantined_for_closed_month(
    spark, run, tmp_path, adaptive
):
    job = (
        partial(adapt_clusters, rules=AdaptationConfig(radius=5, merge_distance=1))
        if adaptive
        else follow_drift
    )
    output = run(
        lambda stream, folder: job(stream, ["x"], CENTROIDS, folder=folder),
        [make_review(1, 1.0), make_review(2, 1.0, made=50)],
        [
            make_review(1, 1.0),
            make_review(3, 1.0, made=30),
            make_review(4, 1.0, made=2),
        ],
    )
    clusters_df = (
        read_cluster_history(spark, str(tmp_path))
        if adaptive
        else read_current_centroids(spark, CENTROIDS, str(tmp_path))
    )
    assert_rows_equal(clusters_df.selectExpr("max(weight)"), [(2.5,)])
    assert_rows_equal(
        output.read_appended("late").select("review_id", "reason"),
        [(4, "month_closed")],
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_builtin_streaming_job_resumes_after_interruption(
    spark, data_dir, tmp_path, monkeypatch, name
):
    job, original_rename = JOBS[name], storage.rename

    def interrupt_after_second_batch_arrives(spark, source, target):
        original_rename(spark, source, target)
        if len(list(tmp_path.glob("feed/inbox/*"))) == 2:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, suppress(KeyboardInterrupt):
        patch.setattr(storage, "rename", interrupt_after_second_batch_arrives)
        job(spark, data_dir, str(tmp_path))
    assert get_stream_output(spark, str(tmp_path)).numbers() == [0]
    resumed_rows = collect_rows(job(spark, data_dir, str(tmp_path)))

    output_paths = sorted(tmp_path.glob("output/**/*"))
    assert_rows_equal(job(spark, data_dir, str(tmp_path)), resumed_rows)
    assert sorted(tmp_path.glob("output/**/*")) == output_paths
    monkeypatch.setattr(streams, "MIN_DELIVERIES", 1)
    assert_rows_equal(job(spark, data_dir), resumed_rows)


def test_replay_limits_batch_size_and_rejects_different_source(spark, tmp_path):
    source_df = spark.range(1_200).selectExpr("id", "timestamp_seconds(id) AS at")
    folder = f"{tmp_path}/feed"
    cumulative_ids = [
        pq.read_table(f"{folder}/inbox")["id"].to_pylist()
        for _ in replay(source_df, "at", folder, 3, 100)
    ]
    assert all(sorted(ids) == list(range(len(ids))) for ids in cumulative_ids)
    assert [len(ids) for ids in cumulative_ids] == pytest.approx(
        range(100, 1_201, 100), abs=5
    )
    with pytest.raises(ValueError, match="another table"):
        next(replay(source_df.withColumn("id", source_df.id + 1), "at", folder, 3))


def test_clusters_open_merge_and_retire_regardless_of_batch_boundaries(
    spark, run, tmp_path
):
    config = AdaptationConfig(
        radius=5, merge_distance=3, opening_count=3, retiring_share=0.2, decay=0.1
    )
    monthly_values = [[0, 0, 10, 10, 50, 50, 50, 99], [4] * 6 + [6] * 4]
    reviews = [
        make_review(100 * month + i, x, made=31 * month)
        for month, xs in enumerate(monthly_values)
        for i, x in enumerate(xs)
    ]
    batches = [
        reviews[:5],
        [make_review(999, 0.0, erased=True)],
        reviews[5:10],
        reviews[10:],
    ]
    run(
        lambda stream, folder: adapt_clusters(stream, ["x"], CENTROIDS, config, folder),
        *batches,
    )
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    history_df = read_cluster_history(spark, str(tmp_path))
    assert_rows_equal(
        history_df.select(
            "month_start",
            "n_strays",
            "centroid_id",
            "event",
            "n_members",
            "merged_into",
        ),
        [
            (january, 1, LOW, "kept", 2, None),
            (january, 1, HIGH, "kept", 2, None),
            (january, 1, 3, "opened", 3, None),
            (february, 0, LOW, "kept", 10, None),
            (february, 0, HIGH, "merged", 0, LOW),
            (february, 0, 3, "retired", 0, None),
        ],
    )


def test_micro_batch_lineage_excludes_state_store(spark, tmp_path):
    create_local_df(spark, [(1,), (1,), (2,)], "id bigint").write.parquet(
        f"{tmp_path}/inbox"
    )
    stream = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/inbox")
    results = []

    def process_batch(batch_df, version):
        results.append(
            (
                sorted(collect_rows(batch_df)),
                b"StateStoreRDD" in batch_df.rdd.toDebugString(),
            )
        )

    run_micro_batches(
        deduplicate_stream(stream, "id"), f"{tmp_path}/job", process_batch
    )
    assert results == [([(1,), (2,)], False)]
    assert sorted(path.name for path in (tmp_path / "job").iterdir()) == [
        "output",
        "progress",
    ]


def test_state_partitions_scale_with_square_root_of_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rankmeans.streaming.replay._MIN_ROWS_PER_PARTITION", 1)
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 100 * n_cores)
    for n_rows, expected in (
        (1, 1),
        (4 * n_cores**2, 2 * n_cores),
        (16 * n_cores**2, 4 * n_cores),
    ):
        source_df = session.range(n_rows).selectExpr("timestamp_seconds(id) AS at")
        stream = next(replay(source_df, "at", f"{tmp_path}/{n_rows}", 1))
        assert (
            int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            == expected
        )
