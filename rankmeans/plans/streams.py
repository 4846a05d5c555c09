"""Streaming jobs that replay stored tables as their source.

Each table is replayed in arrival order as a few batches. The query is stopped after each batch and restarted for the
next, and its final output is returned. The input batches, checkpoints and output are all stored in ``out_dir``, so an
interrupted run resumes when called again with the same directory. Rerunning after the last batch is a no-op.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.frames import explode_by_dimension
from rankmeans.sources.storage import new_scratch_path
from rankmeans.sources.tables import (
    MEASURES,
    RATING_FIELD,
    load_centroid_set,
    read_table,
)
from rankmeans.streaming.adaptive import (
    AdaptationConfig,
    adapt_clusters,
    read_cluster_history,
)
from rankmeans.streaming.batches import get_stream_output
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

MIN_DELIVERIES = 3

# Thresholds are in unscaled feature units. Nearly all members lie within this radius of their persona's centroid.
PERSONA_ADAPTATION = AdaptationConfig(radius=60.0, merge_distance=25.0)


def stream_exports_to_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a running count and mean per employer and rating band as export files arrive."""
    bands = load_centroid_set(spark, data_dir, "rating_bands")
    out_dir = out_dir or new_scratch_path(spark, "export-totals")
    for lines_stream in replay(
        read_table(spark, data_dir, "export_lines"),
        "landed_at",
        f"{out_dir}/feed",
        MIN_DELIVERIES,
    ):
        aggregate_by_employer(lines_stream, RATING_FIELD, bands, out_dir)
    totals_df = get_stream_output(spark, out_dir).read_latest("totals")
    return totals_df.select(
        "employer_id", "centroid_id", "n_members", "mean_value", "last_landed_at"
    )


def stream_assign_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label each review with its persona exactly once, deduplicating repeated deliveries from the source."""
    personas = load_centroid_set(spark, data_dir, "personas")
    out_dir = out_dir or new_scratch_path(spark, "labelled-reviews")
    for reviews_stream in _replay_reviews(spark, data_dir, out_dir):
        label_reviews(reviews_stream, MEASURES, personas, out_dir)
    return get_stream_output(spark, out_dir).read_appended("labelled")


def stream_weekly_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate review count and SSE by persona and event-time week, excluding reviews more than 14 days late."""
    personas = load_centroid_set(spark, data_dir, "personas")
    out_dir = out_dir or new_scratch_path(spark, "weekly-totals")
    for reviews_stream in _replay_reviews(spark, data_dir, out_dir):
        aggregate_by_week(
            reviews_stream, MEASURES, personas, timedelta(days=14), out_dir
        )
    return get_stream_output(spark, out_dir).read_latest("totals")


def stream_current_centroids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain persona sizes and means over each employee's latest review, retracting superseded or deleted reviews."""
    personas = load_centroid_set(spark, data_dir, "personas")
    out_dir = out_dir or new_scratch_path(spark, "current-means")
    for reviews_stream in _replay_reviews(spark, data_dir, out_dir):
        track_means(reviews_stream, MEASURES, personas, out_dir)
    return compute_current_means(
        get_stream_output(spark, out_dir).read_latest("totals")
    )


def stream_cluster_moves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit a change event whenever a newer review reassigns an employee to a different persona."""
    personas = load_centroid_set(spark, data_dir, "personas")
    out_dir = out_dir or new_scratch_path(spark, "moves")
    for reviews_stream in _replay_reviews(spark, data_dir, out_dir):
        track_moves(reviews_stream, MEASURES, personas, out_dir)
    return get_stream_output(spark, out_dir).read_appended("moves")


def stream_online_kmeans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the persona centroids from each month's reviews using online k-means with a monthly decay factor of 0.5."""
    personas = load_centroid_set(spark, data_dir, "personas")
    out_dir = out_dir or new_scratch_path(spark, "online-centroids")
    for reviews_stream in _replay_reviews(spark, data_dir, out_dir):
        follow_drift(reviews_stream, MEASURES, personas, out_dir)
    centroids_df = explode_by_dimension(
        read_current_centroids(spark, personas, out_dir), "centroid"
    )
    return centroids_df.select("centroid_id", "dim", "centroid", "weight")


def stream_adaptive_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create, merge and expire personas as the review distribution changes, and return each month's clusters."""
    personas = load_centroid_set(spark, data_dir, "personas")
    out_dir = out_dir or new_scratch_path(spark, "adaptive-clusters")
    for reviews_stream in _replay_reviews(spark, data_dir, out_dir):
        adapt_clusters(reviews_stream, MEASURES, personas, PERSONA_ADAPTATION, out_dir)
    measure_cols = {name: F.col("centroid")[dim] for dim, name in enumerate(MEASURES)}
    return (
        read_cluster_history(spark, out_dir).withColumns(measure_cols).drop("centroid")
    )


def _replay_reviews(
    spark: SparkSession, data_dir: str, out_dir: str
) -> Iterator[DataFrame]:
    return replay(
        read_table(spark, data_dir, "reviews"),
        "entered_at",
        f"{out_dir}/feed",
        MIN_DELIVERIES,
    )
