"""Streaming jobs that assign incoming rows to fixed centroids and maintain running totals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.functions.dates import truncate_to_period
from rankmeans.functions.distances import Metric
from rankmeans.operators.assign import assign
from rankmeans.operators.points import points_from_columns, with_features
from rankmeans.sources.delimited import with_field_value
from rankmeans.streaming.batches import (
    merge_totals,
    deduplicate_stream,
    run_micro_batches,
    get_stream_output,
)


def label_reviews(
    reviews: DataFrame, features: Sequence[str], centroids: Centroids, folder: str
) -> None:
    """Append each review once to ``labelled``, or to ``rejected`` if a feature is missing. Erasures are skipped."""

    def process_batch(batch_df: DataFrame, version_dir: str) -> None:
        labelled_df = assign(points_from_columns(batch_df, features), centroids)
        labelled_df.select(
            "review_id", "employee_id", "centroid_id", "distance"
        ).write.parquet(f"{version_dir}/labelled")
        with_features(batch_df, features).filter("features IS NULL").drop(
            "features"
        ).write.parquet(f"{version_dir}/rejected")

    active_df = reviews.filter(~F.col("erased")).select(
        "review_id", "employee_id", *features
    )
    run_micro_batches(deduplicate_stream(active_df, "review_id"), folder, process_batch)


def aggregate_by_week(
    reviews: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    max_delay: timedelta,
    folder: str,
) -> None:
    """Maintain ``totals`` per ``reviewed_at`` week and cluster, and append late reviews to ``late``.

    A review is late if ``entered_at`` is more than ``max_delay`` after ``reviewed_at``. A watermark would make lateness
    depend on micro-batch boundaries.
    """
    output = get_stream_output(reviews.sparkSession, folder)
    delay_micros = F.unix_micros("entered_at") - F.unix_micros("reviewed_at")
    is_late = delay_micros > max_delay // timedelta(microseconds=1)

    def process_batch(batch_df: DataFrame, version_dir: str) -> None:
        points_df = points_from_columns(batch_df, features)
        points_df.filter(is_late).drop("features").write.parquet(f"{version_dir}/late")
        delta_df = (
            assign(points_df.filter(~is_late), centroids)
            .withColumn("week_start", truncate_to_period("reviewed_at", "week"))
            .selectExpr(
                "*",
                "1L AS n_members",
                "distance * distance AS sse",
                "distance AS max_distance",
            )
        )
        aggs = {"n_members": "sum", "sse": "sum", "max_distance": "max"}
        merge_totals(
            output, delta_df, ["week_start", "centroid_id"], aggs
        ).write.parquet(f"{version_dir}/totals")

    run_micro_batches(
        deduplicate_stream(
            reviews.filter("NOT erased AND reviewed_at IS NOT NULL"), "review_id"
        ),
        folder,
        process_batch,
    )


def aggregate_by_employer(
    lines: DataFrame, field_index: int, centroids: Centroids, folder: str
) -> None:
    """Maintain ``totals`` of one CSV field per employer and cluster, and append invalid lines to ``quarantine``."""
    output = get_stream_output(lines.sparkSession, folder)

    def process_batch(batch_df: DataFrame, version_dir: str) -> None:
        batch_df.filter("problem IS NOT NULL").drop("value").write.parquet(
            f"{version_dir}/quarantine"
        )
        labelled_df = assign(
            points_from_columns(batch_df, ["value"]), centroids, Metric.FLOAT32
        )
        delta_df = labelled_df.selectExpr(
            "*",
            "1L AS n_members",
            "double(value) AS total",
            "landed_at AS last_landed_at",
        )
        aggs = {"n_members": "sum", "total": "sum", "last_landed_at": "max"}
        totals_df = merge_totals(output, delta_df, ["employer_id", "centroid_id"], aggs)
        totals_df.withColumn(
            "mean_value", F.col("total") / F.col("n_members")
        ).write.parquet(f"{version_dir}/totals")

    run_micro_batches(
        with_field_value(lines, field_index, "float"), folder, process_batch
    )
