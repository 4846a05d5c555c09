"""Incrementally update a small model from a stream of reviews, one month at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.functions.dates import truncate_to_period
from rankmeans.operators.points import points_from_columns
from rankmeans.sources import storage
from rankmeans.sources.versions import VersionedStore
from rankmeans.streaming.batches import (
    deduplicate_stream,
    run_micro_batches,
    get_stream_output,
)


class MonthlyBatch(NamedTuple):
    """The points in one micro-batch that belong to a single month."""

    points: DataFrame
    n_points: int
    begin_month: bool
    """Whether this is the month's first batch."""
    carried: str | None
    """Directory of carryover data from the month's previous update, or None for its first update."""
    carry_on: str | None
    """Directory to write carryover data to for the month's next update, or None if the month is closed."""


def update_monthly_state(
    reviews: DataFrame,
    features: Sequence[str],
    folder: str,
    initial_state: dict,
    update_fn: Callable[[dict, MonthlyBatch], dict],
) -> None:
    """Update a JSON state with the valid reviews of each UTC month of ``entered_at``, saving the state for each month.

    Reviews are deduplicated by ``review_id``. A month accepts reviews in any order until a batch contains a later
    month, and ``update_fn`` runs once per month and batch. Reviews for a closed month are appended to ``late`` with a
    reason.
    """
    spark = reviews.sparkSession
    output = get_stream_output(spark, folder)

    def process_batch(batch_df: DataFrame, version_dir: str) -> None:
        current_month, state = read_latest_month_state(spark, folder) or (
            date.min,
            initial_state,
        )
        states = {} if current_month == date.min else {current_month: state}
        points_df = points_from_columns(batch_df, features).withColumn(
            "month", truncate_to_period("entered_at", "month")
        )
        is_late = F.col("month") < F.lit(current_month.isoformat()).cast("date")
        late_df = points_df.filter(is_late).select(
            *batch_df.columns, F.lit("month_closed").alias("reason")
        )
        late_df.write.parquet(f"{version_dir}/late")

        counts = dict(points_df.filter(~is_late).groupBy("month").count().collect())
        for month in sorted(counts):
            carryover_in = (
                _find_latest_carryover_folder(output)
                if month == current_month
                else None
            )
            carryover_out = (
                f"{version_dir}/open-month" if month == max(counts) else None
            )
            month_df = points_df.filter(F.col("month") == month)
            state = states[month] = update_fn(
                state,
                MonthlyBatch(
                    month_df,
                    counts[month],
                    month > current_month,
                    carryover_in,
                    carryover_out,
                ),
            )
        storage.write_json(
            spark,
            f"{version_dir}/months.json",
            {str(month_start): states[month_start] for month_start in states},
        )

    active_df = reviews.filter(~F.col("erased")).select(
        "review_id", "entered_at", *features
    )
    run_micro_batches(deduplicate_stream(active_df, "review_id"), folder, process_batch)


def read_latest_month_state(
    spark: SparkSession, folder: str
) -> tuple[date, dict] | None:
    """Return the latest month's start date and current state, or None if no review has been processed."""
    return max(_read_states(spark, folder, slice(-1, None)).items(), default=None)


def read_monthly_states(spark: SparkSession, folder: str) -> dict[date, dict]:
    """Return the saved state for each month, in chronological order."""
    return _read_states(spark, folder, slice(None))


def _find_latest_carryover_folder(output: VersionedStore) -> str | None:
    candidates = (
        f"{output.folder(version)}/open-month" for version in reversed(output.numbers())
    )
    return next(
        (folder for folder in candidates if storage.exists(output.spark, folder)), None
    )


def _read_states(spark: SparkSession, folder: str, versions: slice) -> dict[date, dict]:
    output = get_stream_output(spark, folder)
    snapshots = (
        storage.read_json(spark, f"{output.folder(version)}/months.json")
        for version in output.numbers()[versions]
    )
    return {
        date.fromisoformat(month): state
        for snapshot in snapshots
        for month, state in snapshot.items()
    }
