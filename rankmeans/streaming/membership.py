"""Streaming jobs that track each employee's cluster membership.

Each employee's latest review is kept in Spark's state store, so the cost of a batch depends on its size rather than on
the total number of employees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import explode_by_dimension, cached
from rankmeans.operators.assign import assign
from rankmeans.operators.history import REVIEW_ORDER, label_changes
from rankmeans.operators.ordering import with_preceding_max
from rankmeans.operators.points import points_from_columns
from rankmeans.streaming.batches import (
    merge_totals,
    run_micro_batches,
    get_stream_output,
)
from rankmeans.streaming.latest import with_previous_latest_rows


def track_means(
    reviews: DataFrame, features: Sequence[str], centroids: Centroids, folder: str
) -> None:
    """Publish cluster ``totals`` over each employee's latest review after every batch.

    Replaced or erased points are retracted from the totals. Sums are bucketed by order of magnitude, so adding and
    then retracting a large outlier leaves no floating-point error in the sums of ordinary points.
    See :func:`compute_current_means`.
    """
    output = get_stream_output(reviews.sparkSession, folder)
    state_cols = [*REVIEW_ORDER, "centroid_id", "features"]
    magnitude = F.expr("int(log2(greatest(abs(total), 1)) / 12)")

    def process_batch(batch_df: DataFrame, version_dir: str) -> None:
        previous_df = batch_df.filter("NOT fresh").select(*state_cols)
        latest_df = (
            batch_df.groupBy("employee_id")
            .agg(F.max(F.struct(*state_cols)).alias("last"))
            .select("last.*")
        )
        signed_df = latest_df.withColumn("n_members", F.expr("1L")).unionByName(
            previous_df.withColumn("n_members", F.expr("-1L"))
        )
        delta_df = explode_by_dimension(signed_df, "features").withColumn(
            "total", F.col("features") * F.col("n_members")
        )
        keys = ["centroid_id", "dim", "magnitude"]
        aggs = {"n_members": "sum", "total": "sum"}
        totals_df = merge_totals(
            output, delta_df.withColumn("magnitude", magnitude), keys, aggs
        )
        totals_df.filter("n_members > 0").write.parquet(f"{version_dir}/totals")

    labelled_df = label_changes(reviews, features, centroids).withColumn(
        "reviewed_at", F.unix_micros("reviewed_at")
    )
    run_micro_batches(
        with_previous_latest_rows(
            labelled_df.select("employee_id", *state_cols), "employee_id", REVIEW_ORDER
        ),
        folder,
        process_batch,
    )


def compute_current_means(totals_df: DataFrame) -> DataFrame:
    """Compute ``n_members`` and ``mean_value`` per ``centroid_id`` and ``dim`` from the :func:`track_means` totals."""
    mean = F.sum("total") / F.sum("n_members")
    return totals_df.groupBy("centroid_id", "dim").agg(
        F.sum("n_members").alias("n_members"), mean.alias("mean_value")
    )


def track_moves(
    reviews: DataFrame, features: Sequence[str], centroids: Centroids, folder: str
) -> None:
    """Append a row to ``moves`` whenever an accepted review changes an employee's cluster.

    Reviews must arrive ordered by ``entered_at``, then ``review_id``. A review is accepted unless its ``reviewed_at``
    precedes that of the last accepted review. The last accepted review is therefore the running maximum by review time
    and then arrival order, which a window computes without iterating over the reviews. A duplicate never compares
    greater than its original, so it has no effect.
    """
    arrival_cols = ["entered_at", "review_id"]
    order_cols = ["reviewed_at", *arrival_cols]

    def process_batch(batch_df: DataFrame, version_dir: str) -> None:
        with cached(batch_df.distinct()) as deduped_df:
            events_df = deduped_df.withColumn(
                "this", F.struct(*order_cols, "centroid_id")
            )
            events_df = with_preceding_max(
                events_df, ["employee_id"], ["fresh", *arrival_cols], "this", "last"
            )
            moves_df = events_df.filter(
                "this > last AND centroid_id != last.centroid_id"
            )
            output_df = moves_df.selectExpr(
                "review_id",
                "employee_id",
                "last.centroid_id AS from_id",
                "centroid_id AS to_id",
            )
            output_df.write.parquet(f"{version_dir}/moves")

    points_df = points_from_columns(
        reviews.filter("NOT erased AND reviewed_at IS NOT NULL"), features
    )
    assigned_df = assign(points_df, centroids).withColumns(
        {name: F.unix_micros(name) for name in ("reviewed_at", "entered_at")}
    )
    labelled_df = assigned_df.select("employee_id", *order_cols, "centroid_id")
    run_micro_batches(
        with_previous_latest_rows(labelled_df, "employee_id", order_cols),
        folder,
        process_batch,
    )
