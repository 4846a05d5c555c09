"""Track changes in cluster membership over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import checkpoint, create_local_df
from rankmeans.operators.assign import assign
from rankmeans.operators.ordering import with_preceding_max
from rankmeans.operators.points import is_complete, with_features
from rankmeans.operators.quality import with_share

# Sort key for an employee's reviews. The latest review takes precedence.
REVIEW_ORDER = ("reviewed_at", "review_id")


def label_changes(
    reviews: DataFrame, feature_cols: Sequence[str], centroids: Centroids
) -> DataFrame:
    """Add ``features``, ``centroid_id`` and ``distance`` to each timestamped employee review.

    Erasures are kept as tombstones with nulls in these columns, so that a late-arriving older review cannot undo them.
    Other reviews are dropped if their features are incomplete.
    """
    valid = reviews.filter(
        F.col("reviewed_at").isNotNull() & (F.col("erased") | is_complete(feature_cols))
    )
    points = with_features(valid, feature_cols).withColumn(
        "features", F.when(~F.col("erased"), F.col("features"))
    )
    return assign(points, centroids)


def count_transitions(
    labelled: DataFrame, subject_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Count ``centroid_id`` transitions between each subject's consecutive rows, including self-transitions.

    Returns ``from_id``, ``to_id``, ``n_transitions``, the distinct ``n_subjects`` and the ``share`` within ``from_id``.
    """
    events = checkpoint(labelled.select(subject_col, *order_cols, "centroid_id"))
    counts = (
        with_preceding_max(
            events.withColumn("this", F.struct(*order_cols, "centroid_id")),
            [subject_col],
            order_cols,
            "this",
            "last",
        )
        .filter(F.col("last").isNotNull())
        .groupBy(
            F.col("last.centroid_id").alias("from_id"),
            F.col("this.centroid_id").alias("to_id"),
        )
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct(subject_col).alias("n_subjects"),
        )
    )
    return with_share(counts, "n_transitions", "from_id")


def compute_drift(
    points: DataFrame, period_col: str, baseline: DataFrame, centroids: Centroids
) -> DataFrame:
    """Compare each period's cluster distribution with that of ``baseline``, with one row per period and centroid.

    Returns ``n_members``, ``share``, ``baseline_share``, ``mean_distance`` and the period's ``drift``. Drift is the
    total variation distance: the fraction of points that would have to change cluster to match the baseline.
    """
    baseline_sizes = dict(
        assign(baseline, centroids).groupBy("centroid_id").count().collect()
    )
    rows = (
        (id_, baseline_sizes.get(id_, 0) / max(1, sum(baseline_sizes.values())))
        for id_ in centroids.ids
    )
    baseline_shares = create_local_df(
        points.sparkSession, rows, "centroid_id bigint, baseline_share double"
    )

    period_stats = (
        assign(points, centroids)
        .groupBy(period_col, "centroid_id")
        .agg(F.expr("struct(count(*) AS n, avg(distance) AS mean_distance) AS totals"))
        .groupBy(period_col)
        .agg(
            F.sum("totals.n").alias("n"),
            F.map_from_entries(F.collect_list(F.struct("centroid_id", "totals"))).alias(
                "by_id"
            ),
        )
    )
    period_clusters = period_stats.withColumn(
        "centroid_id", F.explode(centroids.id_array())
    )
    period_clusters = period_clusters.join(F.broadcast(baseline_shares), "centroid_id")
    comparison = period_clusters.withColumn(
        "totals", F.try_element_at("by_id", "centroid_id")
    ).selectExpr(
        period_col,
        "centroid_id",
        "coalesce(totals.n, 0) AS n_members",
        "n_members / n AS share",
        "baseline_share",
        "totals.mean_distance",
    )
    share_diff = F.abs(F.col("share") - F.col("baseline_share"))
    return comparison.withColumn(
        "drift", F.sum(share_diff).over(Window.partitionBy(period_col)) / 2
    )


def relabel(labelled: DataFrame, centroids: Centroids) -> DataFrame:
    """Reassign points to ``centroids``, keeping the old assignment as ``previous_id`` and ``previous_distance``."""
    previous_cols = {
        "previous_id": F.col("centroid_id"),
        "previous_distance": F.col("distance"),
    }
    return assign(labelled.withColumns(previous_cols), centroids)


def summarize_reassignments(
    relabelled: DataFrame, old_centroids: Centroids, new_centroids: Centroids
) -> DataFrame:
    """Aggregate :func:`relabel` output into point counts and mean distances per ``old_id`` and ``new_id``."""
    counts = relabelled.groupBy(
        F.col("previous_id").alias("old_id"), F.col("centroid_id").alias("new_id")
    ).agg(
        F.count("*").alias("n_members"),
        F.avg("previous_distance").alias("old_mean_distance"),
        F.avg("distance").alias("new_mean_distance"),
    )
    for prefix, centroids in (("old", old_centroids), ("new", new_centroids)):
        coords = centroids.to_table(relabelled.sparkSession).toDF(
            f"{prefix}_id", f"{prefix}_coords"
        )
        counts = counts.join(F.broadcast(coords), f"{prefix}_id")
    summary = with_share(counts, "n_members", "old_id").withColumn(
        "same_centroid", F.expr("old_coords = new_coords")
    )
    return summary.select(
        "old_id",
        "new_id",
        "n_members",
        "share",
        "same_centroid",
        "old_mean_distance",
        "new_mean_distance",
    )
