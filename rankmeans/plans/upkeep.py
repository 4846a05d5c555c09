"""Jobs that persist and maintain models and cluster labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.frames import create_local_df
from rankmeans.functions.dates import truncate_to_period
from rankmeans.operators.assign import assign
from rankmeans.operators.history import (
    REVIEW_ORDER,
    compute_drift,
    summarize_reassignments,
    label_changes,
    relabel,
    count_transitions,
)
from rankmeans.operators.kmeans import (
    cluster_table,
    fit_columns,
    build_centroid_shift_table,
)
from rankmeans.operators.resumable import refit_periods
from rankmeans.sources.models import load_model, save_model
from rankmeans.sources.periods import split_by_period
from rankmeans.sources.storage import new_scratch_path, publishing
from rankmeans.sources.tables import (
    MEASURES,
    load_centroid_set,
    read_table,
    read_review_points,
    read_staff_points,
)
from rankmeans.sources.versions import MergeOnReadTable, VersionedStore


def label_staff_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Cluster the staff, writing labelled rows to ``staff`` (partitioned by cluster) and a summary to ``clusters``."""
    staff_df = read_table(spark, data_dir, "staff")
    out_dir = out_dir or new_scratch_path(spark, "staff-segments")
    with publishing(spark, out_dir) as staging_dir:
        model, fit = fit_columns(staff_df, MEASURES, k)
        model.label(staff_df).write.parquet(
            f"{staging_dir}/staff", partitionBy="cluster_id"
        )
        cluster_table(spark, fit).withColumnRenamed(
            "centroid_id", "cluster_id"
        ).write.parquet(f"{staging_dir}/clusters")
    output_df = spark.read.schema(
        "employee_id bigint, distance double, cluster_id int"
    ).parquet(f"{out_dir}/staff")
    return output_df.select("employee_id", "cluster_id", "distance")


def fit_save_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Fit a model on the staff and save it to ``model``, then reload it and write the scored reviews to ``reviews``."""
    out_dir = out_dir or new_scratch_path(spark, "scored-reviews")
    with publishing(spark, out_dir) as staging_dir:
        model, _ = fit_columns(read_table(spark, data_dir, "staff"), MEASURES, k)
        save_model(spark, model, f"{staging_dir}/model")
        scored_df = _score_reviews(spark, data_dir, f"{staging_dir}/model")
        scored_df.write.parquet(f"{staging_dir}/reviews")
    return spark.read.schema(scored_df.schema).parquet(f"{out_dir}/reviews")


def upsert_cluster_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each employee's current persona with an initial load from the staff table and monthly review upserts.

    The latest review by event time takes precedence, so merges are idempotent and independent of batch order.
    """
    personas = load_centroid_set(spark, data_dir, "personas")
    labels_table = MergeOnReadTable(
        VersionedStore(spark, out_dir or new_scratch_path(spark, "labels")),
        "employee_id",
        REVIEW_ORDER,
    )
    # Nulls sort before all timestamps, so any review supersedes the initial label from the staff table.
    initial_df = assign(read_staff_points(spark, data_dir), personas).selectExpr(
        "employee_id",
        "timestamp(NULL) AS reviewed_at",
        "bigint(NULL) AS review_id",
        "centroid_id",
        "distance",
    )
    if not labels_table.versions.numbers():
        labels_table.merge(initial_df)
    changes_df = label_changes(
        read_table(spark, data_dir, "reviews"), MEASURES, personas
    )
    for _, batch_df in split_by_period(
        changes_df.select("entered_at", *initial_df.columns), "entered_at", "month"
    ):
        labels_table.merge(batch_df.drop("entered_at"))
    active_df = labels_table.read(initial_df.schema).filter(
        F.col("centroid_id").isNotNull()
    )
    return active_df.select("employee_id", "centroid_id", "distance", "review_id")


def relabel_for_new_centroids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the staff's labels, atomically replace them using the revised personas, and summarize the reassignments."""
    old_centroids, new_centroids = (
        load_centroid_set(spark, data_dir, set_name)
        for set_name in ("personas", "personas_revised")
    )
    store = VersionedStore(spark, out_dir or new_scratch_path(spark, "relabelled"))
    labels_df = assign(read_staff_points(spark, data_dir), old_centroids).select(
        "employee_id", "features", "centroid_id", "distance"
    )
    with store.publish() as version_dir:
        labels_df.write.parquet(f"{version_dir}/labels")
    relabelled_df = relabel(
        store.read_latest("labels", labels_df.schema), new_centroids
    )
    with store.publish() as version_dir:
        relabelled_df.write.parquet(f"{version_dir}/labels")
    return summarize_reassignments(
        store.read_latest("labels", relabelled_df.schema), old_centroids, new_centroids
    )


def quarterly_refit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the personas on each quarter's reviews, warm-starting from the previous quarter and saving each version."""
    points_df = read_review_points(spark, data_dir, "entered_at")
    personas = load_centroid_set(spark, data_dir, "personas")
    model_store = VersionedStore(
        spark, out_dir or new_scratch_path(spark, "quarterly-models")
    )
    quarterly_dfs = (
        build_centroid_shift_table(spark, initial_centroids, fit).select(
            F.lit(quarter_start), "*"
        )
        for quarter_start, initial_centroids, fit in refit_periods(
            points_df, "entered_at", "quarter", personas, model_store
        )
    )
    schema = "quarter_start date, centroid_id bigint, dim int, start_value double, centroid double, n_members bigint"
    return reduce(DataFrame.union, quarterly_dfs, create_local_df(spark, [], schema))


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persona transitions between each employee's consecutive reviews."""
    points_df = read_review_points(
        spark, data_dir, "employee_id", "reviewed_at"
    ).filter(F.col("reviewed_at").isNotNull())
    labelled_df = assign(points_df, load_centroid_set(spark, data_dir, "personas"))
    return count_transitions(
        labelled_df, "employee_id", REVIEW_ORDER
    ).withColumnRenamed("n_subjects", "n_employees")


def monthly_cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each month's persona distribution against the staff baseline, to detect stale personas."""
    points_df = read_review_points(spark, data_dir, "reviewed_at").filter(
        F.col("reviewed_at").isNotNull()
    )
    monthly_df = points_df.withColumn(
        "month_start", truncate_to_period("reviewed_at", "month")
    )
    return compute_drift(
        monthly_df,
        "month_start",
        read_staff_points(spark, data_dir),
        load_centroid_set(spark, data_dir, "personas"),
    )


def _score_reviews(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Label the valid reviews with a saved model. Return an empty DataFrame if the model has no centroids."""
    model = load_model(spark, model_dir)
    labelled_df = model.label(read_review_points(spark, data_dir)).select(
        "review_id", "cluster_id", "distance"
    )
    return labelled_df if model.centroids else labelled_df.limit(0)
