"""Jobs that derive predictions and probabilities from clusters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.frames import explode_by_dimension, create_local_df
from rankmeans.operators.mixture import fit_mixture
from rankmeans.operators.outcomes import predict_by_nearest_mean, score_by_cluster
from rankmeans.sources.storage import new_scratch_path, publishing, write_json
from rankmeans.sources.tables import N_MEASURES, load_centroid_set, read_staff_points

log = logging.getLogger(__name__)


def nearest_centroid_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ``resigned`` for employees with no known outcome, using the nearest class centroid."""
    predictions_df = predict_by_nearest_mean(
        read_staff_points(spark, data_dir), N_MEASURES, "resigned"
    )
    return predictions_df.select("employee_id", "predicted", "distance")


def attrition_risk_from_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each employee's attrition risk by the resignation rate of their fitted cluster.

    A fifth of the staff is held out for validation. The holdout ROC AUC is logged and written to ``out_dir``.
    """
    points_df = read_staff_points(spark, data_dir).withColumn(
        "held_out", F.col("employee_id") % 5 == 0
    )
    with publishing(
        spark, out_dir or new_scratch_path(spark, "attrition-risk")
    ) as staging_dir:
        scores_df, auc, n_held_out = score_by_cluster(
            points_df, "employee_id", N_MEASURES, "resigned", k=16
        )
        write_json(
            spark,
            f"{staging_dir}/validation.json",
            {"area_under_roc": auc, "n_held_out": n_held_out},
        )
    log.info("area under the ROC curve on %d held-out employees: %s", n_held_out, auc)
    return scores_df


def soft_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a Gaussian mixture initialized from the personas and return its component parameters.

    Each employee's membership probabilities are written to ``out_dir``.
    """
    points_df = read_staff_points(spark, data_dir)
    mixture = fit_mixture(points_df, load_centroid_set(spark, data_dir, "personas"))
    memberships_df = mixture.with_memberships(points_df).select(
        "employee_id", "memberships"
    )
    memberships_df.write.parquet(out_dir or new_scratch_path(spark, "memberships"))

    rows = (
        (component_no, *component)
        for component_no, component in enumerate(zip(*mixture))
    )
    schema = "component_no int, weight double, mean_value array<double>, variance_value array<double>"
    components_df = explode_by_dimension(
        create_local_df(spark, rows, schema), "mean_value", "variance_value"
    )
    return components_df.select(
        "component_no", "dim", "weight", "mean_value", "variance_value"
    )
