"""Checkpointed k-means fits that resume where the previous run stopped."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import compute_fingerprint
from rankmeans.functions.dates import truncate_to_period
from rankmeans.operators.kmeans import cluster_table, passes, refine_points
from rankmeans.operators.lloyd import Fit
from rankmeans.operators.seeding import SeedRequest, SeedRule, compute_rank_seeds
from rankmeans.operators.training import TrainingSet
from rankmeans.sources import storage
from rankmeans.sources.models import read_fit, write_fit
from rankmeans.sources.periods import split_by_period
from rankmeans.sources.versions import VersionedStore


def fit_resumably(
    points: DataFrame,
    width: int,
    k: int,
    output_dir: str,
    seeding: SeedRule = SeedRule.FROM_BOTTOM,
    stop_after: int | None = None,
) -> Fit:
    """Fit from rank seeds, checkpointing to ``passes`` after each iteration and writing ``clusters`` once at the end.

    ``stop_after`` limits the number of iterations in this run. A checkpoint created with a different ``k``, seeding,
    width or input data is rejected. An iteration whose checkpoint is incomplete is rerun.
    """
    spark = points.sparkSession
    checkpoints = VersionedStore(spark, f"{output_dir}/passes")
    with TrainingSet(points, width) as training:
        parameters = {
            "k": k,
            "seeding": seeding.value,
            "width": width,
        } | compute_fingerprint(training.points, F.col("hash"))
        if (latest_version := checkpoints.latest()) is None:
            fit = Fit.start(*compute_rank_seeds(training, [SeedRequest(k, seeding)]))
        else:
            fit = read_fit(spark, checkpoints.folder(latest_version), parameters)
        for fit in islice(passes(training, fit), stop_after):
            with checkpoints.publish(fit.passes) as version_dir:
                write_fit(spark, fit, parameters, version_dir)

    if fit.finished and not storage.exists(spark, f"{output_dir}/clusters"):
        with storage.publishing(spark, f"{output_dir}/clusters") as staging_dir:
            cluster_table(spark, fit).write.mode("append").parquet(staging_dir)
    return fit


def refit_periods(
    points: DataFrame,
    timestamp_col: str,
    period: str,
    initial_centroids: Centroids,
    model_store: VersionedStore,
) -> Iterator[tuple[date, Centroids, Fit]]:
    """Fit each UTC month or quarter, warm-starting from the previous period's centroids.

    Yields each period's start date, initial centroids and fit. Centroid ids are preserved. Each fit is saved with its
    start date as the version, such as 20250401. Saved periods are loaded and never overwritten, and fitting resumes
    after the latest one.
    """
    parameters = {"period": period, "start": initial_centroids.to_json()}
    pending = points
    for version in model_store.numbers():
        period_start = date.fromisoformat(f"{version:08d}")
        fit = read_fit(model_store.spark, model_store.folder(version), parameters)
        yield period_start, initial_centroids, fit
        initial_centroids = fit.centroids
        pending = points.filter(
            truncate_to_period(timestamp_col, period) > period_start
        )

    for period_start, period_points in split_by_period(
        pending.select(timestamp_col, "features"), timestamp_col, period
    ):
        fit = refine_points(period_points, initial_centroids)
        with model_store.publish(int(f"{period_start:%Y%m%d}")) as version_dir:
            write_fit(model_store.spark, fit, parameters, version_dir)
        yield period_start, initial_centroids, fit
        initial_centroids = fit.centroids
