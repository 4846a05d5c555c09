"""Distributed k-means fitting. Each pass runs one Spark job, and only the centroids are kept between passes."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import explode_by_dimension, checkpoint, create_local_df
from rankmeans.functions.distances import Metric
from rankmeans.operators.assign import assign, assign_or_empty
from rankmeans.operators.frontier import FrontierScanner
from rankmeans.operators.lloyd import Fit, Rules
from rankmeans.operators.points import points_from_columns, value_counts, with_features
from rankmeans.operators.seeding import SeedRequest, SeedRule, compute_rank_seeds
from rankmeans.operators.training import TrainingSet

log = logging.getLogger(__name__)

UNTIL_CONVERGED = Rules()
KEEP_IDS = Rules(keep_ids=True)


def passes(
    training: TrainingSet, fit: Fit, rules: Rules = UNTIL_CONVERGED
) -> Iterator[Fit]:
    """Resume a fit, yielding its state after each pass."""
    return (fit for (fit,) in iter_joint_passes(training, [fit], rules))


def iter_joint_passes(
    training: TrainingSet,
    fits: Sequence[Fit],
    rules: Rules = UNTIL_CONVERGED,
    parts: Sequence[Collection[int]] | None = None,
) -> Iterator[list[Fit]]:
    """Advance several fits with shared scans, each over its own parts, and yield their states after each scan."""
    parts_by_fit = dict(
        enumerate([training.sizes.keys()] * len(fits) if parts is None else parts)
    )
    with FrontierScanner(training, rules.metric, parts_by_fit) as scanner:
        while active := {
            i: fit.centroids.coords for i, fit in enumerate(fits) if not fit.finished
        }:
            totals = scanner.tally(active)
            fits = [
                fit.after(totals[i], rules) if i in active else fit
                for i, fit in enumerate(fits)
            ]
            log.info(
                "made pass %d for %d of %d fits",
                max(fit.passes for fit in fits),
                len(active),
                len(fits),
            )
            yield fits


def run_kmeans(
    training: TrainingSet, seeds: Centroids, rules: Rules = UNTIL_CONVERGED
) -> Fit:
    """Run k-means to completion from the given initial centroids."""
    return run_kmeans_jointly(training, [seeds], rules)[0]


def run_kmeans_jointly(
    training: TrainingSet,
    seed_sets: Sequence[Centroids],
    rules: Rules = UNTIL_CONVERGED,
    parts: Sequence[Collection[int]] | None = None,
) -> list[Fit]:
    """Run several fits with shared scans until the slowest finishes. Each fit can be restricted to given ``parts``."""
    fits = [Fit.start(seeds) for seeds in seed_sets]
    for latest in iter_joint_passes(training, fits, rules, parts):
        fits = latest
    return fits


def fit_from_rank_seeds(
    training: TrainingSet,
    requests: Sequence[SeedRequest],
    rules: Rules = UNTIL_CONVERGED,
) -> list[Fit]:
    """Seed and run one fit per request, using the points in the request's part."""
    return run_kmeans_jointly(
        training,
        compute_rank_seeds(training, requests),
        rules,
        [[request.part] for request in requests],
    )


def fit_points(
    points: DataFrame,
    width: int,
    k: int,
    seeding: SeedRule = SeedRule.FROM_BOTTOM,
    rules: Rules = UNTIL_CONVERGED,
    *,
    copies: str | None = None,
    weight: str | None = None,
) -> Fit:
    """Cluster points starting from rank seeds. The fit has no centroids if there are fewer than ``k`` points."""
    seeding.check(k)
    with TrainingSet(points, width, copies=copies, weight=weight) as training:
        return fit_from_rank_seeds(training, [SeedRequest(k, seeding)], rules)[0]


def refine_points(points: DataFrame, seeds: Centroids, rules: Rules = KEEP_IDS) -> Fit:
    """Cluster points starting from the given centroids, preserving their ids by default."""
    with TrainingSet(points, seeds.width) as training:
        return run_kmeans(training, seeds, rules)


def trace_fit(
    points: DataFrame, width: int, k: int, seeding: SeedRule, copies: str | None = None
) -> list[Fit]:
    """Cluster points like :func:`fit_points`, but return the state after every pass."""
    with TrainingSet(points, width, copies=copies) as training:
        (seeds,) = compute_rank_seeds(training, [SeedRequest(k, seeding)])
        return list(passes(training, Fit.start(seeds)))


def cluster_table(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return one row per cluster with ``centroid_id``, the ``centroid`` array, ``n_members`` and ``total_weight``."""
    rows = zip(fit.centroids.ids, fit.centroids.coords, fit.sizes, fit.weights)
    return create_local_df(
        spark,
        rows,
        "centroid_id bigint, centroid array<double>, n_members bigint, total_weight double",
    )


def build_centroid_shift_table(
    spark: SparkSession, seeds: Centroids, fit: Fit
) -> DataFrame:
    """Return ``start_value``, the final ``centroid`` and ``n_members`` per ``centroid_id`` and ``dim``.

    The fit must have preserved its centroid ids.
    """
    retained_seeds = seeds[seeds.ids.searchsorted(fit.centroids.ids)]
    rows = zip(
        retained_seeds.ids, retained_seeds.coords, fit.centroids.coords, fit.sizes
    )
    schema = "centroid_id bigint, start_value array<double>, centroid array<double>, n_members bigint"
    shifts = explode_by_dimension(
        create_local_df(spark, rows, schema), "start_value", "centroid"
    )
    return shifts.select("centroid_id", "dim", "start_value", "centroid", "n_members")


def describe_tiers(
    values: DataFrame, centroids: Centroids, metric: Metric = Metric.EUCLIDEAN
) -> DataFrame:
    """Aggregate value counts into ``cluster_id``, ``centroid``, ``n_members``, ``min_member`` and ``max_member``."""
    centroid = F.lit(centroids.coords[:, 0].tolist()).cast("array<double>")[
        F.col("cluster_id")
    ]
    value = F.col("features")[0]
    return (
        assign_or_empty(values, centroids, metric)
        .groupBy(centroids.slot_of("centroid_id").alias("cluster_id"))
        .agg(
            F.sum("copies").alias("n_members"),
            F.min(value).alias("min_member"),
            F.max(value).alias("max_member"),
        )
        .select(
            "cluster_id",
            centroid.alias("centroid"),
            "n_members",
            "min_member",
            "max_member",
        )
    )


def tiers(df: DataFrame, column: str, k: int) -> DataFrame:
    """Cluster the finite values of one column and summarize the clusters with :func:`describe_tiers`."""
    values = checkpoint(value_counts(df, column))
    return describe_tiers(
        values, fit_points(values, 1, k, SeedRule.FROM_TOP, copies="copies").centroids
    )


@dataclass(frozen=True)
class Model:
    """Fitted centroids and the names of their feature columns."""

    features: tuple[str, ...]
    centroids: Centroids
    metric: Metric = Metric.EUCLIDEAN

    def label(
        self,
        df: DataFrame,
        cluster_col: str = "cluster_id",
        distance_col: str = "distance",
    ) -> DataFrame:
        """Append the cluster and distance columns. Both are null for rows with a null or non-finite feature."""
        if missing_cols := [name for name in self.features if name not in df.columns]:
            raise ValueError(
                f"the input lacks these features of the model: {', '.join(missing_cols)}"
            )
        if conflicts := [
            name for name in (cluster_col, distance_col) if name in df.columns
        ]:
            raise ValueError(
                f"the input already has {' and '.join(conflicts)}; choose other names for the new columns"
            )

        # Temporarily rename input columns that would collide with the ones the operators use.
        temp_names = {
            name: f"_own_{name}" for name in ("features", "centroid_id", "distance")
        }
        points = with_features(
            df.withColumnsRenamed(temp_names),
            [temp_names.get(name, name) for name in self.features],
        )
        labelled = assign(points, self.centroids, self.metric).withColumn(
            "centroid_id", F.expr("int(centroid_id)")
        )
        return labelled.drop("features").toDF(*df.columns, cluster_col, distance_col)


def fit_column(
    df: DataFrame,
    column: str,
    k: int,
    seeding: SeedRule = SeedRule.FROM_TOP,
    rules: Rules = UNTIL_CONVERGED,
) -> tuple[Model, Fit]:
    """Cluster the finite values of one column. Each pass scans only the distinct values."""
    fit = fit_points(value_counts(df, column), 1, k, seeding, rules, copies="copies")
    return Model((column,), fit.centroids, rules.metric), fit


def fit_columns(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    seeding: SeedRule = SeedRule.FROM_BOTTOM,
    rules: Rules = UNTIL_CONVERGED,
) -> tuple[Model, Fit]:
    """Cluster the rows where all the given columns are finite. No feature scaling is applied."""
    fit = fit_points(points_from_columns(df, columns), len(columns), k, seeding, rules)
    return Model(tuple(columns), fit.centroids, rules.metric), fit
