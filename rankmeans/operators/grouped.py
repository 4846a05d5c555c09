"""Fit an independent k-means model per group, for any number of groups of any size.

Groups are routed by their measured size. Small groups are bucketed together and fitted within a single task, which
takes one shuffle regardless of the number of passes. Large groups are never collected into one task. They are fitted
jointly with regular distributed passes, in batches (*waves*) with a bounded number of groups.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankmeans.frames import checkpoint, create_local_df, get_shuffle_partitions
from rankmeans.functions.blocks import to_list_array, to_matrix
from rankmeans.functions.distances import Metric
from rankmeans.operators.assign import find_nearest_by_part
from rankmeans.operators.kmeans import fit_from_rank_seeds
from rankmeans.operators.lloyd import Rules
from rankmeans.operators.lockstep import (
    GroupCentroids,
    compute_group_indices,
    bucket_groups,
    run_grouped_kmeans,
)
from rankmeans.operators.seeding import SeedRequest, SeedRule
from rankmeans.operators.skew import lookup_join
from rankmeans.operators.training import TrainingSet
from rankmeans.sources.storage import new_scratch_path, work_folder

# A group is large if it has more coordinates than the average per shuffle partition, clamped to these two limits.
MIN_COORDINATES_IN_TASK = 250_000
MAX_COORDINATES_IN_TASK = 8_000_000
GROUPS_PER_WAVE = 256


class GroupFits(NamedTuple):
    clusters: DataFrame
    """One row per cluster: the key, ``cluster_id``, ``centroid``, ``n_members``, ``min_member`` and ``max_member``."""
    sizes: DataFrame
    """The key, ``k`` and ``n_points`` of every non-empty group, including groups that could not be fitted."""


def fit_groups(
    points: DataFrame,
    key: str,
    member_col: str,
    seeding: SeedRule,
    metric: Metric = Metric.EUCLIDEAN,
    max_coordinates_in_task: int = MAX_COORDINATES_IN_TASK,
    groups_per_wave: int = GROUPS_PER_WAVE,
    groups: DataFrame | None = None,
) -> GroupFits:
    """Cluster the points of each non-null ``key``, starting from rank seeds.

    ``points`` must have ``features``, ``copies`` and ``k``. The width and ``k`` must be constant within a group.
    ``member_col`` is a numeric column, unique within a group, whose min and max are reported for each cluster.
    The input is read more than once, so checkpoint it if it is expensive to compute. To skip one scan, pass each key's
    precomputed ``k``, ``n_points``, ``width`` and ``n_coordinates`` as ``groups``.
    """
    points = points.select(
        key,
        "k",
        "features",
        F.col("copies").cast("bigint"),
        F.col(member_col).alias("member"),
    )
    if groups is None:
        agg_exprs = (
            "max(k) AS k",
            "sum(copies) AS n_points",
            "max(n) AS width",
            "sum(n) AS n_coordinates",
        )
        groups = checkpoint(
            points.withColumn("n", F.size("features"))
            .groupBy(key)
            .agg(*map(F.expr, agg_exprs))
        )
    sizes = groups.select(key, "k", "n_points")
    is_seedable = _rejection_reason(seeding).isNull()

    total_size, max_group_size = (
        n or 0
        for n in groups.agg(F.sum("n_coordinates"), F.max("n_coordinates")).first()
    )
    avg_partition_size = total_size // get_shuffle_partitions(points.sparkSession)
    size_limit = min(
        max(avg_partition_size, MIN_COORDINATES_IN_TASK), max_coordinates_in_task
    )
    if max_group_size <= size_limit:
        return GroupFits(_fit_in_tasks(points, key, seeding, metric, total_size), sizes)

    large_groups = groups.filter(F.col("n_coordinates") > size_limit)
    small_group_fits = _fit_in_tasks(
        lookup_join(points, large_groups.select(key), [key], "left_anti"),
        key,
        seeding,
        metric,
        total_size,
    )
    n_waves = ceil(large_groups.count() / groups_per_wave)
    waves = large_groups.filter(is_seedable).withColumn(
        "wave", F.pmod(F.xxhash64(key), F.lit(n_waves))
    )
    return GroupFits(
        small_group_fits.unionByName(
            _fit_in_waves(points, waves, key, seeding, metric)
        ),
        sizes,
    )


def find_rejected_groups(
    sizes: DataFrame, expected: DataFrame, key: str, seeding: SeedRule
) -> DataFrame:
    """Return the groups that could not be seeded, with a ``reason``.

    ``expected`` lists the keys and their ``k``, including groups that have no points.
    """
    grouped = sizes.unionByName(expected.withColumn("n_points", F.lit(0))).groupBy(
        key, "k"
    )
    validated = grouped.agg(F.sum("n_points").alias("n_points")).withColumn(
        "reason", _rejection_reason(seeding)
    )
    return validated.filter(F.col("reason").isNotNull())


def _rejection_reason(seeding: SeedRule) -> Column:
    return F.when(F.col("k") < seeding.least_k, "k_too_small").when(
        F.col("k") > F.col("n_points"), "too_few_points"
    )


def _fit_in_tasks(
    points: DataFrame, key: str, seeding: SeedRule, metric: Metric, n_coordinates: int
) -> DataFrame:
    def fit_same_width_groups(table: pa.Table) -> pa.Table:
        groups = compute_group_indices(table, [key])
        copies = table["copies"].to_numpy()
        matrix = to_matrix(table["features"], len(table["features"][0]))
        seeds = _select_group_seeds(
            matrix, copies, groups, table["k"].to_numpy(), seeding
        )
        centroids, _ = run_grouped_kmeans(
            matrix, copies, groups, seeds, metric, reorder=True
        )
        labelled = table.append_column(
            "slot", [centroids.nearest(matrix, groups, metric)[0]]
        )
        aggregations = [("copies", "sum"), ("member", "min"), ("member", "max")]
        keys, slots, *stats = (
            labelled.group_by([key, "slot"], use_threads=False)
            .aggregate(aggregations)
            .columns
        )
        cluster_ids = (
            slots - centroids.groups.searchsorted(centroids.groups[slots])
        ).astype(np.int32)
        return pa.table(
            [keys, cluster_ids, to_list_array(centroids.coords[slots]), *stats],
            names=schema.names,
        )

    def fit_bucket(bucket):
        # Sort to make the floating-point summation order, and so the result, independent of the input row order.
        bucket = bucket.sort_by([(key, "ascending"), ("member", "ascending")])
        groups = compute_group_indices(bucket, [key])
        bucket = bucket.filter(
            np.bincount(groups, bucket["copies"])[groups] >= bucket["k"].to_numpy()
        )
        widths = pc.list_value_length(bucket["features"]).to_numpy()
        results = [
            fit_same_width_groups(bucket.filter(widths == width))
            for width in np.unique(widths)
        ]
        return pa.concat_tables(results or [pa.table({})])

    schema = _build_cluster_schema(points, key)
    return bucket_groups(
        points.filter(F.col("k") >= seeding.least_k), [key], n_coordinates
    ).applyInArrow(fit_bucket, schema)


def _select_group_seeds(
    points: np.ndarray,
    copies: np.ndarray,
    groups: np.ndarray,
    k_values: np.ndarray,
    seeding: SeedRule,
) -> GroupCentroids:
    group_starts = np.flatnonzero(np.diff(groups, prepend=-1))
    sizes = np.add.reduceat(copies, group_starts)
    ranks = [
        seeding.ranks(size, k)
        for size, k in zip(sizes.tolist(), k_values[group_starts].tolist())
    ]
    seed_groups = np.arange(len(ranks)).repeat(
        [len(group_ranks) for group_ranks in ranks]
    )
    global_ranks = np.concatenate(ranks) + (sizes.cumsum() - sizes)[seed_groups]
    sort_orders = (np.lexsort((values, groups)) for values in points.T)
    indices = [
        order[copies[order].cumsum().searchsorted(global_ranks, side="right")]
        for order in sort_orders
    ]
    return GroupCentroids(
        np.take_along_axis(points, np.transpose(indices), axis=0),
        seed_groups,
        np.arange(len(seed_groups)),
    )


def _fit_in_waves(
    points: DataFrame, groups: DataFrame, key: str, seeding: SeedRule, metric: Metric
) -> DataFrame:
    """Fit large groups in waves, staging the points by width and wave so that each fit reads only its own partition."""
    spark = points.sparkSession
    output_dir = new_scratch_path(spark, "clusters-of-large-groups")
    result_paths = []
    with work_folder(spark) as staging_dir:
        staged = lookup_join(points, groups.select(key, "width", "wave"), [key])
        staged.write.parquet(f"{staging_dir}/points", partitionBy=["width", "wave"])
        waves = groups.groupBy("width", "wave").agg(F.collect_list(F.struct(key, "k")))
        for width, wave, key_k_pairs in waves.toLocalIterator():
            wave_points = spark.read.schema(points.schema).parquet(
                f"{staging_dir}/points/width={width}/wave={wave}"
            )
            result_paths.append(f"{output_dir}/{width}-{wave}")
            _fit_groups_jointly(
                wave_points, key, dict(key_k_pairs), width, seeding, metric
            ).write.parquet(result_paths[-1])
    return spark.read.schema(_build_cluster_schema(points, key)).parquet(*result_paths)


def _fit_groups_jointly(
    points: DataFrame,
    key: str,
    k_by_key: dict,
    width: int,
    seeding: SeedRule,
    metric: Metric,
) -> DataFrame:
    spark = points.sparkSession
    parts = create_local_df(
        spark,
        enumerate(k_by_key),
        StructType().add("part", "integer").add(points.schema[key]),
    )
    points = points.join(F.broadcast(parts), key)
    with TrainingSet(points, width, part="part", copies="copies") as training:
        requests = [
            SeedRequest(k, seeding, part) for part, k in enumerate(k_by_key.values())
        ]
        fits = fit_from_rank_seeds(training, requests, Rules(metric))

    centroids_by_part = {part: fit.centroids for part, fit in enumerate(fits)}

    @F.arrow_udf("int")
    def assign_cluster(features, parts):
        return pa.array(
            find_nearest_by_part(
                to_matrix(features, width), parts.to_numpy(), centroids_by_part, metric
            )
        )

    rows = (
        (part, *centroid)
        for part, part_centroids in centroids_by_part.items()
        for centroid in enumerate(part_centroids.coords)
    )
    centroids = create_local_df(
        spark, rows, "part int, cluster_id int, centroid array<double>"
    )
    return (
        points.withColumn("cluster_id", assign_cluster("features", "part"))
        .groupBy(key, "part", "cluster_id")
        .agg(
            *map(
                F.expr,
                (
                    "sum(copies) AS n_members",
                    "min(member) AS min_member",
                    "max(member) AS max_member",
                ),
            )
        )
        .join(F.broadcast(centroids), ["part", "cluster_id"])
        .drop("part")
    )


def _build_cluster_schema(points: DataFrame, key: str) -> StructType:
    key_type, member_type = (
        points.schema[name].dataType.simpleString() for name in (key, "member")
    )
    return StructType.fromDDL(
        f"`{key}` {key_type}, cluster_id int, centroid array<double>, n_members bigint, "
        f"min_member {member_type}, max_member {member_type}"
    )
