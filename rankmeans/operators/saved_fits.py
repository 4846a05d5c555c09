"""Run k-means to convergence on each saved grouping, starting from its saved centroids.

Each small grouping is fitted within a single task. All larger groupings are iterated together using joins and
aggregations, so neither their members nor their centroids need to fit in memory on one node.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rankmeans.frames import checkpoint, compute_fingerprint
from rankmeans.functions.blocks import to_list_array, to_matrix
from rankmeans.functions.distances import Metric
from rankmeans.operators.lockstep import (
    GroupCentroids,
    compute_group_indices,
    bucket_groups,
    run_grouped_kmeans,
)
from rankmeans.operators.pivot_search import assign_within_groups
from rankmeans.operators.points import aggregate_per_dimension
from rankmeans.operators.skew import lookup_join

# A grouping is fitted in a single task if members * dimensions * centroids does not exceed this limit.
MAX_TERMS_IN_TASK = 16_000_000

_CONVERGENCE_SCHEMA = (
    "line_id bigint, member_nos array<int>, members array<array<double>>, centroid_id bigint, start array<double>, "
    "coords array<double>, passes int"
)


def fit_groupings(
    clusters: DataFrame,
    keys: Sequence[str],
    width: int,
    metric: Metric = Metric.EUCLIDEAN,
    max_terms_in_task: int = MAX_TERMS_IN_TASK,
    nested: bool = False,
) -> DataFrame:
    """Run Lloyd iterations on each grouping until no centroid moves or is dropped. Ties go to the highest ``line_id``.

    Returns one row per member: the keys, its original ``line_id`` and ``member_no``, its ``features``, its final
    cluster as ``centroid_id``, that cluster's initial (``start``) and final (``coords``) centroid, and the iteration
    count ``passes``. If ``nested``, members with the same original and final cluster are collected into one row, as
    ascending ``member_nos`` and the corresponding ``members``.
    """
    keys, df = list(keys), clusters.select("line_id", *keys, "centroid", "members")
    if not isinstance(df.schema["centroid"].dataType, ArrayType):
        array_exprs = (
            "array(double(centroid)) AS centroid",
            "transform(members, x -> array(double(x))) AS members",
        )
        df = df.selectExpr("line_id", *keys, *array_exprs)
    df = checkpoint(df)
    n_coordinates = (F.sum(F.size("members")) * width).alias("n_coordinates")
    sizes = checkpoint(
        df.groupBy(*keys).agg(n_coordinates, F.count("*").alias("n_lines"))
    )
    large_keys = sizes.filter(
        F.col("n_coordinates") > max_terms_in_task / F.col("n_lines")
    ).select(*keys)
    total_coordinates = (
        sizes.agg(F.sum(F.col("n_coordinates") + F.col("n_lines") * width)).first()[0]
        or 0
    )
    if large_keys.isEmpty():
        assignments = _fit_groupings_in_tasks(
            df, keys, width, metric, total_coordinates
        )
    else:
        small_assignments = _fit_groupings_in_tasks(
            lookup_join(df, large_keys, keys, "left_anti"),
            keys,
            width,
            metric,
            total_coordinates,
        )
        assignments = small_assignments.unionByName(
            _fit_groupings_distributed(
                lookup_join(df, large_keys, keys), keys, width, metric
            )
        )
    if nested:
        return assignments
    exploded_members = F.inline(F.arrays_zip("member_nos", "members")).alias(
        "member_no", "features"
    )
    return assignments.select(
        *keys, "line_id", exploded_members, "centroid_id", "start", "coords", "passes"
    )


def _fit_groupings_in_tasks(
    clusters: DataFrame, keys: list[str], width: int, metric: Metric, n_coordinates: int
) -> DataFrame:
    def fit_bucket(bucket):
        bucket = bucket.sort_by([(name, "ascending") for name in (*keys, "line_id")])
        groups = compute_group_indices(bucket, keys)
        bucket = bucket.filter(
            np.bincount(groups, pc.list_value_length(bucket["members"]))[groups] > 0
        )
        if not len(bucket):
            return pa.table({})
        members = bucket["members"].combine_chunks()
        line_ids = bucket["line_id"].to_numpy()
        points = to_matrix(members.flatten(), width)
        parent_indices = members.value_parent_indices().to_numpy()
        initial_centroids = GroupCentroids(
            to_matrix(bucket["centroid"], width),
            compute_group_indices(bucket, keys),
            np.arange(len(bucket)),
        )
        groups = initial_centroids.groups[parent_indices]
        final_centroids, n_iterations = run_grouped_kmeans(
            points,
            np.ones(len(points)),
            groups,
            initial_centroids,
            metric,
            reorder=False,
        )
        slots = final_centroids.nearest(points, groups, metric)[0]
        order = np.lexsort((slots, parent_indices))
        parent_indices = parent_indices[order]
        slots = slots[order]
        member_nos = (order - members.offsets.to_numpy()[parent_indices]).astype(
            np.int32
        )
        run_starts = np.flatnonzero(
            np.diff(parent_indices, prepend=-1) | np.diff(slots, prepend=-1)
        )
        offsets = np.append(run_starts, len(order))
        source_rows = parent_indices[run_starts]
        targets = final_centroids.take(slots[run_starts])
        columns = {
            "line_id": line_ids[source_rows],
            "member_nos": pa.ListArray.from_arrays(offsets, member_nos),
            "members": pa.ListArray.from_arrays(offsets, to_list_array(points[order])),
            "centroid_id": line_ids[targets.ids],
            "start": to_list_array(initial_centroids.coords[targets.ids]),
            "coords": to_list_array(targets.coords),
            "passes": n_iterations[targets.groups],
        }
        return pa.table({key: bucket[key].take(source_rows) for key in keys} | columns)

    schema = StructType(
        [*clusters.select(*keys).schema, *StructType.fromDDL(_CONVERGENCE_SCHEMA)]
    )
    return bucket_groups(clusters, keys, n_coordinates).applyInArrow(fit_bucket, schema)


def _fit_groupings_distributed(
    clusters: DataFrame, keys: list[str], width: int, metric: Metric
) -> DataFrame:
    members = checkpoint(
        clusters.select(
            "line_id", *keys, F.posexplode("members").alias("member_no", "features")
        )
    )
    initial_exprs = (
        "line_id AS centroid_id",
        "centroid AS start",
        "centroid AS coords",
        "0 AS signature",
        "0 AS last_change",
    )
    centroids = checkpoint(clusters.selectExpr(*keys, *initial_exprs))

    # Parallel sums are not bitwise reproducible, so keep a centroid as is if its membership checksum is unchanged.
    mean = aggregate_per_dimension("avg", width).cast(
        "array<float>" if metric is Metric.FLOAT32 else "array<double>"
    )
    signature = F.sum(F.xxhash64("line_id", "member_no").cast("decimal(20, 0)"))
    agg_exprs = (
        mean.cast("array<double>").alias("mean"),
        signature.alias("members"),
        F.max("distance").alias("radius"),
    )
    new_coords = F.expr("IF(members = signature OR radius = 0, coords, mean)")
    seen_fingerprints = []
    for iteration in count(1):
        active_centroids = centroids.dropna(subset="coords")
        assigned = assign_within_groups(
            members, active_centroids, keys, ["line_id", "member_no"], width, metric
        )
        last_change = F.when(
            new_coords.eqNullSafe(F.col("coords")), F.col("last_change")
        ).otherwise(iteration)
        updates = {
            "coords": new_coords,
            "signature": F.col("members"),
            "last_change": last_change,
        }
        with_stats = centroids.join(
            assigned.groupBy("centroid_id").agg(*agg_exprs), "centroid_id", "left"
        )
        centroids = checkpoint(
            with_stats.withColumns(updates).select(centroids.columns)
        )
        if (
            fingerprint := compute_fingerprint(
                centroids, F.xxhash64("centroid_id", "signature")
            )
        ) in seen_fingerprints:
            break
        seen_fingerprints.append(fingerprint)

    iteration_counts = centroids.groupBy(*keys).agg(
        (F.max("last_change") + 1).alias("passes")
    )
    final_centroids = lookup_join(active_centroids, iteration_counts, keys).select(
        "centroid_id", "start", "coords", "passes"
    )
    sorted_members = F.sort_array(F.collect_list(F.struct("member_no", "features")))
    member_arrays = sorted_members["member_no"].alias("member_nos"), sorted_members[
        "features"
    ].alias("members")
    return lookup_join(
        assigned.groupBy(*keys, "line_id", "centroid_id").agg(*member_arrays),
        final_centroids,
        ["centroid_id"],
    )
