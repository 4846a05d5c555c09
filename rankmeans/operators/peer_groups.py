"""Split points into small groups of similar points by recursively bisecting the dimension with the widest range.

Subsets too large for one task are bisected using a distributed ranking. Once a subset fits, a single task finishes it.
Both paths make the same splits, so the result does not depend on when that switch happens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankmeans.frames import checkpoint
from rankmeans.functions.blocks import to_list_array, to_matrix
from rankmeans.operators.ordering import with_rank
from rankmeans.operators.points import aggregate_per_dimension
from rankmeans.operators.skew import lookup_join

MAX_POINTS_IN_TASK = 250_000


def assign_peer_groups(
    points: DataFrame,
    key_col: str,
    id_col: str,
    n_dims: int,
    min_size: int,
    max_points_in_task: int = MAX_POINTS_IN_TASK,
) -> DataFrame:
    """Split each key's points into groups of at least ``min_size`` and fewer than ``2 * min_size`` members.

    Returns ``key_col``, ``id_col`` (which must be unique and breaks ties), a zero-based ``group_no`` within the key,
    and the group's ``n_members`` and ``mean``. Keys with too few points are dropped.
    """
    if min_size < 1:
        raise ValueError(f"min_size must be at least 1, got {min_size}")
    # A subset of n points yields n div min_size groups, so its first group number can serve as its identifier.
    subset_keys = [key_col, "group_no"]
    pending = points.select(
        key_col, id_col, "features", F.lit(0).cast("bigint").alias("group_no")
    )
    small_subsets = pending.limit(0)
    ranges = F.zip_with(
        aggregate_per_dimension("max", n_dims),
        aggregate_per_dimension("min", n_dims),
        lambda high, low: high - low,
    )
    while True:
        subset_stats = pending.groupBy(*subset_keys).agg(
            F.count("*").alias("n"), ranges.alias("ranges")
        )
        oversized = checkpoint(
            subset_stats.filter(F.col("n") > max(max_points_in_task, 2 * min_size))
        )
        if oversized.isEmpty():
            break
        split_dims = oversized.selectExpr(
            *subset_keys, "array_position(ranges, array_max(ranges)) - 1 AS dim"
        )
        joined = lookup_join(pending, split_dims, subset_keys, "left")
        small_subsets = small_subsets.union(
            joined.filter("dim IS NULL").select(pending.columns)
        )
        to_split = joined.filter("dim IS NOT NULL").withColumn(
            "value", F.expr("features[dim]")
        )
        n_lower_groups = F.expr(f"n_rows div {2 * min_size}")
        group_no = F.col("group_no") + F.when(
            F.col("rank_no") < n_lower_groups * min_size, 0
        ).otherwise(n_lower_groups)
        pending = (
            with_rank(to_split, ["value", id_col], subset_keys)
            .withColumn("group_no", group_no)
            .select(pending.columns)
        )

    def split_subset(table):
        table = table.sort_by(id_col)[: len(table) if len(table) >= min_size else 0]
        matrix = to_matrix(table["features"], n_dims)
        order, starts = _bisect_recursively(matrix, min_size)
        sizes = np.diff(starts, append=len(table))
        means = np.add.reduceat(matrix[order], starts) / sizes[:, None]
        group_indices = np.arange(len(sizes)).repeat(sizes)
        stat_cols = {
            "n_members": sizes[group_indices],
            "mean": to_list_array(means[group_indices]),
        }
        label_cols = {
            key_col: table[key_col],
            id_col: table[id_col].take(order),
            "group_no": table["group_no"].to_numpy() + group_indices,
        }
        return pa.table(label_cols | stat_cols)

    added_fields = StructType.fromDDL(
        "group_no bigint, n_members bigint, mean array<double>"
    )
    schema = StructType([points.schema[key_col], points.schema[id_col], *added_fields])
    return (
        small_subsets.union(pending)
        .groupBy(*subset_keys)
        .applyInArrow(split_subset, schema)
    )


def _bisect_recursively(
    points: np.ndarray, min_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation of the points and each group's start offset in it. Each level is split with a single sort."""
    order = np.arange(len(points))
    starts = order[:1]
    while ((sizes := np.diff(starts, append=len(points))) >= 2 * min_size).any():
        ranges = np.maximum.reduceat(points[order], starts) - np.minimum.reduceat(
            points[order], starts
        )
        order = order[
            np.lexsort(
                (
                    order,
                    points[order, ranges.argmax(axis=1).repeat(sizes)],
                    starts.repeat(sizes),
                )
            )
        ]
        starts = np.union1d(starts, starts + sizes // (2 * min_size) * min_size)
    return order, starts
