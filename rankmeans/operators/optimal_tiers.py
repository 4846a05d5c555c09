"""Find the optimal split of a column into three tiers without collecting its distinct values.

Values are aggregated into ordered histogram bins. The cost of a split between two bins can be computed exactly. For
splits inside a bin, the bin is replaced by two point masses at its endpoints that preserve its count and sum.
Splitting between them gives a lower bound on the cost of any real split in that bin. Only bins whose lower bound
could beat the best exact split are subdivided in another scan, until none remain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.frames import checkpoint, create_local_df
from rankmeans.operators.points import value_counts
from rankmeans.operators.selection import Buckets

N_TIERS = 3

# Every pair of split points is evaluated, so use fewer bins than for rank lookups.
BIN_BUDGET = 2048

# Relative tolerance below which costs are indistinguishable in double precision.
_TIE_TOLERANCE = 1e-13


def compute_optimal_tiers(
    df: DataFrame, column: str, budget: int = BIN_BUDGET
) -> DataFrame:
    """Split a column's finite values into the three tiers that minimize the within-tier sum of squared errors.

    Equal values share a tier, and ties go to the lowest split points. Returns one row per tier with
    ``cluster_id``, ``centroid``, ``n_members``, ``min_member``, ``max_member`` and ``sse``.
    """
    counts = value_counts(df, column)
    values = checkpoint(
        counts.select(
            F.lit(0).alias("series"), F.col("features")[0].alias("value"), "copies"
        )
    )
    bins = _assign_tiers_to_bins(Buckets.by_magnitude(values, 1, budget))
    tiers = bins.groupby("tier").agg(
        {"total": "sum", "n": "sum", "low": "min", "high": "max"}
    )
    tier_stats = create_local_df(
        df.sparkSession,
        tiers.assign(total=tiers["total"] / tiers["n"]).itertuples(),
        "cluster_id int, centroid double, n_members bigint, min_member double, max_member double",
    )
    tier = sum(
        ((F.col("value") >= low).cast("int") for low in tiers["low"].tolist()[1:]),
        F.lit(0),
    )
    members = values.withColumn("cluster_id", tier).join(
        F.broadcast(tier_stats), "cluster_id"
    )
    squared_error = F.expr(
        "IF(min_member = max_member, 0D, copies * pow(value - centroid, 2))"
    )
    return members.groupBy(*tier_stats.columns).agg(F.sum(squared_error).alias("sse"))


def _assign_tiers_to_bins(buckets: Buckets) -> pd.DataFrame:
    """Refine the bins until the optimal splits fall on bin boundaries, then assign each bin a ``tier``."""
    new_bins = buckets.count()
    final_bins = new_bins[:0]
    while True:
        all_bins = pd.concat({"settled": final_bins, "newest": new_bins}).sort_values(
            "low"
        )
        splits, may_improve = _find_best_splits(all_bins)
        to_refine = [
            label for source, label in all_bins.index[may_improve] if source == "newest"
        ]
        if not to_refine:
            return all_bins.assign(
                tier=np.searchsorted(splits, np.arange(len(all_bins)), side="right")
            )
        final_bins = pd.concat(
            [final_bins, new_bins.drop(to_refine)], ignore_index=True
        )
        buckets = buckets.zoom(new_bins.loc[to_refine])
        new_bins = buckets.count()


def _find_best_splits(bins: pd.DataFrame) -> tuple[list[int], np.ndarray]:
    """Return the bin indices that the best exact splits precede, and a mask of bins that may contain a better split."""
    n, low, high, total = (
        bins[name].to_numpy(float) for name in ("n", "low", "high", "total")
    )
    splittable = low < high
    if len(bins) < N_TIERS:
        return list(range(1, len(bins))), splittable

    # Bin b becomes point masses 2b and 2b + 1, so a split before an even index falls on a bin boundary.
    upper_weight = np.divide(
        total - n * low, high - low, out=n / 2, where=splittable
    ).clip(0.5, n - 0.5)
    weights = np.column_stack([n - upper_weight, upper_weight]).ravel()
    values = np.column_stack([low, high]).ravel()
    prefix_sse = _cumulative_sse(weights, values)
    suffix_sse = _cumulative_sse(weights[::-1], values[::-1])[::-1]

    def compute_split_costs(first: int) -> np.ndarray:
        """Return the cost of each possible second split, given a first split before index ``first``."""
        return (
            prefix_sse[first - 1]
            + _cumulative_sse(weights[first:-1], values[first:-1])
            + suffix_sse[first + 1 :]
        )

    lower_bounds = np.full(len(values), np.inf)
    exact_costs = np.full(len(values), np.inf)
    for first in range(1, len(values) - 1):
        costs = compute_split_costs(first)
        lower_bounds[first:] = np.minimum(
            lower_bounds[first:], np.append(costs.min(), costs)
        )
        if first % 2 == 0:
            exact_costs[first] = costs[1::2].min(initial=np.inf)

    threshold = exact_costs.min() * (1 + _TIE_TOLERANCE)
    first = int((exact_costs <= threshold).argmax())
    second = (
        first + 2 + 2 * int((compute_split_costs(first)[1::2] <= threshold).argmax())
    )
    return [first // 2, second // 2], splittable & (lower_bounds[1::2] <= threshold)


def _cumulative_sse(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the weighted sum of squared errors of each prefix of ``values``, accumulating only non-negative terms."""
    offsets = values - values[0]
    cumulative_weight = weights.cumsum()
    running_mean = (weights * offsets).cumsum() / cumulative_weight
    increments = (
        weights[1:]
        * cumulative_weight[:-1]
        / cumulative_weight[1:]
        * (offsets[1:] - running_mean[:-1]) ** 2
    )
    return np.append(0.0, increments.cumsum())
