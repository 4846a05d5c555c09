"""Exact order statistics without sorting.

The first scan builds a histogram of ordered buckets (the ``band`` column). The counts identify the bucket containing
each requested rank, and later scans subdivide only those buckets until each holds a single distinct value. Only the
counts are shuffled and collected. Each scan narrows the search by a factor of up to thousands, so a few scans are
enough for any number of rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.frames import create_local_df

# Approximate maximum number of buckets returned by one scan, divided among the ranges being split.
BUCKET_BUDGET = 1 << 20
_MIN_BUCKETS_PER_RANGE = 8
_MAX_BUCKETS_PER_RANGE = 1 << 16

# The value range is unknown on the first scan, so buckets are evenly spaced in the 16th root of the magnitude, which
# works as well as a logarithm and is much cheaper. Larger magnitudes are clamped to this limit and share a bucket.
_MAX_MAGNITUDE = 2.0**48


@dataclass(frozen=True)
class Buckets:
    """Values assigned to buckets keyed by ``(parent, band)``. Within a parent, ``band`` increases with the value."""

    rows: DataFrame
    budget: int

    @classmethod
    def by_magnitude(
        cls, values: DataFrame, n_series: int, budget: int = BUCKET_BUDGET
    ) -> Buckets:
        """Assign ``(series, value, copies)`` rows to their initial buckets, using the series as the parent."""
        scale = _buckets_per_range(budget, n_series) / 2 / _MAX_MAGNITUDE ** (1 / 16)
        root_sql = f"sqrt(sqrt(sqrt(sqrt(least(abs(value), {_MAX_MAGNITUDE}D)))))"
        bucket_sql = f"int(sign(value) * {root_sql} * {scale}D)"
        return cls(
            values.selectExpr(
                "int(series) AS parent", f"{bucket_sql} AS band", "value", "copies"
            ),
            budget,
        )

    def count(self) -> pd.DataFrame:
        """Scan the values and return the sorted buckets, each with its ``n``, ``low``, ``high`` and ``total``."""
        agg_exprs = (
            "sum(copies) AS n",
            "min(value) AS low",
            "max(value) AS high",
            "sum(value * copies) AS total",
        )
        histogram = self.rows.groupBy("parent", "band").agg(*map(F.expr, agg_exprs))
        return (
            histogram.toArrow()
            .to_pandas()
            .sort_values(["parent", "band"], ignore_index=True)
        )

    def zoom(self, selected_buckets: pd.DataFrame) -> Buckets:
        """Subdivide selected rows of :meth:`count` into finer buckets, using each row's index as the parent."""
        ranges = create_local_df(
            self.rows.sparkSession,
            selected_buckets[["parent", "band", "low", "high"]].itertuples(),
            "range_no int, parent int, band int, low double, high double",
        )
        bucket_sql = f"int((value - low) / (high - low) * {_buckets_per_range(self.budget, len(selected_buckets))})"
        matched_df = self.rows.join(F.broadcast(ranges), ["parent", "band"])
        return Buckets(
            matched_df.selectExpr(
                "range_no AS parent", f"{bucket_sql} AS band", "value", "copies"
            ),
            self.budget,
        )


@dataclass
class OrderStatistics:
    """The size of a series and its values at the requested ranks."""

    n: int
    values: dict[int, float] = field(default_factory=dict)


def compute_order_statistics(
    values: DataFrame,
    n_series: int,
    get_ranks: Callable[[int, int], Iterable[int]],
    budget: int = BUCKET_BUDGET,
) -> dict[int, OrderStatistics]:
    """Compute the exact values at the given zero-based ranks, in ascending order, for several series at once.

    ``values`` has a ``series`` index below ``n_series``, a finite ``value`` and its frequency in ``copies``.
    ``get_ranks(series, n)`` returns the ranks to look up in a series of ``n`` values. Empty series are omitted.
    """
    buckets = Buckets.by_magnitude(values, n_series, budget)
    histogram = buckets.count()
    order_stats = {
        series: OrderStatistics(int(n))
        for series, n in histogram.groupby("parent")["n"].sum().items()
    }
    # Unresolved ranks for each parent, as (series, rank within the series, rank within the parent).
    pending = {
        series: [
            (series, rank, rank) for rank in get_ranks(series, order_stats[series].n)
        ]
        for series in order_stats
    }

    while True:
        parents, sizes, lows, highs = (
            histogram[name].to_numpy() for name in ("parent", "n", "low", "high")
        )
        offsets = sizes.cumsum() - sizes
        next_pending = defaultdict(list)
        for parent, targets in pending.items():
            for series, rank, rank_in_parent in targets:
                if not 0 <= rank < order_stats[series].n:
                    raise IndexError(
                        f"there is no rank {rank} among {order_stats[series].n} values"
                    )
                position = offsets[parents.searchsorted(parent)] + rank_in_parent
                bucket = int(offsets.searchsorted(position, side="right")) - 1
                if lows[bucket] == highs[bucket] or position == offsets[bucket]:
                    order_stats[series].values[rank] = float(lows[bucket])
                elif position == offsets[bucket] + sizes[bucket] - 1:
                    order_stats[series].values[rank] = float(highs[bucket])
                else:
                    next_pending[bucket].append(
                        (series, rank, position - offsets[bucket])
                    )
        if not next_pending:
            return order_stats
        buckets = buckets.zoom(histogram.loc[list(next_pending)])
        pending = next_pending
        histogram = buckets.count()


def to_coordinate_series(
    points: DataFrame, width: int, part_expr: str = "0", copies_expr: str = "1L"
) -> DataFrame:
    """Explode points into input rows for :func:`compute_order_statistics`, with ``series = part * width + dim``."""
    coordinates = points.selectExpr(
        f"{part_expr} AS part", f"{copies_expr} AS copies", "posexplode_outer(features)"
    )
    return coordinates.selectExpr(
        f"part * {width} + pos AS series", "col AS value", "copies"
    )


class Median(NamedTuple):
    n: int
    values: list[float]


def compute_coordinate_medians(
    points: DataFrame, width: int, part_expr: str, n_parts: int
) -> dict[int, Median]:
    """Return the point count ``n`` and per-dimension median (rank ``n div 2``) of each non-empty part, in order."""
    order_stats = compute_order_statistics(
        to_coordinate_series(points, width, part_expr),
        n_parts * width,
        lambda _, n: [n // 2],
    )
    sizes = {series // width: stats.n for series, stats in order_stats.items()}
    return {
        part: Median(
            n, [order_stats[part * width + dim].values[n // 2] for dim in range(width)]
        )
        for part, n in sizes.items()
    }


def _buckets_per_range(budget: int, n_ranges: int) -> int:
    return max(
        _MIN_BUCKETS_PER_RANGE, min(_MAX_BUCKETS_PER_RANGE, budget // max(1, n_ranges))
    )
