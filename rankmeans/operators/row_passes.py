"""Passes in generated JVM code, for a few narrow centroids.

The rows have their coordinates in the columns ``x0``, ``x1`` and so on, with ``part``, ``copies``, ``weight`` and
``hash``. Each row looks its centroids up by part, in a constant. The centroids are therefore data and not code, and
every pass reuses the code that the first one compiled.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.frames import with_column_no_pushdown
from rankmeans.functions.distances import to_sql_literals, vector_sql
from rankmeans.operators.lloyd import CHECKSUM_BITS, FitBatch


def coordinate_columns(width: int) -> list[str]:
    return [f"x{dim}" for dim in range(width)]


def aggregate_cluster_stats(rows: DataFrame, lineup: FitBatch) -> DataFrame:
    """For each ``fit`` and ``slot`` with members, the fields of a tally."""
    measured, gaps = _compute_distances(rows, lineup)
    last_nearest = " ".join(
        f"WHEN {gap} THEN {slot}" for slot, gap in reversed(list(enumerate(gaps)))
    )
    sums = (f"sum(weight * {name})" for name in coordinate_columns(lineup.width))
    marks = (
        f"sum(shiftright(shiftleft(hash, {skipped}), {64 - CHECKSUM_BITS}))"
        for skipped in (0, CHECKSUM_BITS)
    )
    return measured.groupBy(
        "fit", F.expr(f"CASE least_gap {last_nearest} END - unused AS slot")
    ).agg(
        F.expr("sum(copies) AS sizes"),
        F.expr("sum(weight) AS weights"),
        F.expr(f"array({', '.join(sums)}) AS sums"),
        F.expr("sum(weight * least_gap * least_gap) AS sse"),
        F.expr(f"array({', '.join(marks)}) AS marks"),
    )


def in_doubt(
    rows: DataFrame, lineup: FitBatch, margins: Mapping[int, float]
) -> DataFrame:
    """The points whose two least distances are within a fit's margin, with that fit as their ``part``."""
    measured, gaps = _compute_distances(rows, lineup)
    margin = (
        f"{vector_sql(margins.get(fit, 0) for fit in range(max(margins) + 1))}[fit]"
    )
    limited = measured.withColumn(
        "farthest", F.expr(f"(least_gap + {margin}) * (1 + 1e-9)")
    )
    n_near = " + ".join(f"int({gap} <= farthest)" for gap in gaps)
    doubtful = with_column_no_pushdown(limited, "n_near", F.expr(n_near)).filter(
        "n_near > 1"
    )
    features = F.array(*coordinate_columns(lineup.width)).alias("features")
    return doubtful.select(F.col("fit").alias("part"), features, "copies", "weight")


def _compute_distances(
    rows: DataFrame, lineup: FitBatch
) -> tuple[DataFrame, list[str]]:
    """One row for each point and ``fit`` that covers it, with a distance column per slot and the ``least_gap``."""
    width = lineup.width
    n_slots = lineup.most_centroids
    gaps = [f"gap{slot}" for slot in range(n_slots)]

    def entry(fit: int) -> str:
        # Copies of the first centroid fill the unused slots. They stand before it, so they lose every tie.
        unused = n_slots - len(lineup.coords[fit])
        padded = np.pad(lineup.coords[fit], ((unused, 0), (0, 0)), mode="edge")
        return f"struct({fit} AS fit, {unused} AS unused, struct({', '.join(to_sql_literals(padded.flat))}) AS coords)"

    def gap(slot: int) -> str:
        centroid = [f"coords.col{slot * width + dim + 1}" for dim in range(width)]
        return (
            f"{lineup.metric.sql(coordinate_columns(width), centroid)} AS {gaps[slot]}"
        )

    by_part = ", ".join(
        f"array({', '.join(map(entry, fits))})" for fits in lineup.fits_of_part
    )
    with_centroids = rows.selectExpr("*", f"inline(array({by_part})[part])")
    least = f"least({', '.join(gaps)}, double('inf')) AS least_gap"
    return with_centroids.selectExpr("*", *map(gap, range(n_slots)), least), gaps
