"""Operations on saved clusters: one row per line of a cluster file, with its ``centroid`` and ``members``.

Clusters with the same values in the key columns form a *grouping*. Each grouping is processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rankmeans.frames import checkpoint
from rankmeans.functions.distances import Metric
from rankmeans.operators.ordering import with_rank
from rankmeans.operators.pivot_search import assign_within_groups
from rankmeans.operators.points import aggregate_per_dimension


def explode_members(clusters: DataFrame) -> DataFrame:
    """Return one row per ``member``, with its zero-based ``member_no``. Empty clusters produce no rows."""
    return clusters.select(
        "*", F.posexplode("members").alias("member_no", "member")
    ).drop("members")


def collect_members(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    tiebreak_col: str,
    page_size: int,
) -> DataFrame:
    """Collect each cluster's sorted ``members`` into arrays of at most ``page_size``, numbered by ``page_no``.

    Duplicates are kept. ``tiebreak_col`` must be a unique column. Pagination bounds the row size for large clusters.
    """
    ranked = with_rank(
        df.select(*keys, member_col, tiebreak_col), [member_col, tiebreak_col], keys
    )
    pages = ranked.groupBy(*keys, F.expr(f"rank_no div {page_size} AS page_no"))
    return pages.agg(F.sort_array(F.collect_list(member_col)).alias("members"))


def run_lloyd_iteration(
    clusters: DataFrame,
    keys: Sequence[str],
    width: int,
    metric: Metric = Metric.EUCLIDEAN,
) -> DataFrame:
    """Assign each member to the nearest centroid in its grouping and recompute the means.

    Ties go to the highest ``line_id``. Returns one row per non-empty cluster: ``line_id``, the keys, ``old_centroid``,
    ``new_centroid``, ``n_members``, and ``n_moved``, the number of members reassigned from another cluster. Scalar
    centroids are returned as single-element arrays.
    """
    clusters = checkpoint(clusters.select("line_id", *keys, "centroid", "members"))
    vector_template = (
        "{}"
        if isinstance(clusters.schema["centroid"].dataType, ArrayType)
        else "array(double({}))"
    )
    centroids = clusters.selectExpr(
        *keys,
        "line_id AS centroid_id",
        f"{vector_template.format('centroid')} AS coords",
    )

    def to_points(df: DataFrame) -> DataFrame:
        return (
            explode_members(df)
            .withColumn("features", F.expr(vector_template.format("member")))
            .drop("centroid", "member")
        )

    means = (
        assign_within_groups(
            clusters,
            centroids,
            keys,
            ["line_id", "member_no"],
            width,
            metric,
            unnest=to_points,
        )
        .groupBy("centroid_id")
        .agg(
            aggregate_per_dimension("avg", width).alias("new_centroid"),
            F.count("*").alias("n_members"),
            F.count_if(F.col("line_id") != F.col("centroid_id")).alias("n_moved"),
        )
    )
    return centroids.join(means, "centroid_id").withColumnsRenamed(
        {"centroid_id": "line_id", "coords": "old_centroid"}
    )


def match_revisions(clusters: DataFrame, key_col: str, revision_col: str) -> DataFrame:
    """Compare the centroids of each grouping in revision ``n`` with those in revision ``n - 1``, if it exists.

    Returns the cluster counts ``n_old`` and ``n_new``, ``n_pairs`` (old/new pairs with equal centroids), ``n_lost``
    (unmatched old clusters), and ``converged`` (whether ``n_pairs`` equals ``n_old``). Pairs are counted by
    multiplying group sizes and are never materialized.
    """
    # Each cluster is used in two comparisons: as the new side in its own revision, and as the old side in the next.
    as_new = f"struct({revision_col} + 0L AS step, false AS old)"
    as_old = f"struct({revision_col} + 1L AS step, true AS old)"
    centroid_counts = (
        clusters.selectExpr(key_col, "centroid", f"inline(array({as_new}, {as_old}))")
        .groupBy(key_col, "step", "centroid")
        .agg(F.expr("count_if(old) AS before"), F.expr("count_if(NOT old) AS after"))
    )
    agg_exprs = (
        "sum(before) AS n_old",
        "sum(after) AS n_new",
        "sum(before * after) AS n_pairs",
        "sum(IF(after = 0, before, 0)) AS n_lost",
    )
    compared = (
        centroid_counts.groupBy(key_col, "step")
        .agg(*map(F.expr, agg_exprs))
        .filter("n_old > 0 AND n_new > 0")
    )
    count_cols = ("n_old", "n_new", "n_pairs", "n_lost")
    return compared.selectExpr(
        key_col,
        f"int(step) AS {revision_col}",
        *count_cols,
        "n_pairs = n_old AS converged",
    )
