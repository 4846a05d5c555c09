"""Jobs that compute ranks, order statistics and rank-based k-means seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.frames import explode_by_dimension, create_local_df
from rankmeans.functions.numbers import is_finite
from rankmeans.operators.ordering import with_rank, with_sections
from rankmeans.operators.points import points_from_columns
from rankmeans.operators.seeding import (
    SeedRule,
    approximate_rank_seeds,
    list_rank_seeds,
)
from rankmeans.operators.selection import compute_order_statistics
from rankmeans.sources.tables import (
    LINEITEM_MEASURES,
    N_SKILLS,
    read_table,
    read_skill_points,
)


def sort_into_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by pay and bucket them into terciles, the sections used to select rank seeds."""
    valid_pay_df = (
        read_table(spark, data_dir, "staff")
        .filter(is_finite(F.col("pay")))
        .select("employee_id", "pay")
    )
    return with_sections(valid_pay_df, ["pay", "employee_id"], 3)


def rank_each_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rank of each skill score within its dimension."""
    scores_df = read_skill_points(spark, data_dir).select(
        "employee_id", F.posexplode("features").alias("dim", "score")
    )
    return with_rank(scores_df, ["score", "employee_id"], keys=["dim"]).drop("n_rows")


def values_at_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles 0 to 100 of four ``lineitem`` columns, without interpolation."""
    lineitem_df = read_table(spark, data_dir, "lineitem")
    exploded_measures = F.posexplode(F.array(*LINEITEM_MEASURES)).alias(
        "series", "value"
    )
    values_df = lineitem_df.select(exploded_measures, F.lit(1).alias("copies"))

    def get_percentile_ranks(series: int, n: int) -> list[int]:
        return [pct * (n - 1) // 100 for pct in range(101)]

    stats_by_series = compute_order_statistics(
        values_df.filter(is_finite(F.col("value"))),
        len(LINEITEM_MEASURES),
        get_percentile_ranks,
    )
    rows = (
        (LINEITEM_MEASURES[series], pct, rank, stats.values[rank])
        for series, stats in stats_by_series.items()
        for pct, rank in enumerate(get_percentile_ranks(series, stats.n))
    )
    return create_local_df(
        spark, rows, "column_name string, pct int, rank_no bigint, ranked_value double"
    )


def scalar_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial centroids for clustering on pay for each k from 1 to 10, without the cost of a fit."""
    pay_df = points_from_columns(read_table(spark, data_dir, "staff"), ["pay"])
    return list_rank_seeds(pay_df, 1, range(1, 11), SeedRule.FROM_TOP).withColumn(
        "seed", F.col("seed")[0]
    )


def vector_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rank seeds for eight clusters of skill vectors."""
    seeds_df = list_rank_seeds(
        read_skill_points(spark, data_dir), N_SKILLS, [8], SeedRule.FROM_BOTTOM
    )
    return explode_by_dimension(seeds_df, "seed").select(
        "seed_no", "dim", "rank_no", "seed"
    )


def approx_vector_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`vector_seeds` in a single scan, with a relative rank error of at most 0.001."""
    return approximate_rank_seeds(
        read_skill_points(spark, data_dir), 8, rank_error=0.001
    )
