"""Window-like operators for groups that may be far too large for a single task.

Rows are range-partitioned by the group keys and sort order, which splits a large group into consecutive *runs*. Each
run is processed independently, and a small table with one row per run carries state across partitions. The runs are
checkpointed because range boundaries are sampled and must be identical for both downstream reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankmeans.frames import checkpoint, get_shuffle_partitions
from rankmeans.operators.skew import has_hot_key, lookup_join

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def with_rank(
    rows: DataFrame, order: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_no``, the zero-based row number within each group, and ``n_rows``, the group size.

    Without keys, the whole table is one group. ``order`` should end with a unique column to break ties.
    """
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    position_cols = {
        "_run": F.spark_partition_id(),
        "_seq": F.monotonically_increasing_id(),
    }
    if not keys:
        keys, position_cols["_everything"] = ["_everything"], F.lit(0)
    runs = checkpoint(sorted_df.withColumns(position_cols))

    group_window = Window.partitionBy(*keys)
    rows_before = F.sum("_size").over(group_window.orderBy("_run")) - F.col("_size")
    offsets = (
        runs.groupBy(*keys, "_run")
        .agg(F.count("*").alias("_size"), F.min("_seq").alias("_first"))
        .withColumns(
            {
                "_offset": rows_before - F.col("_first"),
                "n_rows": F.sum("_size").over(group_window),
            }
        )
    )
    ranked = lookup_join(runs, offsets, [*keys, "_run"])
    return ranked.select(
        *rows.columns, (F.col("_seq") + F.col("_offset")).alias("rank_no"), "n_rows"
    )


def with_sections(rows: DataFrame, order: Sequence[str], k: int) -> DataFrame:
    """Rank all rows and split them into ``k`` equal-sized sections, with any remainder in the last one.

    ``section_no`` is null when there are fewer rows than sections.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    section = F.expr(
        f"IF(n_rows < {k}, NULL, least({k - 1}, rank_no div (n_rows div {k})))"
    )
    return (
        with_rank(rows, order)
        .withColumn("section_no", section.cast("int"))
        .drop("n_rows")
    )


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value_col`` over the preceding rows in each group, or null for a group's first row.

    The input is scanned more than once, so cache or checkpoint it if it is expensive to compute.
    """
    if not has_hot_key(rows, keys):
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        return rows.withColumn(output_col, F.max(value_col).over(window))

    runs = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_run", F.spark_partition_id()
        )
    )
    cross_run_window = (
        Window.partitionBy(*keys).orderBy("_run").rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    # Only a partition's first and last groups can span partitions, so the carry-over has at most one row per partition.
    boundaries = F.array(
        F.min(F.struct(*keys, value_col)), F.max(F.struct(*keys, value_col))
    )
    carry_over = (
        runs.groupBy("_run")
        .agg(boundaries.alias("_ends"))
        .select("_run", F.inline("_ends"))
        .groupBy(*keys, "_run")
        .agg(F.max(value_col).alias("_max"))
        .select(*keys, "_run", F.max("_max").over(cross_run_window).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    run_window = (
        Window.partitionBy(*keys, "_run")
        .orderBy(*order)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    preceding_max = F.greatest(F.max(value_col).over(run_window), "_carried")
    repartitioned = runs.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "_run"
    )
    return repartitioned.join(F.broadcast(carry_over), [*keys, "_run"], "left").select(
        *rows.columns, preceding_max.alias(output_col)
    )
