"""Split a table into consecutive batches."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame

from rankmeans.functions.dates import truncate_to_period
from rankmeans.sources import storage


def write_batches(df: DataFrame, batch_key: Column, folder: str) -> dict[str, str]:
    """Write ``df`` partitioned by ``batch_key`` in one scan. Return each partition's path, keyed by its string value."""
    df.withColumn("batch", batch_key).write.parquet(folder, partitionBy="batch")
    return {
        name.removeprefix("batch="): f"{folder}/{name}"
        for name in storage.children(df.sparkSession, folder)
    }


def split_by_period(
    df: DataFrame, timestamp_col: str, period: str
) -> Iterator[tuple[date, DataFrame]]:
    """Yield the start date and rows of each non-empty UTC month or quarter, in chronological order.

    Each DataFrame reads only its own partition. The files are deleted when iteration ends.
    """
    spark = df.sparkSession
    with storage.work_folder(spark) as work_dir:
        for start_date, partition_dir in write_batches(
            df, truncate_to_period(timestamp_col, period), f"{work_dir}/periods"
        ).items():
            yield date.fromisoformat(start_date), spark.read.schema(df.schema).parquet(
                partition_dir
            )
