"""Backfill a streaming job by replaying a stored table."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.frames import compute_fingerprint, clone_session, get_shuffle_partitions
from rankmeans.sources import storage
from rankmeans.sources.periods import write_batches

ROWS_PER_BATCH = 50_000_000
_MIN_ROWS_PER_PARTITION = 20_000


def replay(
    df: DataFrame,
    arrival_col: str,
    folder: str,
    min_batches: int,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> Iterator[DataFrame]:
    """Replay a table as a file stream in ``arrival_col`` timestamp order, yielding the stream after each batch.

    Batches are similar in size, up to roughly ``rows_per_batch`` rows, and each becomes one micro-batch. Run the job on
    every yielded stream; it restarts from its checkpoint each time.

    Batches are staged in ``folder`` and moved to its inbox one at a time, so an interrupted replay resumes when given
    the same folder, and a completed one adds no new data. Raises ``ValueError`` if the folder holds a different table.
    """
    spark = df.sparkSession
    fingerprint = compute_fingerprint(df, F.xxhash64(*df.columns))
    if not storage.exists(spark, folder):
        with storage.publishing(spark, folder) as staging_dir:
            n_batches = max(min_batches, ceil(fingerprint["n_rows"] / rows_per_batch))
            _write_replay_batches(df, arrival_col, n_batches, f"{staging_dir}/waiting")
            storage.make_folder(spark, f"{staging_dir}/inbox")
            storage.write_json(spark, f"{staging_dir}/table.json", fingerprint)
    elif storage.read_json(spark, f"{folder}/table.json") != fingerprint:
        raise ValueError(f"{folder} was filled from another table")

    reader = _create_sized_session(spark, fingerprint["n_rows"]).readStream.schema(
        df.schema
    )
    stream_df = reader.parquet(f"{folder}/inbox", recursiveFileLookup=True)
    if storage.children(spark, f"{folder}/inbox"):
        yield stream_df
    for name in sorted(
        storage.children(spark, f"{folder}/waiting"), key=lambda name: (len(name), name)
    ):
        storage.rename(
            spark,
            f"{folder}/waiting/{name}",
            f"{folder}/inbox/{name.partition('=')[2]}",
        )
        yield stream_df


def _write_replay_batches(
    df: DataFrame, arrival_col: str, n_batches: int, folder: str
) -> None:
    arrival_micros = F.unix_micros(arrival_col)
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    if upper_bounds := df.agg(
        F.percentile_approx(arrival_micros, quantiles, 30 * n_batches)
    ).first()[0]:
        write_batches(
            df,
            F.size(F.filter(F.lit(upper_bounds), lambda bound: bound < arrival_micros)),
            folder,
        )
    else:
        # An empty file still triggers a micro-batch, so the job's output tables are created.
        df.write.parquet(f"{folder}/batch=0")


def _create_sized_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Clone the session, capping its shuffle partitions based on the row count.

    Spark does not coalesce small state partitions, and each one is a state store to open and commit. Each also reports
    a metric for every other partition. Once every core has a partition, the count therefore grows with the square root
    of the row count, in multiples of the core count, so metric overhead grows at most linearly with the table size.
    """
    max_partitions = max(1, ceil(n_rows / _MIN_ROWS_PER_PARTITION))
    cores = spark.sparkContext.defaultParallelism
    n_partitions = min(max_partitions, cores * ceil(sqrt(max_partitions) / cores))
    return clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                min(n_partitions, get_shuffle_partitions(spark))
            )
        },
    )
