"""Utilities for creating, persisting and partitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankmeans.sources.storage import get_shared_folder, work_folder


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small list of rows. Using Arrow keeps the data in the JVM and avoids Python tasks."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(spark_schema)
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), spark_schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. An already persisted DataFrame is left unchanged."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def stored(
    rows: DataFrame, parent: str | None = None, rows_per_task: int | None = None
) -> Iterator[DataFrame]:
    """Materialize a DataFrame as a temporary Parquet table for a ``with`` block, in shared storage by default.

    Unlike caching, this gives column pruning, bounded split sizes and a truncated lineage.
    Splits are sized in compressed bytes, so their row count is unbounded unless ``rows_per_task`` is set.
    """
    spark = rows.sparkSession
    read_session = rows.sparkSession
    writer = rows.write
    if rows_per_task:
        # Set the file open cost to a full split so that each task reads at most one file.
        max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
        read_session = clone_session(
            spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
        )
        writer = writer.option("maxRecordsPerFile", rows_per_task)
    with work_folder(spark, parent) as work_dir:
        writer.parquet(f"{work_dir}/rows")
        stored_df = read_session.read.schema(rows.schema).parquet(f"{work_dir}/rows")
        # A union uses the session of its first DataFrame, so the config override does not affect other scans.
        yield (
            stored_df
            if read_session is spark
            else create_local_df(spark, [], stored_df.schema).union(stored_df)
        )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, in shared storage by default, so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def releasing_checkpoints(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary checkpoint directory. It is deleted on exit, invalidating the DataFrames checkpointed in it."""
    sc = spark.sparkContext
    shared_dir = get_shared_folder(spark)
    with work_folder(spark) as work_dir:
        sc.setCheckpointDir(work_dir)
        try:
            yield work_dir
        finally:
            sc.setCheckpointDir(shared_dir)


def compute_fingerprint(rows: DataFrame, row_hash: Column) -> dict[str, int]:
    """Return the row count and the sum of row hashes, a fingerprint that is independent of partitioning."""
    n_rows, hash_sum = rows.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))
    ).first()
    return {"n_rows": n_rows, "hash_sum": int(hash_sum or 0)}


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Return a copy of the session with config overrides applied. The original session is not modified."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **conf_overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition an input with so few partitions that most cores would be idle. Return larger inputs unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, unique_key)
        if 2 * rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def get_unique_column_name(rows: DataFrame, name: str, *other_dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of the DataFrames, ignoring case."""
    existing_names = {
        column.lower() for df in (rows, *other_dfs) for column in df.columns
    }
    while name in existing_names:
        name += "_"
    return name


def quoted(name: str) -> str:
    """Quote a column name with backticks, since it may contain dots."""
    return "`" + name.replace("`", "``") + "`"


def with_column_no_pushdown(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating an expensive expression.

    Predicate pushdown inlines a projected expression into each filter pushed past it. A generator blocks that pushdown.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def explode_by_dimension(rows: DataFrame, *vector_cols: str) -> DataFrame:
    """Explode equal-length array columns into one row per ``dim``, replacing each array with its element at ``dim``."""
    first_col, *other_cols = vector_cols
    exploded_df = rows.select("*", F.posexplode(first_col).alias("dim", "_coordinate"))
    coordinate_cols = {first_col: F.col("_coordinate")} | {
        name: F.col(name)[F.col("dim")] for name in other_cols
    }
    return exploded_df.withColumns(coordinate_cols).drop("_coordinate")
