"""Micro-batch execution with atomic, exactly-once output."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.frames import stored
from rankmeans.sources.versions import VersionedStore

# Streaming defaults, unless set on the session. RocksDB keeps state on disk, so state can exceed the heap size.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def get_stream_output(spark: SparkSession, folder: str) -> VersionedStore:
    """Return the output store of the stream in ``folder``, which has one version per micro-batch."""
    return VersionedStore(spark, f"{folder}/output")


def run_micro_batches(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, str], None]
) -> None:
    """Process all available input, calling ``process_batch`` with each micro-batch and its output directory.

    On restart, Spark replays the last batch with the same batch id. The write is skipped if that version exists.

    Each batch is materialized as a temporary table. Caching it would keep the streaming plan in every task that reads
    it, and each of those tasks would report a metric for every state store partition.
    """
    output = get_stream_output(stream_df.sparkSession, folder)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch also updates the state of upstream operators, even when the write is skipped.
        with stored(batch_df, folder) as materialized_df:
            if not output.has(batch_id):
                with output.publish(batch_id) as version_dir:
                    process_batch(materialized_df, version_dir)

    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .trigger(availableNow=True)
    )
    with _with_default_conf(stream_df.sparkSession, _STREAM_DEFAULTS):
        query = writer.option("checkpointLocation", f"{folder}/progress").start()
    query.awaitTermination()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, however late a duplicate arrives. Rows with the same key must be identical.

    Each input partition is deduplicated first, so that the duplicates of a hot key are not all shuffled to one task.
    """
    partially_deduped_df = stream_df.withColumn(
        "_origin", F.spark_partition_id()
    ).dropDuplicates([key, "_origin"])
    return partially_deduped_df.dropDuplicates([key]).drop("_origin")


def merge_totals(
    output: VersionedStore,
    delta_df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, str],
) -> DataFrame:
    """Merge new rows into the latest published ``totals``. ``aggs`` maps each column to its SQL aggregate function."""
    delta_df = delta_df.select(*keys, *aggs)
    combined_df = output.read_latest("totals", delta_df.schema).unionByName(delta_df)
    return combined_df.groupBy(*keys).agg(
        *(F.expr(f"{func}({name}) AS {name}") for name, func in aggs.items())
    )


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
