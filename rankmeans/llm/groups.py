"""Distribute grouped rows across tasks in blocks and tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmeans.llm.arrays import lengths_to_offsets, mark_run_starts, get_run_offsets
from rankmeans.llm.texts import ddl_to_arrow_schema, to_record_batch, release_memory
from rankmeans.operators.skew import lookup_join

TILE_KEYS = ("group", "low_chunk", "high_chunk")
# Each extra chunk replicates every member again, so past this limit chunks grow in size instead, up to _MAX_LOAD.
_CHUNK_COUNT_SOFT_LIMIT = 32
_MAX_LOAD = 8


def map_blocks(
    df: DataFrame,
    keys: Sequence[str],
    load: Column,
    kernel: Callable[[pa.RecordBatch], Iterable[Mapping]],
    ddl: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` to one *block* of complete groups at a time, like ``applyInArrow`` for many small groups.

    ``load`` is the fraction of a block that a row occupies. The kernel yields dicts of the columns in ``ddl``.
    The caller must bound the group size, and pass ``order`` if the kernel's output depends on row order: a task
    retried after executor loss must produce the same rows.
    """
    schema = ddl_to_arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(_split_batches_by_block(batches, keys), itemgetter(0)):
            for columns in kernel(pa.concat_batches([part for _, part in parts])):
                yield to_record_batch(columns, schema)
        release_memory()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .withColumn("load", load)
        .mapInArrow(process_partition, ddl)
    )


def mark_group_starts(block: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row of each group."""
    return mark_run_starts(*(block[key].to_numpy() for key in keys))


def compute_chunk_count(load: Column) -> Column:
    """Return an aggregate for a group's chunk count. Loads are summed as integers so that retries are deterministic."""
    total_load = F.sum(F.ceil(load * 1e6)) / 1e6
    return F.ceil(
        F.greatest(
            F.least(total_load, F.lit(_CHUNK_COUNT_SOFT_LIMIT)), total_load / _MAX_LOAD
        )
    )


def assign_tiles(members: DataFrame, member_col: str) -> DataFrame:
    """Assign group members to *tiles* so that each pair within a group is compared in exactly one tile.

    ``members`` has a ``group`` key, each member's ``load`` as a fraction of a chunk, and a ``settled`` flag for members
    that need not be compared with each other. Each group is split into chunks based on its total load, and a tile is a
    single chunk or a pair of chunks, so a group of any size can be spread across tasks. Groups with nothing to compare
    yield no rows.
    """
    is_settled, load = F.col("settled"), F.col("load")
    n_open, n_settled = (
        compute_chunk_count(F.when(cond, load).otherwise(0))
        for cond in (~is_settled, is_settled)
    )
    group_stats = members.groupBy("group").agg(
        n_open.alias("n_open"), n_settled.alias("n_settled"), F.count("*").alias("n")
    )
    with_stats = lookup_join(
        members, group_stats.filter("n > 1 AND n_open > 0").drop("n"), ["group"]
    )

    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    member_hash = F.xxhash64(member_col)
    chunk = F.when(is_settled, n_open + F.pmod(member_hash, n_settled)).otherwise(
        F.pmod(member_hash, n_open)
    )
    n_partners = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    return (
        with_stats.select(
            "*",
            chunk.alias("chunk"),
            F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
        )
        .withColumns(
            {
                "low_chunk": F.least("chunk", "partner"),
                "high_chunk": F.greatest("chunk", "partner"),
            }
        )
        .drop("load", "settled", "n_open", "n_settled", "partner")
    )


def join_tile_payloads(
    tiles: DataFrame, payloads: DataFrame, member_col: str
) -> DataFrame:
    """Join tile assignments to their large payload rows, replicating the payloads only after the join."""
    assignment = F.struct(*(name for name in tiles.columns if name != member_col))
    assignments = tiles.groupBy(member_col).agg(
        F.collect_list(assignment).alias("places")
    )
    return lookup_join(payloads, assignments, [member_col]).select(
        *payloads.columns, F.inline("places")
    )


def iter_tile_chunks(block: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of both chunks of each tile in a block. A single-chunk tile yields the same array twice."""
    chunk, low, high = (
        block[name].to_numpy() for name in ("chunk", "low_chunk", "high_chunk")
    )
    for start, end in pairwise(get_run_offsets(mark_group_starts(block, TILE_KEYS))):
        rows = np.arange(start, end)
        if low[start] == high[start]:
            yield rows, rows
        elif 0 < (is_low := chunk[rows] == low[start]).sum() < len(rows):
            yield rows[is_low], rows[~is_low]


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches into slices, each tagged with the id of the block in which its groups started."""
    total_load, block_id, last_key = 0, 0, None
    for batch in filter(len, batches):
        # Loads are summed as fixed-point integers, in millionths.
        load_offsets = total_load + lengths_to_offsets(
            np.ceil(batch["load"].to_numpy() * 1e6).astype(np.int64)
        )
        is_group_start = mark_group_starts(batch, keys)
        is_group_start[0] = [batch[key][0] for key in keys] != last_key
        block_ids = np.maximum.accumulate(
            np.where(is_group_start, load_offsets[:-1] // 1_000_000, block_id)
        )
        for start, end in pairwise(get_run_offsets(mark_run_starts(block_ids))):
            yield block_ids[start], batch[start:end]
        total_load = load_offsets[-1]
        block_id = block_ids[-1]
        last_key = [batch[key][-1] for key in keys]
