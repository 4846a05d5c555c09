"""Detect frequent hash keys (heavy hitters) before a shuffle, so that it can be planned around skew.

Like range partition bounds, the keys are estimated from a sample and only affect how work is distributed. Operators
that use them return the same result for any set of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.llm.rows import id_or_surrogate
from rankmeans.llm.texts import iter_row_slices

SAMPLING_MODULUS = 32
# The key list is shipped with each task, at 16 bytes per key.
MAX_KEYS = 1 << 19


@dataclass(frozen=True)
class FrequentKeys:
    """The most frequent keys, their estimated counts, and the estimated ``total`` count across all keys."""

    keys: pd.Index
    counts: np.ndarray
    total: int

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated count of each key, or 0 if it is not a frequent key."""
        indices = self.keys.get_indexer(keys.view(np.int64))
        matched = np.flatnonzero(indices >= 0)
        counts = np.zeros(len(keys), np.int64)
        counts[matched] = self.counts[indices[matched]]
        return counts


def estimate_frequent_keys(
    docs: DataFrame, key_func: Callable[[pa.Array], np.ndarray], min_count: int
) -> FrequentKeys:
    """Estimate which 64-bit keys from ``key_func(texts)`` occur at least ``min_count`` times across all documents."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_row_slices(batch["text"]):
                keys, counts = np.unique(
                    key_func(batch["text"][rows]).view(np.int64), return_counts=True
                )
                # The null key holds the total count across all keys.
                keys = pa.concat_arrays([pa.array(keys), pa.nulls(1, pa.int64())])
                yield pa.record_batch(
                    {
                        "key": keys,
                        "n": np.append(counts, counts.sum()) * SAMPLING_MODULUS,
                    }
                )

    sample = docs.where(
        F.pmod(F.xxhash64(id_or_surrogate()), SAMPLING_MODULUS) == 0
    ).select("text")
    counts = (
        sample.mapInArrow(count_keys, "key bigint, n bigint")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    top = (
        counts.where(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "key")
        .limit(MAX_KEYS + 1)
        .toArrow()
    )
    return FrequentKeys(
        pd.Index(top["key"][1:].to_numpy()),
        top["n"][1:].to_numpy(),
        sum(top["n"][:1].to_pylist()),
    )
