"""Flat byte and word array representations of text batches, and Arrow UDF helpers for processing Spark columns.

A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
Null texts are treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankmeans.llm.arrays import (
    GOLDEN_GAMMA,
    mark_ranges,
    lengths_to_offsets,
    mark_run_starts,
    expand_ranges,
    get_run_offsets,
    splitmix64,
)

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class ByteSequences:
    """A batch of texts with UTF-8 bytes as units. Text ``i`` spans units ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def codes(self) -> np.ndarray:
        """Return a small integer code per unit. Two codes are equal if and only if their units are."""
        return self.data

    def hashes(self, unit_slice: slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash per unit that is stable across batches."""
        return splitmix64(np.arange(256)).take(self.data[unit_slice])

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty unit ranges to byte ranges in ``data``."""
        return starts, ends


class WordSequences:
    """A batch of texts with words as units. Implements the same interface as :class:`ByteSequences`."""

    def __init__(self, texts: pa.Array) -> None:
        text_bytes = ByteSequences(texts)
        is_word_byte = (text_bytes.data != 0x20) & (
            text_bytes.data - np.uint8(0x09) > 0x0D - 0x09
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_bytes.offsets] = False
        self.data = text_bytes.data
        self.byte_offsets = text_bytes.offsets
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = self.starts.searchsorted(text_bytes.offsets)

    def to_arrow(self) -> pa.Array:
        """Return an Arrow binary array with one value per word."""
        word_bytes = self.data[mark_ranges(self.starts, self.ends, len(self.data))]
        return to_binary_array(word_bytes, lengths_to_offsets(self.ends - self.starts))

    def codes(self) -> np.ndarray:
        return self.to_arrow().dictionary_encode().indices.to_numpy()

    def hashes(self, unit_slice: slice = slice(None)) -> np.ndarray:
        starts = self.starts[unit_slice]
        ends = self.ends[unit_slice]
        if not len(starts):
            return np.zeros(0, np.uint64)
        padded = np.concatenate(
            (self.data[starts[0] : ends[-1]], np.zeros(7, np.uint8))
        )
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        starts, lengths = starts - starts[0], ends - starts
        hashes = splitmix64(
            (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )

        long_word_indices = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_chunks)
        chunk_offsets = 8 * expand_ranges(1, n_extra_chunks)
        extra_chunks = (
            uint64_view[starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64(extra_chunks - chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[starts], self.ends[ends - 1]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a contiguous array as an Arrow binary array, split at ``offsets`` given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Mapping[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns named in ``schema``, cast to the schema's types."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def iter_row_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text or list array into slices of whole rows, each with about ``size`` bytes or elements."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
    return (
        slice(start, end)
        for start, end in pairwise(get_run_offsets(mark_run_starts(slice_ids)))
    )


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS, so reused Spark workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def by_slices(
    kernel: Callable[..., Mapping], ddl: str, *columns: Column, size: int = SLICE_BYTES
) -> Column:
    """Apply ``kernel`` to ``columns`` as an Arrow UDF and return the result as a struct column.

    The kernel is called once per slice of rows, as determined by :func:`iter_row_slices` on the first column.
    """
    schema = ddl_to_arrow_schema(ddl)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_row_slices(arrays[0], size):
                yield to_record_batch(
                    kernel(*(array[row_slice] for array in arrays)), schema
                ).to_struct_array()
                if size > SLICE_BYTES:
                    release_memory()
            release_memory()

    arguments = F.struct(
        *(column.alias(f"argument_{i}") for i, column in enumerate(columns))
    )
    return F.arrow_udf(apply_kernel, ddl)(arguments)
