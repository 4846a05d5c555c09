"""Deduplicates byte substrings using interval expansion on a Burrows-Wheeler transform (BWT).

Suffixes with a common prefix form an interval of the suffix array, and prepending a byte to that prefix is a backward
search step on the BWT. Applying these steps breadth-first yields the longest common prefix (LCP) values of adjacent
suffixes in increasing order (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at the minimum duplicate
length, because adjacent suffixes that still match at that depth are duplicates.

No corpus-wide index is built. :mod:`rankmeans.llm.passages` routes identical substrings to the same small block.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankmeans.llm.arrays import (
    mark_ranges,
    lengths_to_offsets,
    mark_run_starts,
    expand_ranges,
    get_run_offsets,
    sort_rotations,
    mark_window_starts,
)
from rankmeans.llm.passages import (
    SEGMENTS_PER_GROUP,
    RepeatSearch,
    remove_repeated_spans,
    merge_spans,
)
from rankmeans.llm.texts import ByteSequences, to_binary_array, by_slices

_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>, kept_bytes binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, segments_per_group: int = SEGMENTS_PER_GROUP
) -> DataFrame:
    """Remove every window of ``min_bytes`` bytes that also occurs in a lower ``doc_id`` or earlier in its document.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal spans) and ``kept_bytes``, which is binary because a
    span boundary may split a multi-byte character. Duplicates are detected on the original input, may overlap, and
    never cross document boundaries.

    Null and empty texts have zero bytes, and long texts are not truncated. Rows with the same id and text count as one
    document, and each row receives its result. Different texts with the same id are ordered by hash, and null ids sort
    last. Empty input returns no rows. Other columns are preserved unless an output column has the same name.
    """
    search = RepeatSearch(
        ByteSequences, min_bytes, mark_later_windows, True, segments_per_group
    )
    return remove_repeated_spans(
        docs, search, partial(by_slices, _remove_byte_spans, _RESULT_SCHEMA)
    )


class BurrowsWheelerTransform:
    """The BWT of a cyclic text, supporting backward search on prefixes of up to ``depth`` bytes."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.suffixes = sort_rotations(text, depth)
        bwt = np.roll(text, 1)[self.suffixes]
        byte_order = np.argsort(bwt, kind="stable").astype(np.int32)
        is_run_start = mark_run_starts(bwt[byte_order])
        # For each row, store the LF mapping (backward step) and the previous and next rows with the same byte.
        self._step, self._above, self._below = np.empty((3, len(text)), np.int32)
        self._step[byte_order] = np.arange(len(text), dtype=np.int32)
        self._above[byte_order] = np.where(is_run_start, -1, np.roll(byte_order, 1))
        self._below[byte_order] = np.where(
            np.roll(is_run_start, -1), len(text), np.roll(byte_order, -1)
        )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map disjoint prefix intervals to the intervals of all one-byte left extensions of those prefixes."""
        sizes = ends - starts
        rows = expand_ranges(starts, sizes)
        first_rows = rows.compress(self._above.take(rows) < np.repeat(starts, sizes))
        last_rows = rows.compress(self._below.take(rows) >= np.repeat(ends, sizes))
        return (
            np.sort(self._step.take(first_rows)),
            np.sort(self._step.take(last_rows)) + 1,
        )

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: each row's common prefix length with the previous row, capped at ``depth``."""
        n_rows = len(self.suffixes)
        lcp = np.full(n_rows + 1, self.depth, np.int32)
        lcp[0] = 0
        starts, ends = np.array([[0], [n_rows]], np.int32)
        for length in range(self.depth):
            starts, ends = self.extend(starts, ends)
            # Prune intervals that end at a visited boundary, since their extensions yield no new boundaries.
            unvisited = np.flatnonzero(lcp.take(ends) == self.depth)
            if not len(unvisited):
                break
            starts = starts.take(unvisited)
            ends = ends.take(unvisited)
            lcp[ends] = length
        return lcp[:-1]


def mark_later_windows(text: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a start-position mask of the ``width``-byte windows that also occur earlier. Windows never cross segments."""
    bwt = BurrowsWheelerTransform(text, width)
    group_offsets = get_run_offsets(bwt.common_prefixes() < width)
    is_valid = mark_window_starts(offsets, width)[bwt.suffixes]
    first_occurrences = np.minimum.reduceat(
        np.where(is_valid, bwt.suffixes, len(text)), group_offsets[:-1]
    )
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[bwt.suffixes] = is_valid & (
        bwt.suffixes > np.repeat(first_occurrences, np.diff(group_offsets))
    )
    return is_duplicate


def _remove_byte_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    text_bytes = ByteSequences(texts)
    starts, ends, merged_spans = merge_spans(spans, text_bytes.offsets)
    cumulative_removed = lengths_to_offsets(ends - starts)[
        merged_spans.offsets.to_numpy()
    ]
    kept_bytes = text_bytes.data[~mark_ranges(starts, ends, len(text_bytes.data))]
    return {
        "n_bytes": np.diff(text_bytes.offsets),
        "n_removed": np.diff(cumulative_removed),
        "removed_spans": merged_spans,
        "kept_bytes": to_binary_array(
            kept_bytes, text_bytes.offsets - cumulative_removed
        ),
    }
