"""Removes duplicate passages using relative Lempel-Ziv parsing.

Each text is parsed left to right into *factors*, where a factor is the longest word sequence that also occurs at
another position in a reference block (Kuruppu, Puglisi and Zobel, 2010). A long factor indicates a duplicate. Greedy
parsing can split a duplicate across factors, so windows that cross a factor boundary are also looked up in the
reference.

The corpus serves as its own reference. :mod:`rankmeans.llm.passages` partitions it into blocks and routes each
document segment to the only block in which it can have a long factor.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rankmeans.llm.arrays import (
    mark_ranges,
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
    sort_rotations,
)
from rankmeans.llm.passages import (
    SEGMENTS_PER_GROUP,
    RepeatSearch,
    remove_repeated_spans,
    merge_spans,
)
from rankmeans.llm.texts import WordSequences, to_binary_array, by_slices

_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>, kept_text string"
_COMPARISONS_PER_SLICE = 1 << 20


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, segments_per_group: int = SEGMENTS_PER_GROUP
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs elsewhere, in the same or another document.

    All occurrences are removed, including the first. Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal spans
    in word offsets) and ``kept_text``, which omits each removed word and its trailing whitespace. Duplicates are
    detected on the original input, ignoring differences in whitespace.

    Null and empty texts are unchanged, and long texts are not truncated. Rows with the same id (including null) and
    text count as one document, and each row receives its result. Different texts with the same id are separate
    documents. Empty input returns no rows. Other columns are preserved unless an output column has the same name.
    """
    search = RepeatSearch(
        WordSequences, min_words, mark_repeated_windows, False, segments_per_group
    )
    return remove_repeated_spans(
        docs, search, partial(by_slices, _remove_word_spans, _RESULT_SCHEMA)
    )


class ReferenceBlock:
    """Text segments indexed by a word-level suffix array. Each ends in a unique sentinel that no match can cross."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray) -> None:
        segment_indices = np.arange(len(offsets) - 1)
        self.starts = offsets[:-1] + segment_indices
        self.ends = offsets[1:] + segment_indices
        self.words = np.insert(
            codes.astype(np.int32), offsets[1:], codes.max() + 1 + segment_indices
        )
        suffixes = sort_rotations(self.words, len(self.words))
        self._neighbours = np.empty((2, len(suffixes)), np.int64)
        self._neighbours[:, suffixes] = np.roll(suffixes, 1), np.roll(suffixes, -1)

    def longest_matches(self, positions: np.ndarray, max_length: int) -> np.ndarray:
        """Return the length in words of each position's longest match elsewhere, capped at ``max_length``.

        The longest match is always at one of the position's two neighbours in the suffix array.
        """
        queries = np.tile(positions, 2)
        candidates = self._neighbours[:, positions].ravel()
        lengths, active, n_matched = (
            np.zeros(len(queries), np.int64),
            np.arange(len(queries)),
            0,
        )
        while len(active) and n_matched < max_length:
            stride = max(
                1,
                min(
                    8 + 3 * n_matched,
                    max_length - n_matched,
                    _COMPARISONS_PER_SLICE // len(active),
                ),
            )
            lookahead = np.arange(n_matched, n_matched + stride)
            query_words, candidate_words = (
                self.words.take(starts[active, None] + lookahead, mode="clip")
                for starts in (queries, candidates)
            )
            mismatches = query_words != candidate_words
            has_mismatch = mismatches.any(axis=1)
            lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
            active, n_matched = active[~has_mismatch], n_matched + stride
        return lengths.reshape(2, -1).max(axis=0)

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted starts and ends of all segments' greedy factors. An unmatched word is its own factor."""
        factor_bounds = []
        cursors = self.starts
        ends = self.ends
        while len(cursors):
            next_cursors = cursors + np.maximum(
                1, self.longest_matches(cursors, len(self.words))
            )
            factor_bounds.append((cursors, next_cursors))
            cursors = next_cursors[next_cursors < ends]
            ends = ends[next_cursors < ends]
        starts, ends = np.sort(np.concatenate(factor_bounds, axis=1))
        return starts, ends


def mark_repeated_windows(
    codes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a start-position mask of the ``width``-word windows that occur more than once. Windows never cross segments."""
    block = ReferenceBlock(codes, offsets)
    starts, ends = block.factors()
    first_crossing = np.maximum(starts, ends - max(width, 2) + 1)
    is_repeated = mark_ranges(starts, first_crossing, len(block.words))

    last_window_start = block.ends[block.ends.searchsorted(starts)] - width
    crossing_starts = expand_ranges(
        first_crossing,
        np.maximum(0, np.minimum(ends, last_window_start + 1) - first_crossing),
    )
    is_repeated[crossing_starts] = (
        block.longest_matches(crossing_starts, width) >= width
    )
    return np.delete(is_repeated, block.ends)


def _remove_word_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    words = WordSequences(texts)
    starts, ends, merged_spans = merge_spans(spans, words.offsets)
    span_offsets = merged_spans.offsets.to_numpy()
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        next_word_starts,
        words.byte_offsets[offsets_to_parent_indices(span_offsets) + 1],
    )
    kept_text = words.data[~mark_ranges(byte_starts, byte_ends, len(words.data))]
    kept_text = to_binary_array(
        kept_text,
        words.byte_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    ).view(pa.large_string())
    return {
        "n_words": np.diff(words.offsets),
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "removed_spans": merged_spans,
        "kept_text": pc.if_else(texts.is_valid(), kept_text, None),
    }
