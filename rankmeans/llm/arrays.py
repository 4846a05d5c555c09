"""NumPy utilities for ragged arrays: sequences concatenated into one flat array and delimited by ``offsets``."""

from __future__ import annotations

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes using the SplitMix64 output function."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices of all the given ranges, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def get_run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def count_marked(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each sequence."""
    return np.diff(np.flatnonzero(mask).searchsorted(offsets))


def mark_ranges(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by the ranges. Starts and ends must be sorted; ranges may overlap."""
    bounds = np.column_stack(
        (starts, np.minimum(ends, np.append(starts[1:], size)))
    ).ravel()
    lengths = np.diff(bounds, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def mark_window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the start positions of all windows of ``window_size`` elements that fit within one sequence."""
    return mark_ranges(
        offsets[:-1],
        np.maximum(offsets[:-1], offsets[1:] - window_size + 1),
        offsets[-1],
    )


def compute_rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial rolling hash over each window of ``window_size`` hashes by recursive doubling."""
    if len(hashes) < window_size:
        return hashes[:0]
    if window_size == 1:
        return hashes
    if window_size % 2:
        return (
            compute_rolling_hashes(hashes[:-1], window_size - 1) * GOLDEN_GAMMA
            + hashes[window_size - 1 :]
        )
    half_size = window_size // 2
    half_hashes = compute_rolling_hashes(hashes, half_size)
    return (
        half_hashes[:-half_size] * np.uint64(pow(int(GOLDEN_GAMMA), half_size, 1 << 64))
        + half_hashes[half_size:]
    )


def compute_rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def sort_rotations(codes: np.ndarray, depth: int) -> np.ndarray:
    """Return the start indices of all rotations of non-negative codes, sorted by at least their first ``depth`` codes.

    Each iteration packs as many ranks from the previous iteration as fit into a 64-bit sort key.
    """
    ranks, sorted_depth = codes.astype(np.uint64), 1
    while True:
        bits_per_rank = max(8, int(ranks.max()).bit_length())
        sort_keys = ranks.copy()
        for i in range(1, 64 // bits_per_rank):
            sort_keys <<= np.uint64(bits_per_rank)
            sort_keys |= np.roll(ranks, -i * sorted_depth)
        sorted_depth *= 64 // bits_per_rank
        order = np.argsort(sort_keys)
        if (
            sorted_depth >= depth
            or (is_run_start := mark_run_starts(sort_keys[order])).all()
        ):
            return order
        ranks[order] = np.cumsum(is_run_start, dtype=np.uint64) - np.uint64(1)
