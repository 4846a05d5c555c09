"""Co-locates identical windows of a corpus in small blocks, where an exact index can detect the duplicates.

A *window* is a fixed number of consecutive units (bytes or words) within one document.

1. Each window gets an *anchor* (a minimizer): the minimum hash of its shorter substrings. Identical windows therefore
   have identical anchors. Adjacent windows usually share one and form a *segment*. Only segment positions are shuffled.
2. Segments with a unique anchor cannot contain a duplicate and are dropped. The rest are assigned to groups. Rare
   anchors are grouped by first occurrence, so that the segments of a copied passage merge back into one *piece*.
3. Pieces are extracted from the documents and shuffled by group. Only two copies of an identical piece are indexed.
4. Frequent anchors are salted across several groups. Each such group also emits a 128-bit hash per distinct window,
   and a shuffle on that hash finds cross-group duplicates, in several rounds if there are very many groups.

Comparisons are never sampled or capped, and group size does not grow with the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankmeans.frames import get_unique_column_name, get_shuffle_partitions
from rankmeans.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    offsets_to_parent_indices,
    expand_ranges,
    get_run_offsets,
    splitmix64,
    mark_window_starts,
    compute_rolling_hashes,
    compute_rolling_min,
)
from rankmeans.llm.frequent import FrequentKeys, estimate_frequent_keys
from rankmeans.llm.groups import map_blocks, mark_group_starts
from rankmeans.llm.rows import id_or_surrogate, with_struct_fields
from rankmeans.llm.texts import (
    ByteSequences,
    WordSequences,
    to_binary_array,
    iter_row_slices,
)

# Anchors with more segments than this are salted into groups of roughly this size.
SEGMENTS_PER_GROUP = 512

# Anchors with at most this many segments share a group if they first occur in the same region of a document.
_MAX_RARE_SEGMENTS = 64
_STRETCH_UNITS = 8_192
_MAX_SEGMENT_WINDOWS = 512
_SEGMENTS_PER_BUCKET = 1 << 19
_WINDOWS_PER_SLICE = 1 << 15
_UNITS_PER_BLOCK = 1 << 17

# The version is a hash of the text, which disambiguates rows that share an id.
_DOCUMENT_KEYS = ["doc", "version"]
_SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "u4"),
        ("version", "i4"),
        ("doc", "i8"),
        ("n_windows", "u2"),
        ("start", "i4"),
    ]
)
_ROUTES_SCHEMA = "doc bigint, version int, start int, n_windows int, group bigint"
_MATCHES_SCHEMA = (
    "doc bigint, version int, start int, end int, hash_1 bigint, hash_2 bigint"
)


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration that defines a repeat and how each block is searched.

    ``mark(codes, offsets, width)`` receives pieces in corpus order and marks the start of each repeated window,
    excluding the first occurrence if ``spare_first`` is set.
    """

    units: type[ByteSequences] | type[WordSequences]
    width: int
    mark: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    spare_first: bool
    segments_per_group: int = SEGMENTS_PER_GROUP

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError(f"a repeat must be at least 1 long, got {self.width}")

    @property
    def anchor_width(self) -> int:
        """Anchor length in units. Longer anchors give fewer chance matches, while shorter ones give fewer segments."""
        return max(1, self.width * 2 // 5)

    @property
    def anchors_per_window(self) -> int:
        return self.width - self.anchor_width + 1

    @property
    def reports_per_heat(self) -> int:
        """Merge fan-in: hash records per window handled by one task. A record is much cheaper than a segment."""
        return 8 * self.segments_per_group


def remove_repeated_spans(
    docs: DataFrame, search: RepeatSearch, remove_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Find repeated spans and add the fields of ``remove_fn(text, spans)`` to every row.

    ``spans`` is null or an array of ``(start, end)`` unit ranges, which are unordered and may overlap.
    """
    # Both joins use whole rows and the same join keys, so Spark shuffles the texts once and reuses the exchange.
    keyed_df = docs.select(
        id_or_surrogate().alias("doc"),
        F.hash("text").alias("version"),
        F.struct("*").alias("row"),
    )
    frequent = _find_frequent_anchors(docs, search)
    routes_df = _collect_spans_by_document(
        _route_segments(keyed_df, search, frequent), "start", "n_windows", "group"
    )
    pieces_df = keyed_df.join(routes_df, _DOCUMENT_KEYS).mapInArrow(
        partial(_extract_pieces, search),
        "doc bigint, version int, start int, length int, group bigint, piece binary",
    )
    load = F.col("length") / _UNITS_PER_BLOCK
    matches_df = map_blocks(
        pieces_df,
        ["group"],
        load,
        partial(_find_block_repeats, search),
        _MATCHES_SCHEMA,
    )
    spans_df = _collect_spans_by_document(
        _merge_group_matches(matches_df, search, int(frequent.counts.max(initial=0))),
        "start",
        "end",
    )

    spans_col = get_unique_column_name(docs, "_spans")
    joined_df = keyed_df.join(spans_df, _DOCUMENT_KEYS, "left").select(
        "row.*", F.col("ranges").alias(spans_col)
    )
    return with_struct_fields(
        joined_df, remove_fn(F.col("text"), F.col(spans_col))
    ).drop(spans_col)


def merge_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Merge overlapping or adjacent spans. Return batch-relative starts and ends, and a list of spans per text."""
    text_idx = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (
        np.sort(bound.to_numpy() + offsets[text_idx])
        for bound in spans.flatten().flatten()
    )
    is_start = mark_run_starts(text_idx)
    is_start[1:] |= starts[1:] > ends[:-1]
    starts, ends, text_idx = (
        starts[is_start],
        ends[get_run_offsets(is_start)[1:] - 1],
        text_idx[is_start],
    )
    local_spans = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
    )
    return (
        starts,
        ends,
        pa.ListArray.from_arrays(
            text_idx.searchsorted(np.arange(len(offsets))), local_spans
        ),
    )


def _collect_spans_by_document(df: DataFrame, *fields: str) -> DataFrame:
    """Collect ranges into one array per document. The array holds at most one range per window."""
    return (
        df.repartition(*_DOCUMENT_KEYS)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.collect_list(F.struct(*fields)).alias("ranges"))
    )


def _find_frequent_anchors(docs: DataFrame, search: RepeatSearch) -> FrequentKeys:
    """Estimate which anchors have too many segments to fit in one group."""
    return estimate_frequent_keys(
        docs,
        lambda texts: _extract_segments(search, texts)[0],
        search.segments_per_group + 1,
    )


def _route_segments(
    keyed_df: DataFrame, search: RepeatSearch, frequent: FrequentKeys
) -> DataFrame:
    """Return the segments that may contain a repeat, with their group ids. Salted anchors get negative group ids."""
    n_partitions = get_shuffle_partitions(keyed_df.sparkSession)
    n_buckets = n_partitions * (
        1 + frequent.total // (n_partitions * _SEGMENTS_PER_BUCKET)
    )
    packs = keyed_df.select(*_DOCUMENT_KEYS, "row.text").mapInArrow(
        partial(_pack_segments, search, frequent, n_buckets),
        "bucket int, segments binary",
    )
    return (
        packs.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_route_bucket, _ROUTES_SCHEMA)
    )


def _extract_segments(search: RepeatSearch, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor, text index, start in that text, window count, and whether its anchor recurs in it."""
    units = search.units(texts)
    is_valid = mark_window_starts(units.offsets, search.width)
    anchors = np.zeros(len(is_valid), np.uint64)
    starts_with_anchor = np.zeros(len(is_valid), bool)
    for start in range(0, len(is_valid), _WINDOWS_PER_SLICE):
        hashes = units.hashes(
            slice(start, start + _WINDOWS_PER_SLICE + search.width - 1)
        )
        candidates = compute_rolling_hashes(hashes, search.anchor_width)
        min_hashes = compute_rolling_min(candidates, search.anchors_per_window)
        anchors[start : start + len(min_hashes)] = min_hashes
        starts_with_anchor[start : start + len(min_hashes)] = (
            min_hashes == candidates[: len(min_hashes)]
        )

    is_start = mark_run_starts(anchors, is_valid)
    is_start[units.offsets[units.offsets < len(is_start)]] = True
    bounds = get_run_offsets(is_start)
    starts = bounds[:-1][is_valid[bounds[:-1]]]
    ends = bounds[1:][is_valid[bounds[:-1]]]
    # Identical windows within a segment imply periodic text, so some window before the last starts with the anchor.
    anchor_positions = np.flatnonzero(starts_with_anchor)
    anchor_recurs = anchor_positions.searchsorted(
        ends - 1
    ) > anchor_positions.searchsorted(starts)

    n_parts = -((starts - ends) // _MAX_SEGMENT_WINDOWS)
    parent_idx = offsets_to_parent_indices(lengths_to_offsets(n_parts))
    starts = starts[parent_idx] + expand_ranges(0, n_parts) * _MAX_SEGMENT_WINDOWS
    text_idx = units.offsets.searchsorted(starts, "right") - 1
    n_windows = np.minimum(ends[parent_idx] - starts, _MAX_SEGMENT_WINDOWS)
    return (
        splitmix64(anchors[starts]),
        text_idx,
        starts - units.offsets[text_idx],
        n_windows,
        anchor_recurs[parent_idx],
    )


def _pack_segments(
    search: RepeatSearch,
    frequent: FrequentKeys,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert each batch of documents into one row of packed segments per anchor bucket.

    Within a bucket, 30 bits of the anchor suffice because a hash collision only adds a candidate. The two low bits
    flag whether the anchor is salted and whether it recurs within the segment.
    """
    for batch in batches:
        buckets, packed = [], []
        for row_slice in iter_row_slices(batch["text"]):
            anchors, text_idx, starts, n_windows, anchor_recurs = _extract_segments(
                search, batch["text"][row_slice]
            )
            doc, version = (
                batch[name][row_slice].to_numpy()[text_idx] for name in _DOCUMENT_KEYS
            )
            n_salts = np.maximum(
                1, -(-frequent.count(anchors) // search.segments_per_group)
            ).view(np.uint64)
            anchors = splitmix64(
                anchors + splitmix64(splitmix64(doc) + starts.view(np.uint64)) % n_salts
            )
            tagged_anchors = (
                (anchors >> np.uint64(34)).astype(np.uint32) * 4
                + anchor_recurs * np.uint32(2)
                + (n_salts > 1)
            )
            buckets.append(
                (anchors % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
            )
            packed.append(
                np.rec.fromarrays(
                    [tagged_anchors, version, doc, n_windows, starts],
                    dtype=_SEGMENT_DTYPE,
                )
            )
        if packed:
            order = np.argsort(buckets := np.concatenate(buckets), kind="stable")
            is_start = mark_run_starts(buckets := buckets[order])
            segments = to_binary_array(
                np.concatenate(packed).take(order), get_run_offsets(is_start)
            )
            yield pa.record_batch(
                {
                    "bucket": buckets[is_start].astype(np.int32),
                    "segments": segments.cast(pa.binary()),
                }
            )


def _route_bucket(packs: pa.Table) -> pa.Table:
    """Drop segments whose anchor is unique and assign a group id to the rest."""
    segments = ByteSequences(packs["segments"].combine_chunks()).data.view(
        _SEGMENT_DTYPE
    )
    segments = segments.take(np.argsort(segments["anchor"]))
    counts = np.diff(get_run_offsets(mark_run_starts(segments["anchor"] >> 2)))
    segments = segments[np.repeat(counts > 1, counts) | (segments["anchor"] & 3 > 0)]

    segments["anchor"] &= ~np.uint32(2)
    segments = segments.take(
        np.lexsort([segments[name] for name in ("start", "version", "doc", "anchor")])
    )
    segments = segments[
        mark_run_starts(*(segments[name] for name in (*_DOCUMENT_KEYS, "start")))
    ]
    bounds = get_run_offsets(mark_run_starts(segments["anchor"]))
    first_segments = segments.take(bounds[:-1])
    counts = np.diff(bounds)
    is_salted = first_segments["anchor"] & 1 > 0
    position_key = np.where(
        is_salted | (counts > _MAX_RARE_SEGMENTS),
        -1 - first_segments["start"],
        first_segments["start"] // _STRETCH_UNITS,
    )
    groups = (
        splitmix64(splitmix64(first_segments["doc"]) + position_key.astype(np.uint64))
        >> np.uint64(1)
    ).view(np.int64)
    routes = {
        name: np.ascontiguousarray(segments[name])
        for name in ("doc", "version", "start")
    }
    routes["n_windows"] = segments["n_windows"].astype(np.int32)
    return pa.table(
        routes | {"group": np.repeat(np.where(is_salted, ~groups, groups), counts)}
    )


def _extract_pieces(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive segments of the same group and extract their text. Each window is in at most one piece."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch["row"].field("text"))
    ):
        units = search.units(chunk["row"].field("text"))
        text_idx = pc.list_parent_indices(chunk["ranges"]).to_numpy()
        starts, n_windows, groups = (
            field.to_numpy() for field in chunk["ranges"].flatten().flatten()
        )
        order = np.argsort(starts + units.offsets[text_idx])
        starts, ends, groups = starts[order], (starts + n_windows)[order], groups[order]
        is_start = mark_run_starts(text_idx, groups)
        is_start[1:] |= starts[1:] != ends[:-1]
        text_idx, starts, ends = (
            text_idx[is_start],
            starts[is_start],
            ends[get_run_offsets(is_start)[1:] - 1] + search.width - 1,
        )

        byte_starts, byte_ends = units.byte_ranges(
            starts + units.offsets[text_idx], ends + units.offsets[text_idx]
        )
        pieces = to_binary_array(
            units.data[expand_ranges(byte_starts, byte_ends - byte_starts)],
            lengths_to_offsets(byte_ends - byte_starts),
        ).cast(pa.binary())
        key_columns = {name: chunk[name].take(text_idx) for name in _DOCUMENT_KEYS}
        span_columns = {
            "start": starts,
            "length": ends - starts,
            "group": groups[is_start],
        }
        yield pa.record_batch(key_columns | span_columns | {"piece": pieces})


def _find_block_repeats(search: RepeatSearch, block: pa.RecordBatch) -> Iterator[dict]:
    """Yield a block's repeated spans with null hashes, then the distinct windows of salted anchors with their hashes."""
    block = block.sort_by([(name, "ascending") for name in (*_DOCUMENT_KEYS, "start")])
    # Deduplicate the pieces emitted by duplicate input rows.
    block = block.filter(mark_group_starts(block, (*_DOCUMENT_KEYS, "start")))
    indexed_rows, row_to_piece = np.unique(
        _map_duplicate_pieces(block["piece"]), return_inverse=True
    )
    units = search.units(block["piece"].take(indexed_rows))
    piece_idx = offsets_to_parent_indices(units.offsets)
    offset_in_piece = expand_ranges(0, np.diff(units.offsets))

    def build_matches(
        row_idx: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        *hashes: np.ndarray,
    ) -> dict:
        starts = block["start"].to_numpy()[row_idx] + offset_in_piece[positions]
        hash_1, hash_2 = hashes or [pa.nulls(len(row_idx))] * 2
        key_columns = {name: block[name].take(row_idx) for name in _DOCUMENT_KEYS}
        return key_columns | {
            "start": starts,
            "end": starts + lengths,
            "hash_1": hash_1,
            "hash_2": hash_2,
        }

    is_repeated = search.mark(units.codes(), units.offsets, search.width)
    bounds = get_run_offsets(mark_run_starts(is_repeated, piece_idx))
    starts = bounds[:-1][is_repeated[bounds[:-1]]]
    n_windows = np.diff(bounds)[is_repeated[bounds[:-1]]]
    span_offsets = starts.searchsorted(units.offsets)
    n_spans = np.diff(span_offsets)[row_to_piece]
    span_idx = expand_ranges(span_offsets[row_to_piece], n_spans)
    yield build_matches(
        offsets_to_parent_indices(lengths_to_offsets(n_spans)),
        starts[span_idx],
        n_windows[span_idx] + search.width - 1,
    )

    if (is_salted := block["group"].to_numpy()[indexed_rows] < 0).any():
        windows = np.flatnonzero(
            is_salted[piece_idx] & mark_window_starts(units.offsets, search.width)
        )
        hashes = [
            compute_rolling_hashes(unit_hashes, search.width)[windows]
            for unit_hashes in (units.hashes(), splitmix64(units.hashes()))
        ]
        order = np.lexsort(hashes)
        first_idx = order[mark_run_starts(*(half[order] for half in hashes))]
        hash_halves = (half[first_idx].view(np.int64) for half in hashes)
        yield build_matches(
            indexed_rows[piece_idx[windows[first_idx]]],
            windows[first_idx],
            search.width,
            *hash_halves,
        )


def _map_duplicate_pieces(pieces: pa.Array) -> np.ndarray:
    """Map the first two occurrences of a piece to their own rows, and later ones to the second, whose result they share."""
    codes = pieces.dictionary_encode().indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    occurrence_idx = expand_ranges(0, np.bincount(codes))
    representative_rows = np.empty_like(order)
    representative_rows[order] = order[
        np.arange(len(order)) - np.maximum(0, occurrence_idx - 1)
    ]
    return representative_rows


def _merge_group_matches(
    matches_df: DataFrame, search: RepeatSearch, max_anchor_segments: int
) -> DataFrame:
    """Return the repeated spans, plus the windows emitted by more than one group. Each group emits a window once.

    If the most frequent anchor has too many groups for one task, windows are merged in salted rounds. Only the first
    row of each salted partition keeps its hash for the next round. The rest are known duplicates and continue as spans.
    """
    hash_cols = "hash_1", "hash_2"

    def flag_duplicates(df: DataFrame, *salt: Column) -> DataFrame:
        window_spec = Window.partitionBy("hash_1", F.coalesce("hash_2", "doc"), *salt)
        is_after_first = (
            F.row_number().over(window_spec.orderBy(*_DOCUMENT_KEYS, "start")) > 1
        )
        is_repeated = F.col("repeated") | (
            is_after_first if search.spare_first else F.count("*").over(window_spec) > 1
        )
        return df.withColumns(
            {"repeated": is_repeated}
            | {name: F.when(~is_after_first, F.col(name)) for name in hash_cols}
        )

    flagged_df = matches_df.withColumn("repeated", F.isnull("hash_1"))
    n_salts = -(-max_anchor_segments // search.segments_per_group)
    while (n_salts := -(-n_salts // search.reports_per_heat)) > 1:
        flagged_df = flag_duplicates(
            flagged_df, F.pmod(F.xxhash64(*_DOCUMENT_KEYS, "start"), n_salts)
        )
    return flag_duplicates(flagged_df).filter("repeated")
