"""Document-level text counts and the derived ratios used as features by quality models."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmeans.llm.arrays import (
    count_marked,
    mark_ranges,
    lengths_to_offsets,
    mark_run_starts,
    splitmix64,
    mark_window_starts,
    compute_rolling_hashes,
)
from rankmeans.llm.rows import with_struct_fields
from rankmeans.llm.texts import WordSequences, by_slices

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_exclamations",
)

RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, which are all 0 for a null or empty text.

    ``word_chars`` counts the code points in words, ``n_symbols`` the ``SYMBOLS``, ``n_capitals`` A-Z and ``n_digits``
    0-9. Lines are split on line feeds and blank lines are ignored; ``n_dup_lines`` counts those that duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by a trigram that occurs more than once in the text.
    """
    return with_struct_fields(
        docs,
        by_slices(
            _compute_counts,
            ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
            F.col("text"),
        ),
    )


def ratio(name: str) -> Column:
    """Return the named ratio from ``RATIOS`` as a column, with 0 where the denominator is zero."""
    return F.coalesce(F.try_divide(*RATIOS[name]), F.lit(0.0))


def _compute_counts(texts: pa.Array) -> dict:
    words = WordSequences(texts)
    data, n_words = words.data, np.diff(words.offsets)
    word_bytes = np.diff(lengths_to_offsets(words.ends - words.starts)[words.offsets])
    lines_by_text = [
        [line for line in data[start:end].tobytes().split(b"\n") if line.strip()]
        for start, end in pairwise(words.byte_offsets)
    ]
    # Salt each word hash with its text's index so that a single sort handles the whole batch.
    hashes = words.hashes() ^ np.repeat(splitmix64(np.arange(len(texts))), n_words)
    order = np.argsort(hashes)
    distinct_mask = np.zeros(len(hashes), bool)
    distinct_mask[order] = mark_run_starts(hashes[order])
    return {
        "n_words": n_words,
        "word_chars": word_bytes
        - count_marked(data & 0xC0 == 0x80, words.byte_offsets),
        "n_symbols": count_marked(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]),
            words.byte_offsets,
        ),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": count_marked(
            _mark_repeated_ngrams(hashes, words.offsets), words.offsets
        ),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_distinct_words": count_marked(distinct_mask, words.offsets),
        "n_capitals": count_marked(
            (data >= ord("A")) & (data <= ord("Z")), words.byte_offsets
        ),
        "n_digits": count_marked(
            (data >= ord("0")) & (data <= ord("9")), words.byte_offsets
        ),
        "n_exclamations": count_marked(data == ord("!"), words.byte_offsets),
    }


def _mark_repeated_ngrams(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(mark_window_starts(offsets, REPEAT_NGRAM_SIZE))
    ngram_hashes = compute_rolling_hashes(hashes, REPEAT_NGRAM_SIZE)[starts]
    order = np.argsort(ngram_hashes)
    is_run_start = mark_run_starts(ngram_hashes[order])
    repeated_starts = np.sort(
        starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    )
    return mark_ranges(
        repeated_starts, repeated_starts + REPEAT_NGRAM_SIZE, len(hashes)
    )
