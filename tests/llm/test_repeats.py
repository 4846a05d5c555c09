"""Test word-level and byte-level substring deduplication against brute-force references."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankmeans.frames import create_local_df
from rankmeans.llm import passages
from rankmeans.llm.substring_dedup import (
    ReferenceBlock,
    mark_repeated_windows,
    remove_repeated_passages,
)
from rankmeans.llm.suffix_dedup import (
    BurrowsWheelerTransform,
    mark_later_windows,
    remove_repeated_bytes,
)
from rankmeans.llm.texts import ByteSequences, WordSequences
from tests.llm import brute_force as brute
from tests.llm.made_up import (
    generate_corpus_with_duplicates,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

TEXT_LISTS = st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=6)


def get_removed_positions(mask, offsets, width):
    return [
        brute.covered_positions(np.flatnonzero(doc_mask).tolist(), width)
        for doc_mask in np.split(mask, offsets[1:-1])
    ]


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=60), st.integers(1, 20))
def test_interval_expansion_computes_lcp_array_up_to_depth(text, depth):
    bwt = BurrowsWheelerTransform(np.frombuffer(text.encode(), np.uint8), depth)
    rotations = [(text * 21)[start : start + depth] for start in bwt.suffixes]
    assert rotations == sorted(rotations)
    assert bwt.common_prefixes().tolist() == [
        len(commonprefix(pair)) for pair in zip(["", *rotations], rotations)
    ]


@settings(deadline=None)
@given(TEXT_LISTS, st.integers(1, 12))
def test_marks_later_occurrences_of_byte_windows(texts, width):
    byte_sequences = ByteSequences(pa.array(texts))
    mask = mark_later_windows(byte_sequences.data, byte_sequences.offsets, width)
    assert get_removed_positions(
        mask, byte_sequences.offsets, width
    ) == brute.repeated_bytes(texts, width)


@settings(deadline=None)
@given(TEXT_LISTS, st.integers(1, 12))
def test_marks_all_occurrences_of_repeated_word_windows(strings, width):
    texts = [" ".join(chars) for chars in strings]
    words = WordSequences(pa.array(texts))
    mask = mark_repeated_windows(words.codes(), words.offsets, width)
    assert get_removed_positions(mask, words.offsets, width) == brute.repeated_words(
        texts, width
    )


def test_factorization_is_greedy_and_repeats_across_factor_boundaries_are_found():
    words = WordSequences(pa.array(["a b c d e f", "a b c", "b c d e"]))
    starts, ends = ReferenceBlock(words.codes(), words.offsets).factors()
    assert list(zip(starts, ends))[:3] == [(0, 3), (3, 5), (5, 6)]
    assert np.flatnonzero(
        mark_repeated_windows(words.codes(), words.offsets, 4)
    ).tolist() == [1, 9]


@pytest.mark.parametrize(
    "width, segments_per_group",
    [(35, passages.SEGMENTS_PER_GROUP), (35, 4), (3, 40), (1, 40)],
)
def test_removes_repeated_passages_for_any_anchor_partitioning(
    spark, many_tasks, width, segments_per_group
):
    texts = generate_corpus_with_duplicates(width)
    result = remove_repeated_passages(
        make_documents_df(spark, texts), width, segments_per_group
    )
    rows = sorted(
        collect_rows(
            result.select(
                "doc_id", "n_words", "n_removed", "removed_spans", "kept_text"
            )
        )
    )
    for (_, *stats, kept_text), text, removed in zip(
        rows, texts, brute.repeated_words(texts, width), strict=True
    ):
        assert stats == [
            len(brute.words(text)),
            len(removed),
            brute.positions_to_spans(removed),
        ]
        assert brute.words(kept_text) == [
            word for pos, word in enumerate(brute.words(text)) if pos not in removed
        ]
        assert removed or kept_text == text


@pytest.mark.parametrize(
    "width, segments_per_group", [(100, passages.SEGMENTS_PER_GROUP), (100, 4), (9, 40)]
)
def test_removes_repeated_bytes_for_any_anchor_partitioning(
    spark, many_tasks, width, segments_per_group
):
    texts = generate_corpus_with_duplicates(width)
    expected = []
    for doc_id, (text, removed) in enumerate(
        zip(texts, brute.repeated_bytes(texts, width))
    ):
        data = (text or "").encode()
        kept_bytes = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        expected.append(
            (
                doc_id,
                text,
                len(data),
                len(removed),
                brute.positions_to_spans(removed),
                kept_bytes,
            )
        )
    assert_rows_equal(
        remove_repeated_bytes(
            make_documents_df(spark, texts), width, segments_per_group
        ),
        expected,
    )


def test_detects_repeats_within_single_periodic_text(spark):
    docs = make_documents_df(spark, ["ab" * 51, "c" * 100, "x y " * 18 + "x"])
    assert_rows_equal(
        remove_repeated_bytes(docs).select("doc_id", "n_removed"),
        [(0, 100), (1, 0), (2, 0)],
    )
    assert_rows_equal(
        remove_repeated_passages(docs).select("doc_id", "n_removed"),
        [(0, 0), (1, 0), (2, 37)],
    )


def test_detects_passage_at_end_of_very_long_text(spark):
    rng = random.Random(0)
    passage = " ".join(f"p{i}" for i in range(60))
    docs = make_documents_df(
        spark,
        [f"<{passage}", f"{generate_text(rng, 400_000)} > {passage}", "z" * 2_000_000],
    )
    expected_byte_counts = [(0, 0), (1, len(passage)), (2, 1_999_999)]
    assert_rows_equal(
        remove_repeated_bytes(docs).select("doc_id", "n_removed"), expected_byte_counts
    )
    assert_rows_equal(
        remove_repeated_passages(docs).select("doc_id", "n_removed"),
        [(0, 59), (1, 59), (2, 0)],
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "d e f"),
        (2, "g h i j"),
        (None, "g h i"),
        (None, "k l m"),
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string")
    deduped_df = remove_repeated_passages(docs, 3).select("doc_id", "kept_text")
    assert_rows_equal(deduped_df, [*rows[:3], (2, "j"), (None, ""), rows[5]])
    assert_rows_equal(
        remove_repeated_bytes(docs, 5).filter("n_removed > 0").select("doc_id", "text"),
        [rows[4]],
    )


def test_line_shared_by_all_documents_does_not_skew_groups(spark):
    rng = random.Random(0)
    shared_line = "the same long line, " * 4
    docs = make_documents_df(
        spark,
        [
            f"{generate_text(rng, 20)} {shared_line}{generate_text(rng, 20)}"
            for _ in range(4_000)
        ],
    )
    search = passages.RepeatSearch(
        ByteSequences, 100, mark_later_windows, True, segments_per_group=100
    )
    keyed_df = docs.selectExpr("doc_id AS doc", "0 AS version", "struct(text) AS row")
    routed_df = passages._route_segments(
        keyed_df, search, passages._find_frequent_anchors(docs, search)
    )
    assert (
        routed_df.count() > 4_000
        and max(n for _, n in collect_rows(routed_df.groupBy("group").count())) < 500
    )


def test_texts_are_shuffled_once(spark, tmp_path):
    make_documents_df(spark, generate_corpus_with_duplicates(0)).write.parquet(
        f"{tmp_path}/docs"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = remove_repeated_passages(session.read.parquet(f"{tmp_path}/docs"))
    result.collect()
    assert "ReusedExchange" in get_physical_plan(result)


@pytest.mark.parametrize(
    "remove, repeated, width",
    [
        (remove_repeated_passages, brute.repeated_words, 5),
        (remove_repeated_bytes, brute.repeated_bytes, 16),
    ],
    ids=["words", "bytes"],
)
def test_results_from_many_groups_are_merged_in_multiple_rounds(
    spark, many_tasks, remove, repeated, width
):
    texts = [f"{i % 290} x{i % 7} in every text y{i % 11} {i}" for i in range(400)]
    result = remove(
        make_documents_df(spark, texts), width, segments_per_group=1
    ).select("doc_id", "n_removed")
    assert get_physical_plan(result).count("row_number()") >= 3
    assert_rows_equal(
        result,
        [
            (doc_id, len(removed))
            for doc_id, removed in enumerate(repeated(texts, width))
        ],
    )
