"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankmeans.frames import create_local_df
from rankmeans.llm.bpe import WordBpeTokenizer, decode, encode, encode_and_decode
from rankmeans.llm.jobs import TOKENIZER_FILE
from rankmeans.llm.vocabularies import resolve_vocabulary_path
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "ΟΔΟΣ",
    "İ",
    "e\u0301",
    "\u0301",
    "aaaaaaa",
]
EDGE_CASE_FRAGMENTS += [
    "!!!!!",
    "hahaha",
    "1234",
    "½",
    " ",
    "\u0085",
    "\u00a0",
    "\u1680",
    "\u180e",
    "\x1f",
    "\n",
    "Éß",
    "µº",
]


@pytest.fixture(scope="module")
def ours():
    return WordBpeTokenizer(resolve_vocabulary_path(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_vocabulary_path(TOKENIZER_FILE)))


def expected_ids(reference_tokenizer, texts):
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6), max_size=10
        ).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_on_random_batches(ours, library, texts):
    assert ours.encode(pa.array(texts)).to_pylist() == expected_ids(library, texts)


def test_encode_matches_reference_on_common_unicode_scripts(ours, library):
    texts = [f"a{char}b {char}{char}! 1{char}'s" for char in map(chr, range(0x3100))]
    assert ours.encode(pa.array(texts)).to_pylist() == expected_ids(library, texts)


def test_round_trip_matches_reference_on_edge_cases_and_long_texts(
    spark, ours, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(EDGE_CASE_FRAGMENTS),
        "ab" * 100_000,
        "so many words, " * 100_000 + "the end",
    ]
    ids = expected_ids(library, texts)
    docs = make_documents_df(spark, texts)
    decoded = [
        library.decode(token_ids, skip_special_tokens=False) for token_ids in ids
    ]
    assert_rows_equal(
        encode_and_decode(docs, ours).drop("doc_id"), zip(texts, ids, decoded)
    )
    assert_rows_equal(
        docs.select("doc_id", decode(encode(F.col("text"), ours), ours)),
        enumerate(decoded),
    )


def test_peak_memory_is_bounded_for_large_batch(ours, library):
    text = "so many words in a row, " * 100
    n_texts = 2_500
    batch = pa.array([text] * n_texts)
    tracemalloc.start()
    try:
        ids = ours.encode(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 * batch.nbytes
    assert ids.to_pylist() == expected_ids(library, [text]) * n_texts
    assert ours.encode(batch[:0]).to_pylist() == []


def test_decode_skips_null_and_unknown_ids(spark, ours):
    ids_df = create_local_df(
        spark, [(None,), ([],), ([-1, 320, None, 10**6, 49407],)], "ids array<int>"
    )
    assert_rows_equal(
        ids_df.select(decode(F.col("ids"), ours)),
        [("",), ("",), ("a</w> <|endoftext|>",)],
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        WordBpeTokenizer(resolve_vocabulary_path("byte_bpe_50k.json"))
