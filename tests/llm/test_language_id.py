"""Tests for the segmentation lattice and the language models built on it."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from rankmeans.frames import create_local_df
from rankmeans.llm.language_id import (
    LanguageModels,
    Lattice,
    PieceTrie,
    fit_language_models,
    identify_languages,
)
from tests.llm.made_up import make_documents_df, generate_text
from tests.support import assert_rows_equal, collect_rows

# Three synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"aa": "ka lo mi ren tu", "bb": "ak ol im ner ut", "cc": "日本 語 の é"}
TRIE = PieceTrie(
    piece.encode()
    for syllables in SYLLABLES.values()
    for piece in [*syllables.split(), " k", "kak"]
)


def segmentations(word):
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(TRIE.pieces)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in segmentations(word[len(piece) :])
    ]


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)), 2).T
    weights = LanguageModels(TRIE, ("aa", "bb"), np.ones(2), probabilities).weights()
    words = [word.encode() for word in ("kakakak", "z", "renertut", "日本語")]
    word_counts = np.array([1, 2, 3, 4])
    lattice = Lattice(TRIE, pa.array(words))
    expected_counts = np.zeros(len(TRIE.pieces))
    for word, count, log_probs in zip(
        words, word_counts, lattice.log_probabilities(weights)
    ):
        paths = segmentations(b" " + word)
        path_probs = np.array([probabilities[path].prod(axis=0) for path in paths])
        assert log_probs == pytest.approx(np.log(path_probs.sum(axis=0)))
        for path, posterior in zip(paths, path_probs[:, 0] / path_probs[:, 0].sum()):
            np.add.at(expected_counts, path, count * posterior)
    assert lattice.expected_uses(weights[:, 0], word_counts) == pytest.approx(
        expected_counts
    )


def test_identifies_language_of_unseen_and_edge_case_texts(spark):
    rng = random.Random(0)
    train_rows = [
        (lang, generate_text(rng, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    train_df = create_local_df(
        spark,
        [*train_rows, (None, "ka"), ("dd", None), ("dd", "12")],
        "lang string, text string",
    )
    models = fit_language_models(train_df, TRIE, documents_per_language=20)
    assert models.languages == tuple(SYLLABLES)

    test_rows = [
        (lang, generate_text(rng, 6, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    ]
    mostly_bb_text = f"{generate_text(rng, 50_000, SYLLABLES['aa'])} {generate_text(rng, 200_000, SYLLABLES['bb'])}"
    test_rows += [
        ("aa", "KALO MIREN!"),
        ("cc", "日本語の" * 50_000),
        ("bb", mostly_bb_text),
    ]
    test_rows += [("und", text) for text in (None, "", " \n", "12 34 !? ½")]
    result = identify_languages(
        create_local_df(spark, test_rows, "lang string, text string"), models
    )
    for lang, predicted, score in collect_rows(
        result.select("lang", "lang_pred", "score")
    ):
        assert predicted == lang and (score == 0 if lang == "und" else 0.5 < score <= 1)
    unknown_script_row = identify_languages(
        make_documents_df(spark, ["ж" * 5_000]), models
    ).first()
    assert (
        unknown_script_row.lang_pred in SYLLABLES and 0 < unknown_script_row.score <= 1
    )


def test_ties_pick_first_language_and_empty_model_returns_undetermined(spark):
    docs = create_local_df(
        spark, [("y", "ka"), ("x", "ka")], "lang string, text string"
    )
    for train_df, expected in ((docs, ("x", 0.5)), (docs.limit(0), ("und", 0.0))):
        result = identify_languages(docs, fit_language_models(train_df, TRIE, passes=1))
        assert_rows_equal(result.select("lang_pred", "score"), [expected] * 2)
