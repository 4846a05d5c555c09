"""Tests for text statistics, learned quality rules and pairwise ranking."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from rankmeans.frames import checkpoint, create_local_df
from rankmeans.llm.quality_ranking import (
    fit_bradley_terry,
    estimate_bad_fraction,
    fit_ranking_model,
    build_preference_pairs,
    score_quality,
)
from rankmeans.llm.quality_rules import (
    Condition,
    DecisionList,
    apply_rules,
    fit_sequential_covering,
    learn_rules,
)
from rankmeans.llm.text_statistics import COUNT_COLUMNS, with_text_statistics
from tests.llm import brute_force as brute
from tests.llm.made_up import (
    generate_corpus_with_duplicates,
    make_documents_df,
    generate_labelled_corpus,
)
from tests.support import assert_rows_equal, collect_rows

TEXTS, QUALITY = generate_labelled_corpus(0)
N_TRAINING = 250


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, 0), (N_TRAINING, None), (10**6, 0), (0, QUALITY[0])]
    return create_local_df(
        spark,
        [*enumerate(QUALITY[:N_TRAINING]), *edge_cases],
        "doc_id bigint, quality int",
    )


def test_text_statistics_match_brute_force(spark):
    texts = [
        *generate_corpus_with_duplicates(0),
        "a\r\na\na\n \n \n<b>",
        "a a a a",
        "long line, é\n" * 100_000 + "#",
    ]
    result = with_text_statistics(make_documents_df(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS[:5]
    )
    assert_rows_equal(
        result,
        [(doc_id, *brute.base_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_sequential_covering_finds_conjunction_and_prunes_overfit_rules():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6_000, 5)), columns=list("abcde"))
    ground_truth = ((features.a > 0.7) & (features.b <= 0.3)) | (features.c > 0.9)
    rules = fit_sequential_covering(
        features, ground_truth.to_numpy() ^ (rng.random(6_000) < 0.01)
    ).rules
    learned_rules = [
        {(cond.feature, cond.above, round(cond.threshold, 1)) for cond in rule[:2]}
        for rule in rules
    ]
    assert {("a", True, 0.7), ("b", False, 0.3)} in learned_rules and any(
        ("c", True, 0.9) in rule for rule in learned_rules
    )
    rejected = np.any(
        [
            np.all([cond.holds(features[cond.feature]) for cond in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert len(rules) <= 6 and (rejected == ground_truth).mean() > 0.995


def test_learned_rules_classify_held_out_documents(spark, labels):
    docs = make_documents_df(spark, TEXTS)
    rules = learn_rules(docs, labels, max_documents=200)
    assert (
        rules == learn_rules(docs.repartition(5), labels, max_documents=200)
        and len(rules.rules) <= 4
    )
    held_out = collect_rows(
        apply_rules(docs, rules)
        .where(f"doc_id >= {N_TRAINING}")
        .select("doc_id", "kept")
    )
    assert np.mean([kept == QUALITY[doc_id] for doc_id, kept in held_out]) >= 0.98


def test_reports_first_matching_rule_and_base_checks_take_precedence(spark):
    rules = DecisionList(
        ((Condition("digit_share", True, 0.9),), (Condition("digit_share", True, 0.1),))
    )
    assert (
        str(rules)
        == "reject if digit_share > 0.9\nreject if digit_share > 0.1\notherwise keep"
    )
    words = [f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    numbers = [str(i) for i in range(50)]
    half_repeated = [*words[:13], *words[:39]]
    word_lists = [
        words[:50],
        words[:49],
        numbers,
        numbers + words,
        half_repeated,
        half_repeated[:-1],
    ]
    result = apply_rules(
        make_documents_df(spark, [*map(" ".join, word_lists), None]), rules
    ).orderBy("doc_id")
    passed = (False, True, None)
    base_failed = (True, False, None)
    rejected_by_rule = [
        (False, False, "digit_share > 0.9"),
        (False, False, "digit_share > 0.1"),
    ]
    assert collect_rows(result.select("base_failed", "kept", "rule")) == [
        passed,
        base_failed,
        *rejected_by_rule,
        passed,
        base_failed,
        base_failed,
    ]


@pytest.mark.parametrize("wanted", ["false", "quality = 0", "quality = 1"])
def test_rejects_nothing_without_both_label_classes(spark, labels, wanted):
    docs = make_documents_df(spark, TEXTS[:40])
    labels = labels.where(wanted)
    assert learn_rules(docs, labels) == DecisionList()
    stats_df = checkpoint(with_text_statistics(docs))
    model = fit_ranking_model(stats_df, build_preference_pairs(stats_df, labels))
    scored_df = score_quality(
        stats_df, model, estimate_bad_fraction(stats_df, labels, model), pass_mark=0.3
    )
    assert_rows_equal(scored_df.select("predicted").distinct(), [(1,)])


def test_bradley_terry_recovers_weights_from_sampled_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -0.1, 0.0])
    differences = rng.normal(size=(40_000, 3)) * [1, 10, 0]
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-differences @ weights))
    assert fit_bradley_terry(
        differences * np.where(first_wins, 1, -1)[:, None], 1.0
    ) == pytest.approx(weights, rel=0.05)


def test_scores_rank_held_out_documents_and_apply_quantile_cutoff(spark, labels):
    stats_df = checkpoint(
        with_text_statistics(make_documents_df(spark, [*TEXTS, None, " "]))
    )
    pairs = build_preference_pairs(stats_df, labels)
    assert all(
        QUALITY[winner] > QUALITY[loser] for winner, loser in collect_rows(pairs)
    )
    model = fit_ranking_model(stats_df, pairs)
    scored_df = score_quality(
        stats_df, model, estimate_bad_fraction(stats_df, labels, model), pass_mark=0.3
    )
    scores, predicted = zip(
        *collect_rows(scored_df.orderBy("doc_id").select("score", "predicted"))
    )
    assert np.mean(
        np.equal(predicted[N_TRAINING:-2], QUALITY[N_TRAINING:])
    ) >= 0.97 and scores[-2:] == (0, 0)
    assert all(
        0 <= score <= 1 and passed == (score >= 0.3)
        for score, passed in zip(scores, predicted)
    )
    assert score_quality(stats_df, model, 0.6).where(
        "predicted = 1"
    ).count() == 0.4 * len(TEXTS)
