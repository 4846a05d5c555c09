"""An interpretable quality filter: a decision list of threshold rules, learned by sequential covering.

Each rule is grown one condition at a time on two thirds of the examples and pruned on the held-out third. The examples
it covers are then removed before the next rule is learned (Fürnkranz and Widmer, 1994; Cohen, 1995). The list is
evaluated as a single ``CASE WHEN`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmeans.llm.rows import sample_labelled_documents
from rankmeans.llm.text_statistics import RATIOS, ratio, with_text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Condition:
    """A predicate on a text statistics ratio: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value: Column | pd.Series) -> Column | pd.Series:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. A document that matches none of them is kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return the description of the first rule that matches a row of text statistics, or null if none does."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                reduce(and_, (cond.holds(ratio(cond.feature)) for cond in rule)),
                _format_rule(rule),
            )
        return case_expr

    def __str__(self) -> str:
        return (
            "".join(f"reject if {_format_rule(rule)}\n" for rule in self.rules)
            + "otherwise keep"
        )


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, max_rules: int = 16
) -> DecisionList:
    """Learn rules that reject documents with quality 0 in the ``(doc_id, quality)`` labels.

    Training samples at most ``max_documents`` labelled documents and uses those that pass the base checks. The list is
    empty if there are no bad examples.
    """
    sample_df = docs.select("doc_id", "text").join(
        F.broadcast(sample_labelled_documents(docs, labels, max_documents)), "doc_id"
    )
    ratios = F.struct(*(ratio(name).alias(name) for name in RATIOS))
    examples_df = (
        with_text_statistics(sample_df)
        .groupBy("doc_id", "good")
        .agg(F.min(F.when(~_fails_base_checks(), ratios)).alias("own"))
    )
    train_pdf = (
        examples_df.dropna()
        .select("doc_id", "good", "own.*")
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    return fit_sequential_covering(
        train_pdf[list(RATIOS)], ~train_pdf["good"].to_numpy(bool), max_rules
    )


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``kept``, and the first learned ``rule`` that matches each document.

    A document fails the base checks if it has fewer than 50 words or more than half of them are in repeated runs, so
    null and empty texts are rejected. The result depends only on the full text, not the id, so duplicate rows get the
    same result. Empty input gives empty output. Other columns are preserved unless an output column has the same name.
    """
    matched_rule = rules.first_match()
    result_columns = {
        "base_failed": _fails_base_checks(),
        "kept": ~_fails_base_checks() & matched_rule.isNull(),
        "rule": matched_rule,
    }
    return with_text_statistics(docs).withColumns(result_columns)


def fit_sequential_covering(
    features: pd.DataFrame,
    is_bad: np.ndarray,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.75,
) -> DecisionList:
    """Learn up to ``max_rules`` rules, stopping once all bad examples are covered or a rule is below ``min_precision``."""
    rules, rng = [], np.random.default_rng(0)
    while is_bad.any() and len(rules) < max_rules:
        is_holdout = np.zeros(len(is_bad), bool)
        for class_mask in (is_bad, ~is_bad):
            is_holdout[rng.permutation(np.flatnonzero(class_mask))[2::3]] = True
        unpruned_rule = _grow_rule(
            features[~is_holdout], is_bad[~is_holdout], max_conditions
        )
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, features[is_holdout], is_bad[is_holdout])
        is_covered = _coverage_mask(rule, features)
        if _smoothed_precision(is_bad[is_covered]) < min_precision:
            break
        rules.append(rule)
        features = features[~is_covered]
        is_bad = is_bad[~is_covered]
    return DecisionList(tuple(rules))


def _fails_base_checks() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))


def _coverage_mask(rule: Rule, features: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([cond.holds(features[cond.feature]) for cond in rule])


def _smoothed_precision(is_bad: np.ndarray) -> float:
    """Return the Laplace-smoothed fraction of bad examples, which shrinks towards 0.5 for small samples."""
    return (is_bad.sum() + 1) / (len(is_bad) + 2)


def _grow_rule(features: pd.DataFrame, is_bad: np.ndarray, max_conditions: int) -> Rule:
    """Greedily add the highest-gain condition until no good example is covered. Ties go to the widest margin."""
    rule: Rule = ()
    while not is_bad.all() and len(rule) < max_conditions:
        splits = [
            _find_best_split(features[name], is_bad, above)
            for name in features
            for above in (True, False)
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule += (condition,)
        is_covered = _coverage_mask(rule, features)
        features, is_bad = features[is_covered], is_bad[is_covered]
    return rule


def _find_best_split(
    feature: pd.Series, is_bad: np.ndarray, above: bool
) -> tuple[float, float, Condition | None]:
    """Return the FOIL gain, relative margin and condition of a feature's best split in the given direction."""
    values, value_idx = np.unique(feature, return_inverse=True)
    if len(values) < 2:
        return 0.0, 0.0, None
    n_bad, n_covered = (
        np.cumsum(np.bincount(value_idx, weights))[:-1] for weights in (is_bad, None)
    )
    if above:
        n_bad = is_bad.sum() - n_bad
        n_covered = len(is_bad) - n_covered
    gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
    low, high = map(float, values[gains.argmax() :][:2])
    return (
        gains.max(),
        (high - low) / (abs(high) + abs(low)),
        Condition(feature.name, above, _pick_round_threshold(low, high)),
    )


def _pick_round_threshold(low: float, high: float) -> float:
    """Round the midpoint to the fewest decimal places that keep it in the middle half of ``[low, high]``."""
    midpoint = (low + high) / 2
    return next(
        rounded
        for digits in count()
        if abs((rounded := round(midpoint, digits)) - midpoint) <= (high - low) / 4
    )


def _prune_rule(rule: Rule, features: pd.DataFrame, is_bad: np.ndarray) -> Rule:
    """Return the rule prefix with the highest precision on held-out examples, preferring the shortest on ties."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: _smoothed_precision(
            is_bad[_coverage_mask(prefix, features)]
        ),
    )
