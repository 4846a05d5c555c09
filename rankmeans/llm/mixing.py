"""Mix sources to target weights using Pareto order sampling.

Each source is repeated in full as many times as fits within its target. The remainder is filled by a fixed-size sample
with unequal inclusion probabilities: documents are ranked by random odds divided by their inclusion odds, and the
first ones in that order get one extra copy (Rosén, 1997).

Fixing the document count does not fix the word count. For sources too small for this variance to average out, several
samples are drawn and the one closest to the target is selected (Fuller, 2009).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankmeans.frames import checkpoint, get_unique_column_name
from rankmeans.llm.rows import id_or_surrogate, join_lookup
from rankmeans.llm.texts import WordSequences, by_slices
from rankmeans.operators.ordering import with_rank
from rankmeans.operators.skew import lookup_join

# The fractional parts of its multiples form a low-discrepancy sequence.
_GOLDEN_RATIO = (1 + 5**0.5) / 2


@dataclass(frozen=True)
class MixConfig:
    """Mixing parameters. The output has ``scale`` times the input word count and at most ``max_copies`` of any document.

    ``weights`` are assigned round-robin to sources in code point order, nulls last. Any shortfall in one source is
    redistributed to the others by weight. A document's probability of an extra copy is proportional to its size raised
    to ``length_bias``. Up to ``max_draws`` samples are drawn per source to keep the relative error from its target
    within about ``tolerance``.
    """

    weights: Sequence[float] = (1,)
    scale: float = 1.0
    max_copies: int = 3
    length_bias: float = 0.5
    tolerance: float = 0.005
    max_draws: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.weights
            or min(
                *self.weights,
                self.scale,
                self.max_copies,
                self.tolerance,
                self.max_draws,
            )
            <= 0
        ):
            raise ValueError(f"weights, scale and limits must be positive, got {self}")


def plan_mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Add per-row ``size``, ``copies`` and ``taken`` (words sampled), and per-source ``source_size`` and ``target``.

    A size is the word count of the full text. Only sizes are shuffled, not texts, and large sources are ranked across
    multiple tasks. The result depends on the seed but not on partitioning. Null is treated as a regular source. Null
    and empty texts have size 0 and no copies. Rows with the same id and size tie and are sampled together; null ids are
    replaced by a hash of the text. Empty input returns no rows. Other columns are preserved unless an output column has
    the same name.
    """
    word_count = by_slices(
        lambda texts: {"n": np.diff(WordSequences(texts).offsets)},
        "n bigint",
        F.col("text"),
    )["n"]
    # Null-safe join key that preserves source order, with nulls last.
    source_key = F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit("-"))
    doc_sizes = checkpoint(
        docs.select(
            source_key.alias("source"),
            id_or_surrogate().alias("id"),
            word_count.alias("size"),
        )
    )
    histogram = checkpoint(
        doc_sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
    )
    sampling_params = checkpoint(
        _compute_sampling_params(
            histogram, _compute_source_targets(histogram, recipe), recipe
        )
    )
    source_plans = sampling_params.join(
        _select_best_samples(doc_sizes, sampling_params, recipe), "source", "left"
    )

    plan_col_name = get_unique_column_name(docs, "_plan")
    plan = F.col(plan_col_name)
    doc_size = F.col("size")
    docs_with_plan = join_lookup(
        docs,
        source_key,
        source_plans.select("source", F.struct("*").alias(plan_col_name)),
        "source",
    )
    probability = _inclusion_probability(doc_size, plan["rate"], recipe)
    ranking = _pareto_rank(
        id_or_surrogate(), doc_size, probability, plan["draw"], recipe
    )
    extra_copy = (
        F.when(probability == 1, 1)
        .when((probability > 0) & (ranking <= plan["last_ranking"]), 1)
        .otherwise(0)
    )
    copies = (
        F.when(doc_size > 0, plan["whole_copies"] + extra_copy).otherwise(0).cast("int")
    )
    return (
        docs_with_plan.withColumn("size", word_count)
        .withColumns(
            {
                "source_size": plan["source_size"],
                "target": plan["target"],
                "copies": copies,
            }
        )
        .withColumn("taken", doc_size * F.col("copies"))
        .drop(plan_col_name)
    )


def mix_sources(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus with the input schema, repeating each row as many times as :func:`plan_mix` specifies."""
    mix_plan = plan_mix(
        docs.select("doc_id", "text", "source", F.struct("*").alias("row")), recipe
    )
    return mix_plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _compute_source_targets(histogram: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` by water-filling: weight times a shared level, up to capacity."""
    totals = histogram.groupBy("source").agg(
        F.sum(F.expr("size * n")).alias("source_size")
    )
    weights = F.lit([float(weight) for weight in recipe.weights])
    sources = with_rank(totals, ["source"])
    weight = weights[F.col("rank_no") % len(recipe.weights)]
    capacity = F.col("source_size") * recipe.max_copies

    # Raising the level caps more sources, and redistributing their excess raises it again. This is Newton's method, and
    # it terminates at the exact solution.
    level, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = weight * level < capacity
        remaining_budget = F.sum("source_size") * recipe.scale - F.sum(
            F.when(is_uncapped, 0).otherwise(capacity)
        )
        n_uncapped, next_level = sources.agg(
            F.count_if(is_uncapped),
            remaining_budget / F.sum(F.when(is_uncapped, weight)),
        ).first()
        if n_uncapped == prev_n_uncapped:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * level, capacity).alias("target"),
            )
        level = max(level, next_level) if n_uncapped else inf
        prev_n_uncapped = n_uncapped


def _compute_sampling_params(
    histogram: DataFrame, targets: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Add each source's ``whole_copies``, sampling ``rate``, target sample size in documents and words, and draw count."""
    size, n_docs = F.col("size"), F.col("n")
    whole_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - F.col("whole_copies") * F.col("source_size")
    with_targets = lookup_join(
        histogram, targets.withColumn("whole_copies", whole_copies), ["source"]
    )

    # For each size, compute a candidate rate assuming that all documents with a higher sampling weight are included
    # with probability 1. The actual rate is the maximum candidate.
    source_window = Window.partitionBy("source")
    weight = _sampling_weight(size, recipe)
    cumulative_window = source_window.orderBy(weight, size)
    guaranteed_words = F.col("source_size") - F.sum(size * n_docs).over(
        cumulative_window
    )
    candidate_rate = F.try_divide(
        remainder - guaranteed_words,
        F.sum(weight * size * n_docs).over(cumulative_window),
    )
    with_rates = with_targets.withColumn("rate", candidate_rate).withColumn(
        "rate", F.greatest(F.max("rate").over(source_window), F.lit(0.0))
    )

    probability = _inclusion_probability(size, F.col("rate"), recipe)
    stddev = F.sqrt(
        _deterministic_sum(probability * (1 - probability) * n_docs * size * size)
    )
    # With 5 * stddev / tolerance draws, at least one sampled word count is within tolerance 98% of the time.
    n_draws = F.floor(5 * stddev / (F.col("target") * recipe.tolerance + 1)) + 1
    return with_rates.groupBy(
        "source", "source_size", "target", "whole_copies", "rate"
    ).agg(
        _deterministic_sum(F.when(probability < 1, probability * n_docs))
        .cast("double")
        .alias("n_expected"),
        (remainder - F.sum(F.when(probability == 1, size * n_docs).otherwise(0))).alias(
            "words_wanted"
        ),
        F.least(n_draws, F.lit(recipe.max_draws)).alias("n_draws"),
    )


def _select_best_samples(
    doc_sizes: DataFrame, sampling_params: DataFrame, recipe: MixConfig
) -> DataFrame:
    """For each sampled source, return the ``draw`` closest to the target and its cutoff, ``last_ranking``."""
    probability = _inclusion_probability(F.col("size"), F.col("rate"), recipe)
    ranked = (
        lookup_join(
            doc_sizes, sampling_params.select("source", "rate", "n_draws"), ["source"]
        )
        .filter((probability > 0) & (probability < 1))
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "n_draws")))
        .select(
            "source",
            "draw",
            "size",
            _pareto_rank(
                F.col("id"), F.col("size"), probability, F.col("draw"), recipe
            ),
        )
        .transform(with_rank, ["ranking", "size"], ["source", "draw"])
    )
    # The sample size is the sum of the inclusion probabilities. The first draw rounds it to the nearest integer, and
    # later draws round it up or down quasi-randomly.
    is_sampled = F.col("rank_no") < F.floor(
        F.col("n_expected") + (0.5 + (F.col("draw") - 1) * _GOLDEN_RATIO) % 1
    )
    abs_error = F.abs(
        F.sum(F.when(is_sampled, F.col("size")).otherwise(0)) - F.col("words_wanted")
    )
    samples = (
        lookup_join(
            ranked,
            sampling_params.select("source", "n_expected", "words_wanted"),
            ["source"],
        )
        .groupBy("source", "draw", "words_wanted")
        .agg(
            abs_error.alias("miss"),
            F.max(F.when(is_sampled, F.col("ranking"))).alias("last_ranking"),
        )
    )
    best_samples = samples.groupBy("source").agg(
        F.min(F.struct("miss", "draw", "last_ranking")).alias("best")
    )
    return best_samples.select("source", "best.draw", "best.last_ranking")


def _sampling_weight(size: Column, recipe: MixConfig) -> Column:
    return F.when(size > 0, F.pow(size, recipe.length_bias)).otherwise(0.0)


def _inclusion_probability(size: Column, rate: Column, recipe: MixConfig) -> Column:
    return F.least(rate * _sampling_weight(size, recipe), F.lit(1.0))


def _pareto_rank(
    doc_id: Column, size: Column, probability: Column, draw: Column, recipe: MixConfig
) -> Column:
    """Return the Pareto ranking variable: the odds of a hash-based uniform value divided by the inclusion odds."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(doc_id, size, draw, F.lit(recipe.seed)), 12)
        + 0.5
    ) / 2.0**52
    return F.try_divide(uniform * (1 - probability), (1 - uniform) * probability).alias(
        "ranking"
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(34, 9)"))
