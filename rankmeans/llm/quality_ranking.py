"""Document quality scoring from pairwise preferences, using the Bradley-Terry model.

A document's *utility* is a weighted sum of its features, and the utility difference between two documents is the
log-odds that one is preferred. The weights minimise the logistic loss on pairwise feature differences. Preferences
only define a ranking, so the decision threshold is set at a quantile of the utilities across the corpus.

Functions take the output of :func:`rankmeans.llm.text_statistics.with_text_statistics`, so texts are scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankmeans.frames import checkpoint
from rankmeans.llm.rows import sample_labelled_documents
from rankmeans.llm.text_statistics import RATIOS, ratio
from rankmeans.operators.selection import compute_order_statistics

_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class RankingModel:
    """Linear ranking model with one weight per feature. All weights are 0 if there was no training data."""

    weights: tuple[float, ...]

    def utility(self) -> Column:
        return sum(
            weight * feature
            for weight, feature in zip(self.weights, _build_features(), strict=True)
        )


def build_preference_pairs(
    stats_df: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    n_negatives: int = 4,
) -> DataFrame:
    """Convert ``(doc_id, quality)`` labels to ``(winner_id, loser_id)`` pairs of a good and a bad document.

    At most ``max_documents`` documents are sampled, and each good one is paired with up to ``n_negatives`` bad ones.
    """
    row_idx = (
        F.row_number().over(
            Window.partitionBy("good").orderBy(F.xxhash64("doc_id"), "doc_id")
        )
        - 1
    )
    indexed_df = checkpoint(
        sample_labelled_documents(stats_df, labels, max_documents).withColumn(
            "no", row_idx
        )
    )
    bad_df = indexed_df.filter("NOT good").select(
        F.col("doc_id").alias("loser_id"), "no"
    )
    n_bad = max(1, bad_df.count())
    negative_indices = F.array_distinct(
        F.array(*((F.col("no") * n_negatives + i) % n_bad for i in range(n_negatives)))
    )
    good_df = indexed_df.filter("good").select(
        F.col("doc_id").alias("winner_id"), F.explode(negative_indices).alias("no")
    )
    return good_df.join(F.broadcast(bad_df), "no").drop("no")


def fit_ranking_model(
    stats_df: DataFrame,
    pairs: DataFrame,
    max_pairs: int = 100_000,
    l2_penalty: float = 1.0,
) -> RankingModel:
    """Fit the model on a hash-based sample of at most ``max_pairs`` ``(winner_id, loser_id)`` pairs.

    Pairs with a null or unknown id are ignored. Duplicate pairs count each time, and contradictory pairs cancel out.
    """
    pairs = pairs.select("winner_id", "loser_id").dropna()
    sampled_pairs = pairs.orderBy(F.xxhash64("winner_id", "loser_id")).limit(max_pairs)
    ids_df = sampled_pairs.select(
        F.explode(F.array("winner_id", "loser_id")).alias("doc_id")
    )
    matched_docs = stats_df.join(F.broadcast(ids_df), "doc_id", "left_semi")
    matched_docs = (
        matched_docs.groupBy("doc_id")
        .agg(F.min(F.array(*_build_features())).alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = matched_docs["doc_id"].to_numpy()
    features = (
        matched_docs["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_build_features()))
    )

    pair_ids = np.column_stack(
        [column.to_numpy() for column in sampled_pairs.toArrow().columns]
    )
    winners, losers = ids.searchsorted(pair_ids[np.isin(pair_ids, ids).all(axis=1)]).T
    return RankingModel(
        tuple(
            fit_bradley_terry(features[winners] - features[losers], l2_penalty).tolist()
        )
    )


def fit_bradley_terry(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Return the weights that minimise L2-regularised logistic loss on winner-minus-loser rows, by Newton's method."""
    weights = np.zeros(differences.shape[1])
    if not len(differences):
        return weights
    scale = np.sqrt((differences**2).mean(axis=0))
    scale[scale == 0] = 1
    scaled = differences / scale
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        hessian = (
            scaled.T * (error_prob * (1 - error_prob))
        ) @ scaled + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, scaled.T @ error_prob - l2_penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights / scale


def estimate_bad_fraction(
    stats_df: DataFrame,
    labels: DataFrame,
    model: RankingModel,
    max_documents: int = 20_000,
) -> float:
    """Estimate the fraction of documents with words that are bad. Return 0 unless both label classes are present.

    A threshold utility is calibrated so that the expected number of labelled documents ranked below it equals the
    number labelled bad. Unlike the raw label rate, this tracks the corpus when the labels over- or undersample bad ones.
    """
    utility_df = stats_df.filter("n_words > 0").select(
        "doc_id", model.utility().alias("utility")
    )
    sample_df = utility_df.join(
        F.broadcast(sample_labelled_documents(utility_df, labels, max_documents)),
        "doc_id",
    )
    examples = (
        sample_df.groupBy("doc_id", "good")
        .agg(F.min("utility").alias("utility"))
        .toArrow()
    )
    utilities = np.sort(examples["utility"])
    n_bad = np.count_nonzero(~examples["good"].to_numpy())
    if not 0 < n_bad < len(utilities):
        return 0.0
    low, high = utilities[0] - 50, utilities[-1] + 50
    while low < (threshold := (low + high) / 2) < high:
        too_low = np.exp(-np.logaddexp(0, utilities - threshold)).sum() < n_bad
        low, high = (threshold, high) if too_low else (low, threshold)
    return utility_df.agg(F.avg(_sigmoid(float(threshold) - F.col("utility")))).first()[
        0
    ]


def score_quality(
    stats_df: DataFrame,
    model: RankingModel,
    reject_fraction: float,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Add ``utility``, a ``score`` in [0, 1] that increases with it, and ``predicted`` (1 if ``score >= pass_mark``).

    Scores are calibrated so that ``pass_mark`` falls at the exact ``reject_fraction`` quantile of documents with words.
    Ties at the threshold pass. Null and empty texts score 0, and long texts are not truncated. Scores do not depend on
    ids, so duplicate rows score the same. Empty input gives empty output. Other columns are preserved unless an output
    column has the same name.
    """
    if not (0 <= reject_fraction <= 1 and 0 < pass_mark < 1):
        raise ValueError(
            f"a share and a pass mark lie between 0 and 1, got {reject_fraction} and {pass_mark}"
        )
    utility = model.utility()
    has_words = F.col("n_words") > 0
    values_df = stats_df.filter(has_words).select(
        F.lit(0).alias("series"), utility.alias("value"), F.lit(1).alias("copies")
    )

    def get_quantile_ranks(_: int, n: int) -> set[int]:
        return {
            min(n - 1, max(0, round(reject_fraction * n) - offset)) for offset in (0, 1)
        }

    order_stats = compute_order_statistics(values_df, 1, get_quantile_ranks)
    threshold = fmean(order_stats[0].values.values()) if order_stats else 0.0
    calibrated = _sigmoid(utility - threshold + log(pass_mark / (1 - pass_mark)))
    score = (
        F.when(~has_words, 0.0)
        .when(utility >= threshold, F.greatest(calibrated, F.lit(pass_mark)))
        .otherwise(calibrated)
    )
    return stats_df.withColumns({"utility": utility, "score": score}).withColumn(
        "predicted", (F.col("score") >= pass_mark).cast("int")
    )


def _build_features() -> list[Column]:
    """Build log word count plus bounded linear and quadratic terms per ratio, so either extreme can be penalised."""
    bounded = [ratio(name) / (1 + ratio(name)) for name in RATIOS]
    return [*bounded, *(feature * feature for feature in bounded), F.log1p("n_words")]


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))
