"""Filters URLs using explicit allow/block rules, falling back to a learned host reputation when no rule matches.

Reputation is a hierarchical beta-binomial model. A host's share of bad pages has a beta prior centred on that of its
registered domain, the domain's on that of its public suffix, and the suffix's on the global share. The weight of each
prior is estimated from the variance between siblings in the labelled pages (Kleinman, 1973). Hosts with few or no
labels are therefore shrunk towards their parent's estimate, while hosts with many labels are dominated by their own
data. A host is blocked when the lower credible bound on its share exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmeans.frames import checkpoint
from rankmeans.llm.beta import beta_quantiles
from rankmeans.llm.rows import join_lookup
from rankmeans.llm.texts import by_slices
from rankmeans.operators.skew import lookup_join

# Common two-label public suffixes. For all other hosts, the suffix is the last label.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

# Minimum, default and maximum prior weight, in pages. The default applies when no two siblings have labels to compare.
_WEAKEST_PRIOR = 1.0
_DEFAULT_PRIOR = 10.0
_STRONGEST_PRIOR = 1_000.0
# When nearly all pages have the same label, rounding can reduce the other label's shape parameter to zero.
_MIN_BETA_SHAPE = 1e-9
_HOST_HIERARCHY_LEVELS = ("host", "domain", "suffix", "everything")


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the URLs on ``host`` and its subdomains whose path starts with ``path``."""

    allow: bool
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if missing."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.3,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` (if any) and ``verdict`` (allow or block) for each ``url``.

    The longest matching rule takes precedence, and ties go to the first one listed. If no rule matches, a URL is
    blocked when its host's share of bad pages exceeds ``max_bad_share`` with the given confidence, based on the
    ``(url, bad)`` labels in ``outcomes``. The estimate and its lower bound are added as ``bad_share`` and
    ``bad_share_low``.

    URLs may be of any length. Null, empty and malformed URLs get an empty host and path, and share one reputation.
    Null outcomes are ignored, duplicate outcomes each count, and without outcomes every host is allowed. Duplicate
    pages get the same result, and empty input returns no rows. Other columns are preserved unless an output column
    has the same name.
    """
    unlabelled_df = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    reputation_df = compute_host_reputation(
        unlabelled_df.union(outcomes.select("url", "bad")),
        confidence,
        multi_label_suffixes,
    )
    host, path = F.col("host"), F.col("path")
    parsed_df = pages.withColumns(
        {"host": extract_url_host(F.col("url")), "path": extract_url_path(F.col("url"))}
    )
    scored_df = join_lookup(
        parsed_df,
        _normalize_host(host),
        reputation_df.select("host", "bad_share", "bad_share_low"),
        "host",
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_names = (
        F.when(rule.fits(host, path), rule.host + rule.path) for rule in sorted_rules
    )
    is_allowed = F.coalesce(
        *(F.when(rule.fits(host, path), rule.allow) for rule in sorted_rules),
        F.col("bad_share_low") <= max_bad_share,
    )
    matched_rule = F.coalesce(*rule_names, F.lit(None).cast("string"))
    return scored_df.withColumns(
        {
            "rule": matched_rule,
            "verdict": F.when(is_allowed, "allow").otherwise("block"),
        }
    )


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute label counts and the beta posterior of the bad share for each host in ``(url, bad)``, labelled or not.

    Returns ``host``, ``domain``, ``suffix``, ``n_labelled``, ``n_bad``, ``bad_share`` (the posterior mean), ``weight``
    (the posterior weight in pages) and ``bad_share_low`` (the lower credible bound at the given ``confidence``).
    """
    if not 0 < confidence < 1:
        raise ValueError(f"a confidence lies between 0 and 1, got {confidence}")
    count_exprs = F.count("bad").alias("n"), F.count_if("bad").alias("n_bad")
    host_counts_df = outcomes.groupBy(
        _normalize_host(extract_url_host(F.col("url"))).alias("host")
    ).agg(*count_exprs)
    nodes_df = host_counts_df.withColumns(
        _get_host_ancestors(F.col("host"), multi_label_suffixes)
    )

    # Bottom-up pass. Discount counts so a node contributes at most about one prior weight to its parent, whatever its size.
    levels = []
    for level_idx, (_, parent_col) in enumerate(pairwise(_HOST_HIERARCHY_LEVELS)):
        nodes_df = checkpoint(nodes_df)
        prior_weight = _estimate_prior_weight(nodes_df, parent_col)
        discount = (prior_weight + 1) / (prior_weight + F.col("n"))
        nodes_df = nodes_df.withColumns(
            {"told": F.col("n") * discount, "told_bad": F.col("n_bad") * discount}
        )
        levels.append((nodes_df, parent_col, prior_weight))
        nodes_df = nodes_df.groupBy(*_HOST_HIERARCHY_LEVELS[level_idx + 1 :]).agg(
            F.sum("told").alias("n"), F.sum("told_bad").alias("n_bad")
        )

    # Top-down pass, starting from a uniform prior. A node's prior excludes its own contribution to the parent, and is
    # weaker when the parent has little other evidence.
    posterior_df = nodes_df.withColumns(
        {"weight": F.col("n") + 2, "weight_bad": F.col("n_bad") + 1}
    )
    for nodes_df, parent_col, prior_weight in reversed(levels):
        parent_df = posterior_df.select(
            parent_col,
            F.col("weight").alias("all"),
            F.col("weight_bad").alias("all_bad"),
        )
        other_weight = F.col("all") - F.col("told")
        other_bad_weight = F.col("all_bad") - F.col("told_bad")
        discount = prior_weight / (prior_weight + other_weight + 1)
        posterior_cols = {
            "weight": F.col("n") + discount * other_weight,
            "weight_bad": F.col("n_bad") + discount * other_bad_weight,
        }
        posterior_df = lookup_join(nodes_df, parent_df, [parent_col]).withColumns(
            posterior_cols
        )

    weight = F.col("weight")
    bad_weight = F.col("weight_bad")
    lower_bound = by_slices(
        partial(_compute_lower_bounds, confidence),
        "low double",
        F.array(bad_weight, weight - bad_weight),
    )["low"]
    estimate_cols = (
        (bad_weight / weight).alias("bad_share"),
        "weight",
        lower_bound.alias("bad_share_low"),
    )
    return posterior_df.select(
        "host",
        "domain",
        "suffix",
        F.col("n").alias("n_labelled"),
        "n_bad",
        *estimate_cols,
    )


def _compute_lower_bounds(confidence: float, shapes: pa.ListArray) -> dict:
    a, b = shapes.flatten().to_numpy().reshape(-1, 2).clip(min=_MIN_BETA_SHAPE).T
    return {"low": beta_quantiles(1 - confidence, a, b)}


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot so that variants of a host share one reputation."""
    return F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")


def _get_host_ancestors(
    host: Column, multi_label_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Return a column for each hierarchy level above the host. An IP address is its own domain."""
    is_ip_address = host.rlike(r"^[\d.]+$|^\[")
    n_suffix_labels = F.when(
        F.substring_index(host, ".", -2).isin(*multi_label_suffixes), 2
    ).otherwise(1)
    domain, suffix = (
        F.call_function("substring_index", host, F.lit("."), -n)
        for n in (n_suffix_labels + 1, n_suffix_labels)
    )
    return {
        "domain": F.when(is_ip_address, host).otherwise(domain),
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
        "everything": F.lit(0),
    }


def _estimate_prior_weight(nodes_df: DataFrame, parent_col: str) -> float:
    """Estimate the beta prior's weight from the overdispersion among siblings, using the method of moments."""
    agg_exprs = (
        "count(*) AS k",
        "sum(n) AS n",
        "sum(n_bad) / sum(n) AS p",
        "sum(pow(n, 2)) AS squared_sizes",
        "sum(n * pow(n_bad / n, 2)) AS squared_shares",
    )
    sibling_stats_df = (
        nodes_df.filter("n > 0")
        .groupBy(parent_col)
        .agg(*map(F.expr, agg_exprs))
        .filter("k > 1")
    )
    excess_variance, max_excess_variance = sibling_stats_df.selectExpr(
        "sum(squared_shares - n * p * p - p * (1 - p) * (k - 1))",
        "sum(p * (1 - p) * (n - squared_sizes / n - k + 1))",
    ).first()
    if not max_excess_variance or max_excess_variance < 1e-9:
        return _DEFAULT_PRIOR
    correlation = max(excess_variance / max_excess_variance, 1 / (_STRONGEST_PRIOR + 1))
    return max(_WEAKEST_PRIOR, 1 / correlation - 1)
