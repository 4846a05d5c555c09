"""Tests for URL rules and host reputation. All URLs are synthetic."""

from __future__ import annotations

from math import comb
from statistics import NormalDist

import numpy as np
import pytest

from rankmeans.frames import create_local_df
from rankmeans.llm.beta import beta_quantiles
from rankmeans.llm.jobs import URL_RULES
from rankmeans.llm.url_filter import filter_urls, compute_host_reputation
from tests.support import assert_rows_equal, collect_rows


def make_url_outcomes_df(spark, counts):
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n) in counts.items()
        for i in range(n)
    ]
    return create_local_df(spark, rows, "url string, bad boolean")


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/es/" + "x" * 1_000_000
    expected = [
        (
            "http://A.Example.COM/en/1?x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/fr/\n#://b.com/", "net", "/fr/\n", "net/fr/", "block"),
        ("://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (f"http://a.net{long_path}", "a.net", long_path, "net/es/", "block"),
        *[(url, "", "", None, "allow") for url in ("example.com/en/", "", None, None)],
    ]
    pages_df = create_local_df(spark, [row[:1] for row in expected], "url string")
    verdicts_df = filter_urls(pages_df, make_url_outcomes_df(spark, {}), URL_RULES)
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )


BENIGN_DOMAINS = [f"fine{i}.{suffix}" for i in range(6) for suffix in ("test", "co.uk")]
BENIGN_HOSTS = {
    f"h{host}.{domain}": (host % 5, 20)
    for domain in BENIGN_DOMAINS
    for host in range(6)
}
SPAM_HOSTS = {f"h{host}.spam.co.uk": (20 - host % 5, 20) for host in range(6)}


@pytest.mark.parametrize(
    "more_counts, blocked, allowed",
    [
        (
            {"unlucky.fine0.test": (2, 2)},
            ["new.spam.co.uk"],
            ["new.other.co.uk", "unlucky.fine0.test", "192.0.2.1"],
        ),
        (
            {"taken.fine1.test": (190, 200), "clean.spam.co.uk": (2, 300)},
            ["taken.fine1.test", "me@taken.fine1.test.:8080"],
            ["clean.spam.co.uk", "h1.fine1.test"],
        ),
    ],
    ids=["few labels", "many labels"],
)
def test_hosts_inherit_domain_reputation_until_they_have_enough_labels(
    spark, more_counts, blocked, allowed
):
    pages_df = create_local_df(
        spark, [(f"https://{host}/",) for host in blocked + allowed], "url string"
    )
    verdicts_df = filter_urls(
        pages_df, make_url_outcomes_df(spark, BENIGN_HOSTS | SPAM_HOSTS | more_counts)
    ).select("host", "verdict")
    assert dict(collect_rows(verdicts_df)) == dict.fromkeys(
        blocked, "block"
    ) | dict.fromkeys(allowed, "allow")


def test_prior_is_fitted_and_lower_bound_matches_beta_quantile(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(4, 16, 800)
    counts = {
        f"h{i:03d}.site.test": (rng.binomial(25, rate), 25)
        for i, rate in enumerate(true_rates)
    }
    hosts = (
        compute_host_reputation(make_url_outcomes_df(spark, counts))
        .orderBy("host")
        .toPandas()
    )
    assert (hosts.weight - hosts.n_labelled).to_numpy() == pytest.approx(20, rel=0.25)
    assert np.mean((hosts.bad_share - true_rates) ** 2) < 0.7 * np.mean(
        (hosts.n_bad / 25 - true_rates) ** 2
    )
    assert 0.91 < np.mean(true_rates > hosts.bad_share_low) < 0.98
    posterior_samples = rng.beta(
        hosts.bad_share * hosts.weight,
        (1 - hosts.bad_share) * hosts.weight,
        (4_000, 800),
    )
    assert hosts.bad_share_low.to_numpy() == pytest.approx(
        np.quantile(posterior_samples, 0.05, axis=0), abs=0.008
    )


@pytest.mark.parametrize("level", [0.001, 0.05, 0.5, 0.95])
def test_beta_quantiles_are_accurate_from_tiny_to_huge_shape_parameters(level):
    shapes = np.array([1e-9, 0.01, 0.5, 1, 1, 7.5, 1e4])
    ones = np.ones(7)
    assert beta_quantiles(level, shapes, ones) == pytest.approx(
        level ** (1 / shapes), abs=1e-9
    )
    assert beta_quantiles(level, ones, shapes) == pytest.approx(
        1 - (1 - level) ** (1 / shapes), abs=1e-9
    )
    q_small_n, q_large_n = beta_quantiles(
        level, np.array([4, 3e9]), np.array([17, 7e9])
    )
    assert sum(
        comb(20, k) * q_small_n**k * (1 - q_small_n) ** (20 - k) for k in range(4, 21)
    ) == pytest.approx(level)
    assert q_large_n == pytest.approx(
        NormalDist(0.3, (0.21 / 1e10) ** 0.5).inv_cdf(level), abs=1e-8
    )
