"""Check that operators return the same rows when lookup tables are too large to broadcast, as on a large corpus."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from rankmeans.frames import create_local_df
from rankmeans.llm.embedding_dedup import find_near_duplicate_vectors
from rankmeans.llm.jaccard_join import drop_near_duplicates
from rankmeans.llm.mixing import MixConfig, mix_sources
from rankmeans.llm.url_filter import filter_urls
from tests.llm import brute_force as brute
from tests.llm.made_up import generate_corpus_with_duplicates, make_documents_df
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("no_broadcasts")

CONFLICTING_COLUMN_EXPRS = (
    "1 AS `a.b`",
    "2 AS _salt",
    "3 AS n_shares",
    "map('licence', 'open') AS meta",
)
CONFLICTING_COLUMN_VALUES = {
    "a.b": 1,
    "_salt": 2,
    "n_shares": 3,
    "meta": {"licence": "open"},
}


def check_conflicting_columns_preserved(df):
    rows = df.collect()
    assert all(
        row[name] == value
        for row in rows
        for name, value in CONFLICTING_COLUMN_VALUES.items()
    )
    return rows


def test_drop_near_duplicates_matches_brute_force(spark):
    texts = generate_corpus_with_duplicates(0, 40)
    shingle_sets = dict(enumerate(brute.shingles(text, 5) for text in texts))
    expected = set(
        brute.components(shingle_sets, brute.jaccard_pairs(shingle_sets, 0.8)).values()
    )
    deduped_rows = check_conflicting_columns_preserved(
        drop_near_duplicates(
            make_documents_df(spark, texts).selectExpr("*", *CONFLICTING_COLUMN_EXPRS)
        )
    )
    assert sorted(row.doc_id for row in deduped_rows) == sorted(expected)


def test_mix_sources_meets_targets(spark):
    docs = spark.range(400).selectExpr(
        "id AS doc_id",
        "'a b' AS text",
        "string(id % 2) AS source",
        *CONFLICTING_COLUMN_EXPRS,
    )
    mixed_rows = check_conflicting_columns_preserved(
        mix_sources(docs, MixConfig(weights=(1, 3)))
    )
    assert Counter(row.source for row in mixed_rows) == {"0": 100, "1": 300}


def test_filter_urls_blocks_bad_host(spark):
    # The URLs are synthetic.
    pages = spark.range(200).selectExpr(
        "concat('http://site', id % 4, '.test/') AS url",
        "id % 4 = 0 AS bad",
        *CONFLICTING_COLUMN_EXPRS,
    )
    verdict_rows = check_conflicting_columns_preserved(filter_urls(pages, pages))
    assert Counter((row.bad, row.verdict) for row in verdict_rows) == {
        (True, "block"): 50,
        (False, "allow"): 150,
    }


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(8, 16))[rng.integers(8, size=30)]
        + rng.normal(size=(30, 16)) * 0.01
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist() * 2)]
    vectors_df = create_local_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df), brute.vector_components(rows)
    )
