"""Test connected components, the Jaccard join and embedding deduplication against brute-force references."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankmeans.frames import create_local_df
from rankmeans.llm.components import connected_components
from rankmeans.llm.embedding_dedup import (
    VECTORS_PER_CHUNK,
    PStableLsh,
    find_near_duplicate_vectors,
)
from rankmeans.llm.groups import assign_tiles
from rankmeans.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_groups,
    find_similar_pairs,
)
from rankmeans.llm.signature_tree import TileJoin
from tests.llm import brute_force as brute
from tests.llm.made_up import (
    generate_corpus_with_duplicates,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows_equal, collect_rows

SMALL_SETS = st.lists(st.frozensets(st.integers(0, 11)), min_size=2, max_size=14)
VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def to_sorted_arrays(sets):
    return [np.array(sorted(elements), np.uint64) for elements in sets]


@pytest.mark.parametrize(
    "path_length, max_broadcast_nodes",
    [(100, 1_000), (5, 0)],
    ids=["broadcast", "salted"],
)
def test_connected_components_of_path_and_star_graphs(
    spark, path_length, max_broadcast_nodes
):
    path = random.Random(0).sample(range(path_length), path_length)
    edges = [
        *pairwise(path),
        *((900, leaf) for leaf in range(500, 600)),
        (7, 7),
        (900, 500),
    ]
    component_ids = brute.components({node for edge in edges for node in edge}, edges)
    result = connected_components(
        create_local_df(spark, [*edges, (1, None)], "node long, other long"),
        max_broadcast_nodes,
    )
    assert_rows_equal(
        result, [pair for pair in component_ids.items() if pair[0] != pair[1]]
    )


def test_each_pair_is_compared_in_exactly_one_tile_unless_both_settled(spark):
    members = spark.range(61).selectExpr(
        "id", "id div 60 AS group", "0.125D AS load", "id % 3 = 0 AS settled"
    )
    assignments = collect_rows(
        assign_tiles(members, "id").select("id", "chunk", "low_chunk", "high_chunk")
    )
    compared_pairs = [
        (a[0], b[0])
        for a, b in combinations(sorted(assignments), 2)
        if a[2:] == b[2:] and {a[1], b[1]} == {*a[2:]}
    ]
    assert sorted(compared_pairs) == [
        (a, b) for a, b in combinations(range(60), 2) if a % 3 or b % 3
    ]


@settings(deadline=None)
@given(SMALL_SETS, st.sampled_from([3, 64]), st.integers(1, 10))
def test_signature_tree_join_matches_brute_force(
    sets, signature_bits, threshold_tenths
):
    def make_join(every_link):
        return TileJoin(
            to_sorted_arrays(sets),
            Fraction(threshold_tenths, 10),
            every_link,
            signature_bits,
        )

    def normalize_edges(edges):
        return sorted((*sorted(edge[:2]), *edge[2:]) for edge in edges)

    expected = sorted(brute.jaccard_pairs(dict(enumerate(sets)), threshold_tenths / 10))
    ids = range(len(sets))
    assert normalize_edges(make_join(True).within()) == expected
    assert normalize_edges(make_join(True).across(3)) == [
        edge for edge in expected if edge[0] < 3 <= edge[1]
    ]
    assert brute.components(ids, make_join(False).within()) == brute.components(
        ids, expected
    )


def test_signature_tree_prunes_most_pairs_for_clusters_and_near_duplicates():
    clustered_sets = [
        {*range(50), *range(100 * (i % 128 + 1), 100 * (i % 128 + 1) + 50), 10**6 + i}
        for i in range(512)
    ]
    near_duplicate_sets = [{*range(100), 1_000 + i} - {i % 100} for i in range(512)]
    for sets, n_edges in ((clustered_sets, 384), (near_duplicate_sets, 511)):
        tile_join = TileJoin(to_sorted_arrays(sets), Fraction(4, 5), every_link=False)
        assert len(tile_join.within()) == n_edges and tile_join.n_visits < 10 * len(
            sets
        )


@pytest.mark.parametrize(
    "width, threshold, chunk_sets", [(4, 0.85, 512), (5, 0.8, 3), (2, 0.4, 4)]
)
def test_similar_groups_match_brute_force_for_any_chunk_size(
    spark, many_tasks, width, threshold, chunk_sets
):
    texts = generate_corpus_with_duplicates(width)
    shingle_sets = dict(enumerate(brute.shingles(text, width) for text in texts))
    component_ids = brute.components(
        shingle_sets, brute.jaccard_pairs(shingle_sets, threshold)
    )
    result = similar_groups(
        make_documents_df(spark, texts), SimilarityConfig(width, threshold), chunk_sets
    )
    assert_rows_equal(
        result,
        [
            (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
            for doc_id in shingle_sets
        ],
    )


def test_finds_all_pairs_among_large_sets_near_threshold(spark):
    rng, texts = random.Random(0), []
    for cluster in range(60):
        shared_words = [f"{cluster}-{i}" for i in range(rng.randint(100, 900))]
        for member in range(4):
            n_unique = len(shared_words) // 8 + rng.randint(-3, 3)
            texts.append(
                " ".join(
                    shared_words
                    + [f"long-and-rare-{cluster}-{member}-{i}" for i in range(n_unique)]
                )
            )
    expected = brute.jaccard_pairs(
        dict(enumerate(brute.shingles(text, 1) for text in texts)), 0.8
    )
    assert 100 < len(expected) < 300
    assert_rows_equal(
        find_similar_pairs(
            make_documents_df(spark, texts), SimilarityConfig(1, 0.8)
        ).pairs,
        expected,
    )


def test_finds_all_similar_pairs_between_representatives(spark):
    texts = generate_corpus_with_duplicates(1)
    shingle_sets = [brute.shingles(text, 5) for text in texts]
    representatives = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs, members = find_similar_pairs(make_documents_df(spark, texts), chunk_sets=5)
    assert_rows_equal(members, enumerate(representatives))
    assert_rows_equal(
        pairs,
        brute.jaccard_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in representatives}, 0.8
        ),
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 200_000)
    boundary_texts = [
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in zip("aAbb", (103, 88, 103, 87))
    ]
    texts = [
        *boundary_texts,
        long_text,
        apply_random_edits(rng, long_text, 100),
        f"{long_text} {generate_text(rng, 60_000)}",
    ]
    result = similar_groups(make_documents_df(spark, texts), SimilarityConfig(4, 0.85))
    assert_rows_equal(
        result.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 4, 4, 6])
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (None, "a B"),
        (None, "c"),
        (3, None),
        (4, None),
    ]
    assert_rows_equal(
        drop_near_duplicates(
            create_local_df(spark, rows, "doc_id bigint, text string")
        ),
        [rows[0], *rows[4:]],
    )


@pytest.mark.parametrize("chunk_vectors", [512, 7])
def test_near_duplicate_vectors_match_brute_force(spark, many_tasks, chunk_vectors):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))[np.minimum(rng.integers(60, size=240), 39)]
    vectors = (
        centres + rng.normal(size=centres.shape) * rng.choice([0, 0.08, 0.16], (240, 1))
    ).tolist()
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1e300, 2e300],
        [1e-300, 2e-300],
        [1.0],
    ]
    rows = [
        (vec_id, vector, None if vec_id % 11 == 0 else vec_id % 3 // 2)
        for vec_id, vector in enumerate(vectors + edge_cases * 3)
    ]
    lsh = PStableLsh(recall=1 - 1e-9, projections=8)
    result = find_near_duplicate_vectors(
        create_local_df(spark, rows, VECTOR_SCHEMA), lsh, "label", chunk_vectors
    )
    assert_rows_equal(result, brute.vector_components(rows))


def test_default_lsh_finds_pairs_just_above_threshold_and_none_below(spark):
    rng, rows = np.random.default_rng(1), []
    for i in range(1_000):
        (base, orthogonal), cosine = np.linalg.qr(rng.normal(size=(64, 2))).Q.T, (
            0.9801 if i < 800 else 0.9799
        )
        rows += [
            (2 * i, base, 0),
            (2 * i + 1, 3 * (cosine * base + np.sqrt(1 - cosine**2) * orthogonal), 0),
        ]
    matched_ids = (
        find_near_duplicate_vectors(create_local_df(spark, rows, VECTOR_SCHEMA))
        .filter("n_links = 1")
        .toArrow()["vec_id"]
    )
    assert len(matched_ids) / 1_600 >= 0.98 and max(matched_ids.to_pylist()) < 1_600


@pytest.mark.parametrize("n_vectors", [0, 10**6, 10**9, 10**12])
def test_lsh_bounds_bucket_size_and_preserves_recall_at_scale(n_vectors):
    lsh = PStableLsh().suited_to(n_vectors / VECTORS_PER_CHUNK)
    assert n_vectors * lsh.same_bucket(0) < VECTORS_PER_CHUNK and lsh.n_tables < 128
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(0).normal(size=(2_000, 64, 2))
    ).Q.transpose(2, 0, 1)
    neighbours = 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal
    assert (lsh.buckets(base) == lsh.buckets(neighbours)).any(axis=1).mean() >= 0.99


def test_duplicate_vector_rows_match_and_non_null_ids_are_preferred(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (None, [2.0, 0.0], 0)]
    result = find_near_duplicate_vectors(create_local_df(spark, rows, VECTOR_SCHEMA))
    assert_rows_equal(result, [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False)])
