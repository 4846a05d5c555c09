"""Tests for source mixing: target sizes, copy counts and inclusion probabilities."""

from __future__ import annotations

import numpy as np
import pytest

from rankmeans.frames import create_local_df
from rankmeans.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.support import assert_rows_equal, collect_rows


def make_documents_by_source(spark, sizes_by_source):
    rows = (
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    )
    return create_local_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id bigint, source string, text string",
    )


def test_targets_follow_weights_up_to_cap_and_are_met_within_tolerance(
    spark, many_tasks
):
    sizes = np.random.default_rng(0).lognormal(3, 1, 3_200).astype(int).tolist()
    sizes_by_source = {
        "B": sizes[:3_000],
        "a": [5, 0],
        "é": sizes[3_000:],
        "😀": [0],
        None: [100] * 90,
    }
    docs = make_documents_by_source(spark, sizes_by_source)
    config = MixConfig(weights=(1, 2, 3))
    plan = plan_mix(docs, config).toPandas().fillna({"source": "none"})
    source_totals = plan.groupby("source").agg(
        {"target": "first", "source_size": "first", "size": "sum", "taken": "sum"}
    )
    remaining_budget = sum(sizes) + 9_005 - 15 - 3 * sum(sizes[3_000:])
    targets = {
        "B": remaining_budget - 27_000,
        "a": 15,
        "é": 3 * sum(sizes[3_000:]),
        "😀": 0,
        "none": 27_000,
    }
    assert (
        source_totals.target.to_dict() == pytest.approx(targets)
        and (source_totals.source_size == source_totals["size"]).all()
    )
    assert source_totals.taken.to_dict() == pytest.approx(targets, rel=0.005)
    assert (plan.taken == plan["size"] * plan.copies).all() and plan.copies.between(
        0, 3
    ).all()

    mixed_df = mix_sources(docs.repartition(7), config)
    assert mixed_df.columns == docs.columns
    assert_rows_equal(
        mixed_df.groupBy("doc_id").count(),
        plan[plan.copies > 0][["doc_id", "copies"]].to_numpy(),
    )


def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    docs = make_documents_by_source(spark, {"a": [1] * 3_000 + [4] * 3_000 + [500] * 2})
    copies_by_seed = []
    for seed in range(2):
        config = MixConfig(
            scale=1 + (600 + 9_600 + 1_000) / 16_000,
            length_bias=1,
            max_draws=1,
            seed=seed,
        )
        plan = plan_mix(docs, config).toPandas()
        assert plan.groupby("size").copies.mean().to_dict() == pytest.approx(
            {1: 1.2, 4: 1.8, 500: 2}, abs=0.025
        )
        copies_by_seed.append(plan.sort_values("doc_id").copies.to_numpy())
    assert (
        copies_by_seed[0].sum() == copies_by_seed[1].sum() == 9_004
        and (copies_by_seed[0] != copies_by_seed[1]).any()
    )


def test_duplicate_rows_get_same_copy_count_and_null_rows_are_planned(spark):
    rows = [(i // 2, "a", "w w") for i in range(40)] + [
        (None, "b", "x"),
        (None, None, None),
    ]
    plan = plan_mix(
        create_local_df(spark, rows, "doc_id bigint, source string, text string"),
        MixConfig(scale=0.5),
    )
    assert (
        len(set(collect_rows(plan.where("source = 'a'").select("doc_id", "copies"))))
        == 20
    )
    assert_rows_equal(
        plan.where("doc_id IS NULL").select("size", "target", "taken"),
        [(1, 3.0, 3), (0, 0.0, 0)],
    )


def test_rejects_zero_weight():
    with pytest.raises(ValueError, match="positive"):
        MixConfig(weights=(1, 0))
