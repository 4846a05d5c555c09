"""Check the physical plan properties that jobs need to scale to large data."""

from __future__ import annotations

import re

import pytest

from rankmeans.plans import groups, ingest, insight, labels, quality
from tests.support import get_physical_plan

SHUFFLE_PATTERN = re.compile(r"\bExchange ")


@pytest.mark.parametrize(
    "job", [labels.assign_scalar, labels.assign_vector, labels.borderline_points]
)
def test_low_dimensional_assignment_uses_no_shuffle_or_python_udf(spark, data_dir, job):
    plan = get_physical_plan(job(spark, data_dir))
    assert not SHUFFLE_PATTERN.search(plan) and "Python" not in plan


def test_high_dimensional_assignment_uses_one_arrow_udf_and_no_shuffle(spark, data_dir):
    plan = get_physical_plan(
        labels.assign_codebook(spark, data_dir).filter("distance > 1")
    )
    assert not SHUFFLE_PATTERN.search(plan) and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "job", [quality.cluster_cost, insight.attrition_by_cluster, groups.group_centroids]
)
def test_plan_uses_column_pruning_and_partial_aggregation(spark, data_dir, job):
    plan = get_physical_plan(job(spark, data_dir))
    assert "remark" not in plan
    assert "partial_count" in plan


def test_join_on_label_does_not_duplicate_distance_expression_in_filter(
    spark, data_dir
):
    plan_lines = get_physical_plan(quality.cluster_cost(spark, data_dir)).splitlines()
    assert not any("- Filter" in line and "SQRT" in line for line in plan_lines)


@pytest.mark.parametrize("job", [ingest.check_input_files])
def test_lines_are_parsed_once_and_not_joined(spark, data_dir, job):
    plan = get_physical_plan(job(spark, data_dir))
    assert plan.count("regexp_replace") == 1 and "Join" not in plan


def test_exemplars_are_limited_before_shuffle(spark, data_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(insight.cluster_exemplars(spark, data_dir)),
    )
