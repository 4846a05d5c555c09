"""Shared test helpers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from math import isclose
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from rankmeans.frames import create_local_df


def get_test_data_dir(name: str) -> str:
    """Return a subdirectory of ``TEST_DATA_DIR``, or skip the calling test if the variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    result: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match, ignoring order. Floats are compared within ``tolerance``, other values exactly."""

    def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
        normalized = [
            tuple(
                value.item() if isinstance(value, np.generic) else value
                for value in row
            )
            for row in rows
        ]
        return sorted(
            normalized,
            key=lambda row: (
                repr([x for x in row if not isinstance(x, float)]),
                repr(row),
            ),
        )

    def values_match(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and isinstance(expected_value, float):
            return isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
            )
        return actual_value == expected_value

    actual = sort_rows(collect_rows(result))
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def make_points_df(spark: SparkSession, points: Sequence[Sequence[float]]) -> DataFrame:
    """Create a DataFrame of points with a zero-based ``id`` column."""
    return create_local_df(
        spark, enumerate(np.asarray(points, float)), "id bigint, features array<double>"
    )


def read_text_lines(directory: Path) -> list[str]:
    """Read the lines of all non-hidden files in a directory without Spark, as an external consumer would."""
    files = sorted(
        path for path in directory.iterdir() if not path.name.startswith(("_", "."))
    )
    texts = [path.read_text() for path in files]
    assert all(text.endswith("\n") for text in texts)
    return "".join(texts).splitlines()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, without truncating column or aggregate lists."""
    conf_key = "spark.sql.debug.maxToStringFields"
    df.sparkSession.conf.set(conf_key, "1000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.unset(conf_key)


def collect_task_metric(
    spark: SparkSession, action: Callable[[], object], get_metric: Callable
) -> list[int]:
    """Run ``action`` and return the metric selected by ``get_metric`` for each Spark task it launches."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metric_values = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = store.taskList(stage, 0, 1_000)
        metric_values += [
            get_metric(tasks.apply(i).taskMetrics().get()) for i in range(tasks.size())
        ]
    return metric_values
