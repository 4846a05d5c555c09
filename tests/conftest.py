"""Fixtures for the shared Spark session and the datasets used to test the built-in jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rankmeans.operators.skew import MAX_BROADCAST_SETTING
from tests import made_up
from tests.support import get_test_data_dir

# Generated datasets and their row limits. Any other dataset name is a directory under TEST_DATA_DIR.
SYNTHETIC_DATASETS = {"made-up": None, "two-rows": 2, "empty": 0}


def pytest_addoption(parser: pytest.Parser) -> None:
    names = ", ".join(SYNTHETIC_DATASETS)
    parser.addoption(
        "--tables",
        help=f"comma-separated tables to check the jobs on: {names}, or such as sf0.01",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        selected = metafunc.config.getoption("--tables", None)
        # NOTE: The name looked up here must match the test module's constant; test_jobs_against_sql uses DEFAULT_TABLES.
        names = (
            selected.split(",")
            if selected
            else getattr(metafunc.module, "DEFAULT_TABLES", ["made-up"])
        )
        metafunc.parametrize("data_dir", names, indirect=True, scope="module")


@pytest.fixture(scope="module")
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    if request.param not in SYNTHETIC_DATASETS:
        return get_test_data_dir(request.param)
    folder = tmp_path_factory.mktemp(request.param)
    made_up.write_tables(folder, SYNTHETIC_DATASETS[request.param])
    return str(folder)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run thousands of tiny queries, so planning and compilation dominate the runtime.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        # Use a time zone far from UTC to catch date arithmetic that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Force many tasks even for small files and shuffles, to expose bugs at partition boundaries."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    yield from _with_settings(spark, settings)


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that every lookup takes the large-table code path."""
    yield from _with_settings(
        spark,
        {MAX_BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


def _with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
