"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_data import build_edge_case_datasets, write_datasets
from tillhouse.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Disable the C2 JIT compiler: its overhead outweighs the speedup on thousands of tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, "test")


def _data_folder(name: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_datasets(tmp_path_factory.mktemp("odd"), build_edge_case_datasets())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_datasets(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the regular, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
