"""Shared SparkSession and table fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortcast import ResultStore, build_session
from tests.messy_tables import generate_messy_tables
from tests.tables import InputTablesBuilder

# These settings reduce startup overhead, since the tests run thousands of tiny jobs.
SPARK_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.buffer.pageSize": "2m",
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the session time zone, so use one with an unusual UTC offset.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    shared_dir = tmp_path_factory.mktemp("shared")
    dir_settings = {
        "spark.checkpoint.dir": str(shared_dir),
        "spark.sql.warehouse.dir": str(shared_dir / "warehouse"),
    }
    session = build_session("local[*]", SPARK_SETTINGS | dir_settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return generate_messy_tables(tmp_path_factory.mktemp("messy")).write()


@pytest.fixture
def tables(tmp_path: Path) -> InputTablesBuilder:
    return InputTablesBuilder(tmp_path / "inputs")


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> ResultStore:
    return ResultStore(spark, str(tmp_path / "results"))
