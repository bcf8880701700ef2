from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskloom.session import create_session
from tests.awkward import generate_edge_case_tables
from tests.builders import InputDirectory
from tests.settings import SMALL_GROUP_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    overrides = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = create_session("local[4]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "Set TEST_DATA_DIR to the folder with sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def small_dir(sample_root) -> str:
    return f"{sample_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(sample_root) -> str:
    return f"{sample_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return (
        InputDirectory(tmp_path_factory.mktemp("awkward"))
        .add(**generate_edge_case_tables())
        .path
    )


@pytest.fixture
def inputs(tmp_path) -> InputDirectory:
    """Create empty input tables for a test to populate."""
    return InputDirectory(tmp_path / "inputs")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "outputs")


@pytest.fixture
def tiny_groups(spark) -> Iterator[None]:
    with settings(spark, SMALL_GROUP_SETTINGS):
        yield
