"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_fleet import write_edge_case_fleet
from tests.support import LARGE_DATA_CONF, session_settings
from wearcast.session import build_session

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.maxMetadataStringLength": "2000",
    "spark.driver.memory": "4g",
    # Generated code processes few rows in tests, so limiting the JIT to the C1 compiler is faster.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    fleet_dir = tmp_path_factory.mktemp("odd-fleet")
    write_edge_case_fleet(fleet_dir)
    return str(fleet_dir)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test on the sample tables with default settings, and on the edge-case fleet with large-data settings."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
