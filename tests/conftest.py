"""Shared Spark session and catalog fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from citeweave.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_catalog

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # Test tables are tiny, so zeroing full-size memory pages would dominate task time.
    "spark.buffer.pageSize": "1m",
}


def get_generated_catalog_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_catalog() -> str:
    return get_generated_catalog_path("sf0.001")


@pytest.fixture(scope="session")
def medium_catalog() -> str:
    return get_generated_catalog_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_catalog(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_catalog(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_catalog(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_catalog(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_catalog", "awkward_catalog"])
def catalog(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the generated catalog and the synthetic edge-case catalog."""
    return request.getfixturevalue(request.param)
