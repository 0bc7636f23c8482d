"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from corpuslake.runtime import build_session
from corpuslake.sources.store import Store
from tests.odd_tables import make_edge_case_tables
from tests.support import NO_BROADCAST_CONF, settings_changed, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "out"))


@pytest.fixture
def nothing_fits(spark):
    with settings_changed(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-table and the large-table (no broadcast) code paths."""
    if request.param == "large":
        request.getfixturevalue("nothing_fits")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
