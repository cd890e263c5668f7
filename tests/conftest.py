"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from skyvet.session import build_session
from tests import made_up

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Allow one retry per task so that tests can inject failures.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Coalescing the tiny test partitions into one would hide partitioning bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("skyvet-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of sample tables at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small synthetic tables full of edge cases that are rare in real data."""
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
