"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from orderflow.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import STRESS_SETTINGS, settings, write_folder

pytest.register_assert_rewrite("tests.support.checks")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def strained(spark):
    """Yield the session configured to simulate large inputs, in a time zone with daylight saving."""
    with settings(spark, STRESS_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data):
    return str(data / "sf0.001")


@pytest.fixture(scope="session")
def small(data):
    return str(data / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_folder(
        tmp_path_factory.mktemp("awkward"), files=3, **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
