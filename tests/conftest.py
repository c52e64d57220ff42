"""Shared fixtures for the Spark session, datasets and namespaces."""

import os
from pathlib import Path

import pytest

from fleetlens.session import build_session, session_settings
from fleetlens.sources.namespace import Namespace
from tests.awkward_fleet import make_edge_case_tables
from tests.building import write_dataset
from tests.running import STRESS_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def strained(spark):
    """Apply stress settings so small inputs exercise the code paths meant for very large data."""
    with session_settings(spark, STRESS_SETTINGS):
        yield


@pytest.fixture
def namespace(spark) -> Namespace:
    return Namespace.temporary(spark)


@pytest.fixture(scope="session")
def sample_dataset() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dataset() -> str:
    """Return the path to a dataset large enough for meaningful model and sketch accuracy tests."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
