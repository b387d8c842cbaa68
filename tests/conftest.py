"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from starsift import TableStore, build_session
from starsift.session import temporary_settings
from tests import awkward
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "starsift-tests",
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.warehouse.dir": tmp_path_factory.mktemp("warehouse"),
            "spark.ui.showConsoleProgress": False,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_folders():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_folder(data_folders):
    return str(data_folders / "sf0.001")


@pytest.fixture(scope="session")
def typical_folder(data_folders):
    return str(data_folders / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def barren_folder(tmp_path_factory):
    """Write a dataset with test reviews, single-class training data and all other tables empty."""
    tables = awkward.tables()
    populated_tables = {
        "review_train": [row for row in tables["review_train"] if row[1] == 4],
        "review_test": tables["review_test"],
    }
    return write_data_folder(tmp_path_factory.mktemp("barren"), populated_tables)
