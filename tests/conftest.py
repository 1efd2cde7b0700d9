"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from tests import made_up
from tests.support import local_session, session_setting


def sample_folder(name: str) -> str:
    """Return the path of the named sample folder under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory, small_folder) -> str:
    """Synthetic tables with edge-case values, duplicates, ties and hot keys; no test user list."""
    folder = tmp_path_factory.mktemp("awkward")
    return made_up.write_warehouse(
        folder, made_up.make_edge_case_tables(), settings_from=small_folder
    )


@pytest.fixture(scope="session")
def unlabelled_folder(tmp_path_factory, small_folder) -> str:
    """The edge-case tables filtered to the test cohort."""
    tables = {
        name: [row for row in rows if row["cohort"] == "test"]
        for name, rows in made_up.make_edge_case_tables().items()
    }
    folder = tmp_path_factory.mktemp("unlabelled")
    return made_up.write_warehouse(folder, tables, settings_from=small_folder)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would hide partition boundary bugs on small data."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture
def no_auto_broadcast(spark):
    """Disable automatic broadcast joins so small tables get the same join plans as large ones."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
