import os
from pathlib import Path

import pytest

from tabloop.operators.joins import BROADCAST_THRESHOLD_CONF
from tests.odd_tables import write_edge_case_tables
from tests.support import connect_duckdb, setting, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    return connect_duckdb(odd_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins and partition coalescing to simulate data large enough that every join shuffles."""
    with (
        setting(spark, BROADCAST_THRESHOLD_CONF, "-1"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield
