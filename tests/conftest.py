"""Shared fixtures. TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 data sets."""

import os

import pytest

from tallyhouse.session import start_session
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse
from tests.support.awkward import write_edge_case_data


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to expose accidental timestamp shifts.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small_data(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module", params=["awkward_data", "small_data"])
def data_dir(request):
    """Parametrize end-to-end query tests over the edge-case and small datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def staging(spark, tmp_path):
    return Staging(spark, tmp_path / "staging")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")
