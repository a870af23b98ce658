"""Shared fixtures: the Spark session, the sample tables and small generated edge-case tables."""

import os

import pytest

from headway.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with a fractional-hour UTC offset, since results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def tables_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def at(tmp_path):
    """Return a function that maps names to paths in the test's temporary directory."""
    return lambda *names: [str(tmp_path / name) for name in names]
