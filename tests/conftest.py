"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack

import pytest

from seatwright.session import build_session
from tests.country import SMALL_COUNTRY, EdgeCaseCountry, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    with ExitStack() as stack:

        def override_conf(key, value):
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)

        yield override_conf


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables():
    return EdgeCaseCountry(seed=2).tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def country(spark, tmp_path_factory):
    """Return a factory that writes ``SMALL_COUNTRY``, with table overrides, to a new directory."""
    return lambda **overrides: write_tables(
        tmp_path_factory.mktemp("data"), **SMALL_COUNTRY | overrides
    )


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")
