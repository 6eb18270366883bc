"""Shared pytest fixtures for the Spark session and data directories."""

from __future__ import annotations

import pytest

from tests import odd_inputs
from tests.support import (
    LARGE_TABLE_CONF,
    get_fixture_tables_dir,
    settings,
    write_inputs,
)
from wardlight.session import get_session
from wardlight.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving time; results must not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.log.level": "ERROR",
    }
    session = get_session("local[*]", overrides)
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_inputs.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["given", "odd", "empty"])
def data_dir(request, odd_data, empty_data):
    """Parametrize a test over the fixture, edge-case and empty input datasets."""
    return {
        "given": get_fixture_tables_dir("sf0.01"),
        "odd": odd_data,
        "empty": empty_data,
    }[request.param]
