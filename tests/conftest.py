"""Shared fixtures for the Spark session and the sample and edge-case input tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from parlane.session import build_session
from parlane.sinks.deliveries import Deliveries
from parlane.sinks.warehouse import Warehouse
from tests import builders
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving, to expose any reliance on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def calendar(spark):
    return builders.create_df(spark, "trading_calendar", builders.calendar_rows())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def deliveries(warehouse) -> Deliveries:
    return Deliveries(warehouse)


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
