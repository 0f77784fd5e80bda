from __future__ import annotations

import os

import pytest

from rostermark.plans.warehouse import Warehouse
from rostermark.session import create_session_builder
from rostermark.sources.inputs import Inputs
from rostermark.sources.schemas import INPUTS
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        create_session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset and DST to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small(spark) -> Inputs:
    """Sample tables at the smallest scale factor."""
    return Inputs(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.fixture(scope="session")
def medium(spark) -> Inputs:
    """Sample tables with enough job postings for model training."""
    return Inputs(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Inputs:
    """Small tables in which most values are edge cases."""
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Inputs:
    return write_tables(
        spark, tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUTS}
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
