"""Shared pytest fixtures for the Spark session and test extracts."""

from __future__ import annotations

import os

import pytest

from matricula.catalog import get_all_queries
from matricula.session import start_session
from matricula.sources import Extracts, Warehouse
from tests.building import parse_rows
from tests.messy_records import generate_messy_records, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Folder of realistic extracts covering about 8,000 students."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    """Folder of small extracts with nulls, duplicates, ties and misspelled codes."""
    return write_extracts(
        tmp_path_factory.mktemp("messy"), generate_messy_records(seed=7)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Folder of empty extracts."""
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample(spark, sample_folder):
    return Extracts(spark, sample_folder)


@pytest.fixture(scope="session")
def messy(spark, messy_folder):
    return Extracts(spark, messy_folder)


@pytest.fixture
def run_query(spark, tmp_path):
    """Return a function that runs a catalog query on the given rows; omitted extracts are empty."""

    def run(name, tables):
        records = {table: parse_rows(table, rows) for table, rows in tables.items()}
        return get_all_queries()[name](spark, write_extracts(tmp_path, records))

    return run


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, and restore it after the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
