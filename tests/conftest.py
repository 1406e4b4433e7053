"""Shared fixtures: a local Spark session and test archives."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from scoreline.catalog import all_queries
from scoreline.session import build_session
from scoreline.sources.default_rules import STAGE_RULES
from tests import hostile
from tests.support import CLUSTER_LIKE_SETTINGS, make_rows_with_ids, write_archive


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Allow test sessions to share compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("scoreline-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session options for the duration of one test."""
    original_values = {}

    def set_options(options):
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    configure(CLUSTER_LIKE_SETTINGS)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a query on an archive containing only the given rows, using the built-in stage rules by default."""

    def run_query(name: str, **tables):
        tables.setdefault("stage_rules", make_rows_with_ids("stage_rules", STAGE_RULES))
        return all_queries()[name](
            spark, write_archive(tmp_path_factory.mktemp("archive"), **tables)
        )

    return run_query


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_archive(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def hostile_archive(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("hostile"), **hostile.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))
