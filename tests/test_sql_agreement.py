"""Tests that every query with a reference SQL statement returns exactly the same columns, types and rows.

Each query runs against the sample archive, an archive full of edge cases, and empty tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from scoreline import sql
from scoreline.catalog import all_queries
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_sql

QUERIES = all_queries()
SQL_QUERY_NAMES = [name for name in QUERIES if name in sql.FILES]

SPARK_CONF_BY_ARCHIVE = {
    "sample_archive": {},
    "hostile_archive": {
        **CLUSTER_LIKE_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_archive": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single query on small data leaves most cores idle."""

    def compare_with_sql(name: str, root: str, spark_conf: dict[str, str]) -> int:
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return assert_matches_sql(
            QUERIES[name](session, root), root, sql.load_statement(name)
        )

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (archive, name): pool.submit(
            compare_with_sql,
            name,
            request.getfixturevalue(archive),
            SPARK_CONF_BY_ARCHIVE[archive],
        )
        for archive, name in (
            (case["archive"], case["name"]) for case in selected_cases
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", SPARK_CONF_BY_ARCHIVE)
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(comparisons, archive, name):
    n_rows = comparisons[archive, name].result()
    assert n_rows > 0 or archive == "empty_archive"
