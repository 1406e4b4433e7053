"""Tests that approximate aggregates stay within tolerance of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from scoreline import sql
from scoreline.reports import queries
from scoreline.reports.estimates import QUANTILES
from tests.support import query


@pytest.fixture(params=["large_archive", "hostile_archive", "empty_archive"])
def root(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_player_counts_are_within_five_percent(spark, root):
    exact_sql = """SELECT 2 - grouping(competition_id) - grouping(edition_year), competition_id, edition_year,
            count(DISTINCT (team_initials, player_name))
        FROM ${squad_members} GROUP BY ROLLUP (competition_id, edition_year) HAVING count(*) > 0"""
    expected = {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2)
        for row in query(root, sql.expand_references(exact_sql))
    }
    assert {
        row[:3]: row[3]
        for row in queries.approx_distinct_players(spark, root).collect()
    } == expected


def test_attendance_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, root
):
    exact_sql = """SELECT grouping(competition_id) = 1, competition_id, list(attendance ORDER BY attendance)
        FROM ${clean_matches} WHERE attendance > 0 GROUP BY ROLLUP (competition_id) HAVING count(*) > 0"""
    groups = {row[:2]: row[2] for row in query(root, sql.expand_references(exact_sql))}
    actual = {
        row[:2]: row
        for row in queries.approx_attendance_quantiles(spark, root).collect()
    }

    assert actual.keys() == groups.keys()
    for group, attendances in groups.items():
        n = len(attendances)
        tolerance = 0.01 * len(attendances) + 1
        assert actual[group].n_matches == n
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(attendances, actual[group][name]) + 1
            max_rank = bisect_right(attendances, actual[group][name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )
