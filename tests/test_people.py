"""Tests for player entity resolution against known identities. All names are synthetic."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest

from scoreline import sql
from scoreline.names import people, queries
from tests.support import (
    assert_rows,
    make_archive_df,
    make_player_line,
    query,
    make_report,
    make_rulebook,
)

TEAM_NAMES = {
    "ALB": "Alba",
    "ALN": "Alba",
    "BFR": "Boria FR",
    "BOR": "Boria",
    "CEL": "Celia",
}

# Each person's appearances: team initials, spelling, shirt number and year. Every appearance has one goal.
PERSONS = {
    "many spellings": [
        ("ALB", "Jan KOVAR", 9, 1990),
        ("ALB", "J. KOVAR", 9, 1990),
        ("ALB", "J.KOVAR", 9, 1994),
        ("ALB", "KOVAR", 9, 1994),
        ("alb", "KOVAR ", 9, 1994),
    ],
    "namesake in the same squad": [
        ("ALB", "Petr KOVAR", 4, 1990),
        ("ALB", "KOVAR", 4, 1994),
    ],
    "namesake with the same initial": [
        ("ALB", "Josef KOVAR", 2, 1994),
        ("ALB", "J. KOVAR", 2, 1994),
    ],
    "namesake in another team": [("CEL", "Jan KOVAR", 9, 1990)],
    "namesake a generation later": [("CEL", "J. KOVAR", 9, 2022)],
    "garbled": [
        ("ALB", "MÖRIĆ", 7, 1990),
        ("ALB", "M�RI?", 7, 1990),
        ("ALB", "MORIC", 0, 1994),
    ],
    "team changes its initials": [("ALB", "ZORN", 5, 1994), ("ALN", "ZORN", 5, 1998)],
    "state is succeeded": [("BFR", "Uwe LANDT", 11, 1990), ("BOR", "LANDT", 11, 1994)],
    "written out in full once": [
        ("CEL", "M. SELD", 6, 1990),
        ("CEL", "Ivo Tam Lenz Marek SELD", 6, 1990),
    ],
    "many given names of one's own": [("CEL", "Ana Bo Cy Di SELD", 12, 1990)],
    "mistyped": [("CEL", "GURLIMO", 11, 1990), ("CEL", "GURLIM", 11, 1994)],
    "one letter away under another shirt": [("CEL", "GURLIMA", 13, 1990)],
    "short given name": [("ALB", "Jo BERG", 14, 1990)],
    "another short given name": [("ALB", "Ji BERG", 15, 1990)],
    "short name that is no initial": [("ALB", "Ed LUND", 17, 1990)],
    "longer name with that initial": [("ALB", "Erik LUND", 18, 1990)],
    "abbreviated to two letters": [
        ("ALB", "Th. MOOR", 19, 1990),
        ("ALB", "Theo MOOR", 19, 1994),
    ],
    "changes shirt": [("CEL", "VESK", 14, 1990), ("CEL", "VESK", 8, 1994)],
    "told apart by shirt alone": [("BOR", "DORN", 3, 1994), ("BOR", "DORN", 3, 1998)],
    "the other shirt": [("BOR", "DORN", 16, 1994)],
    "nickname from a rule": [
        ("BOR", "TIKO", 10, 1994),
        ("BOR", "Tiberius KOLM", 10, 1998),
    ],
}


@pytest.fixture(scope="module")
def linked(spark):
    reports, lines = [], []
    for match_id, (team, name, shirt, year) in enumerate(
        row for rows in PERSONS.values() for row in rows
    ):
        overrides = {
            "home_team_name": TEAM_NAMES[team.upper()],
            "edition_year": year,
            "kickoff": datetime(year, 6, 1),
        }
        reports.append(make_report(match_id, team.upper(), "FOE", 1, 0, **overrides))
        lines += [make_player_line(match_id, team, name, "G5'", shirt_number=shirt)] * 2
    lines += [
        {},
        make_player_line(None, "ALB", "KOVAR", "G5'"),
        make_player_line(0, "ALB", None, "G5'"),
    ]
    rules = make_rulebook(
        spark,
        ("successor", "prefix", "Boria", None, "Boria"),
        ("player", "exact", "TIKO", None, "Tiberius KOLM"),
    )
    return people.link_people(
        make_archive_df(spark, "player_lines", lines),
        make_archive_df(spark, "match_results", reports),
        rules,
    )


def test_attributes_goals_to_correct_person(linked):
    goals_by_person = defaultdict(list)
    for row in linked.collect():
        goals_by_person[row.person_id] += [
            (row.team_initials, row.player_name)
        ] * row.goals
    assert sorted(map(sorted, goals_by_person.values())) == sorted(
        sorted(row[:2] for row in rows) for rows in PERSONS.values()
    )


def test_ranking_aggregates_careers_with_canonical_name_and_latest_team_name(linked):
    ranking_df = people.rank_scorers(linked).filter(
        "ranking <= 2 OR person_name LIKE '%LANDT'"
    )
    expected = [
        ("Jan KOVAR", "Alba", 1990, 1994, 5, 5, 0, 1),
        ("MÖRIĆ", "Alba", 1990, 1994, 3, 3, 0, 2),
        ("Uwe LANDT", "Boria", 1990, 1994, 2, 2, 0, 3),
    ]
    assert_rows(ranking_df.drop("person_id"), expected)


def test_typo_without_shirt_number_is_linked_by_spelling(spark):
    appearances = [
        ("D. VRIMGLOUN", 26),
        ("D. VRIMGLOUN", 26),
        ("D. VRIMGLOU", 26),
        ("D. VRIMGLOU", 0),
        ("VRIMGLOUN", 0),
    ]
    lines = [
        make_player_line(match_id, "ALB", name, "G5'", shirt_number=shirt)
        for match_id, (name, shirt) in enumerate(appearances)
    ]
    linked_df = people.link_people(
        make_archive_df(spark, "player_lines", lines),
        make_archive_df(spark, "match_results", []),
        make_rulebook(spark),
    )
    assert_rows(
        people.rank_scorers(linked_df).select("person_name", "total_goals"),
        [("D. VRIMGLOUN", 5)],
    )


@pytest.mark.parametrize("archive", ["hostile_archive", "empty_archive"])
def test_linking_preserves_goal_counts(request, spark, archive):
    root = request.getfixturevalue(archive)
    goals_sql = "SELECT team_initials, player_name, count(*) FROM ${event_tokens} WHERE is_goal AND player_name NOT NULL"
    linked_df = queries.link_players_across_teams(spark, root).filter("goals > 0")
    expected = query(root, sql.expand_references(f"{goals_sql} GROUP BY ALL"))
    assert_rows(
        linked_df.groupBy("team_initials", "player_name").sum("goals"), expected
    )


@pytest.mark.parametrize("archive", ["hostile_archive", "empty_archive"])
def test_ranking_has_unique_person_ids_and_preserves_goal_total(
    request, spark, archive
):
    root = request.getfixturevalue(archive)
    scorers = queries.alltime_person_scorers(spark, root).collect()
    goals = query(
        root,
        sql.expand_references(
            "SELECT token FROM ${event_tokens} WHERE is_goal AND player_name NOT NULL"
        ),
    )
    assert len({row.person_id for row in scorers}) == len(scorers)
    assert sum(row.total_goals for row in scorers) == len(goals)
