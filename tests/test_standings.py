"""Tests for published and repaired match results, related quality checks, and standings invariants."""

from __future__ import annotations

import pytest

from scoreline.plans import standings
from scoreline.quality import reconciliation, validation
from scoreline.sources.archive import Archive
from scoreline.sources.schemas import PLACING_COLUMNS
from tests.support import assert_rows, day, make_archive_df, make_report, make_rulebook

KNOCKOUT_MATCHES = [
    make_report(
        1,
        "ALB",
        "NEW BOR",
        1,
        1,
        stage="Round of 16",
        win_conditions="New Bor win on penalties (3 - 4) ",
    ),
    make_report(2, "CEL", "DOR", 2, 0, stage="Round of 16", win_conditions=None),
    make_report(
        3, "EST", "FIN", 2, 1, stage="Round of 16", win_conditions="Win on golden goal"
    ),
    make_report(4, "GOR", "HAL", None, 1, stage="Round of 16"),
    make_report(
        5,
        "IST",
        "JUT",
        0,
        0,
        stage="Round of 16",
        win_conditions="Jut win on penalties (3 - 4) ",
    ),
]


@pytest.mark.parametrize(
    "repaired, winners", [(False, ["JUT"]), (True, ["NEW BOR", "CEL", "EST", "JUT"])]
)
def test_repaired_standings_include_winners_missed_by_first_word_matching(
    spark, repaired, winners
):
    matches_df = make_archive_df(spark, "match_results", KNOCKOUT_MATCHES)
    editions_df = make_archive_df(spark, "editions", [])
    standings_df = standings.team_standings(
        matches_df, editions_df, make_rulebook(spark), repaired=repaired
    )
    assert_rows(
        standings_df.filter("w = 1").select("team_initials"),
        [(team,) for team in winners],
    )


def test_deduplication_keeps_reports_differing_only_in_metadata(spark):
    overrides = [
        {},
        {"round_id": 7},
        {"attendance": 7},
        {"stadium": ""},
        {"kickoff": None},
        {"received_at": None},
    ]
    versions = [
        make_report(1, "ALB", "BOR", 2, 0, **override)
        for override in [*overrides, {"received_at": day(2)}]
    ]
    matches_df = make_archive_df(spark, "match_results", versions * 2)
    editions_df = make_archive_df(spark, "editions", [])
    standings_df = standings.team_standings(
        matches_df, editions_df, make_rulebook(spark)
    )
    assert_rows(
        standings_df.select("team_initials", "w", "l", "team_goals"),
        [("ALB", 7, 0, 14), ("BOR", 0, 7, 0)],
    )


def test_reports_cause_of_each_misclassified_result(spark):
    misclassified_df = validation.misjudged_sides(
        make_archive_df(spark, "match_results", KNOCKOUT_MATCHES), make_rulebook(spark)
    )
    expected = [
        ("NEW BOR", "L", "W", "name_of_several_words"),
        ("CEL", "L", "W", "missing_text"),
        ("EST", "L", "W", "no_winner_named"),
        ("GOR", "L", None, "incomplete_score"),
        ("HAL", "L", None, "incomplete_score"),
    ]
    assert_rows(
        misclassified_df.select(
            "team_initials", "published_result", "repaired_result", "cause"
        ),
        expected,
    )


def test_reconciles_stated_placings_with_deciding_matches(spark):
    placings_by_year = {
        2000: ["Alb", " BOR", "Cel", None],
        2004: ["Alb", "Bor", "Cel", "Dor"],
    }
    editions = [
        {
            "competition_id": 1,
            "edition_year": year,
            **dict(zip(PLACING_COLUMNS, placings_by_year[year])),
        }
        for year in placings_by_year
    ]
    matches = [
        make_report(
            1,
            "BOR",
            "ALB",
            1,
            1,
            stage="Final",
            win_conditions="Alb win on penalties (2 - 4) ",
        ),
        make_report(2, "CEL", "DOR", 0, 1, stage="Third place"),
        make_report(3, "ALB", "BOR", 1, 0, stage="Final", edition_year=2004),
        make_report(4, "ALB", "CEL", 1, 0, stage="Final", edition_year=2004),
        make_report(5, "CEL", "DOR", 0, 0, stage="Third place", edition_year=2004),
    ]
    result_df = reconciliation.reconcile_placings(
        make_archive_df(spark, "editions", editions),
        make_archive_df(spark, "match_results", matches),
        make_rulebook(spark),
    )
    statuses = [
        row.status
        for row in sorted(result_df.select("edition_year", "place", "status").collect())
    ]
    assert statuses == [
        "ok",
        "spelling",
        "differs",
        "not_stated",
        "ok",
        "contested",
        "not_decided",
        "not_decided",
    ]


def test_standings_count_each_side_and_goal_exactly_once(spark, hostile_archive):
    archive = Archive(spark, hostile_archive)
    distinct_reports = {
        row for row in archive.matches.collect() if row.match_id is not None
    }
    total_goals = sum(
        (row.home_team_goals or 0) + (row.away_team_goals or 0)
        for row in distinct_reports
    )
    standings_df = standings.team_standings(
        archive.matches, archive.editions, archive.rules
    )
    assert standings_df.selectExpr("sum(w + d + l)", "sum(team_goals)").first() == (
        2 * len(distinct_reports),
        total_goals,
    )


def test_corrected_standings_balance_wins_and_losses_per_edition(
    spark, hostile_archive
):
    archive = Archive(spark, hostile_archive)
    standings_df = standings.corrected_standings(archive.matches, archive.rules)
    totals = (
        standings_df.groupBy("competition_id", "edition_year")
        .sum("w", "l", "wt", "lt")
        .collect()
    )
    assert totals and all(
        wins == losses and wt == lt for _, _, wins, losses, wt, lt in totals
    )
