"""Tests for data quality checks against hand-computed results. The invalid rows and files are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta

from tests.support import (
    assert_rows,
    day,
    edition,
    make_player_line,
    make_rows_with_ids,
    make_report,
)

MATCH_FILE = (
    "\N{BYTE ORDER MARK}Kick-Off,STAGE,MatchID,match_id\r\n"
    '2020-02-29 23:59:59,"Final, ""A""",7,x\r\n'
    "\n"
    '"", ,,\n'
    'x,a"b\n'
    "1,2,3\n"
    "2021-02-29 10:00:00,a,2.0,\n"
    ",a,9223372036854775808,\n"
    ",a, 1,"
)
FILES = make_rows_with_ids(
    "csv_files", [("match_results", MATCH_FILE), ("venues", 'a\n"')]
)


def test_valid_csv_lines_are_ingested_by_header_name(run):
    ingested_df = run("land_csv_deliveries", csv_files=FILES).select(
        "line_no", "match_id", "stage", "kickoff", "stadium"
    )
    assert_rows(
        ingested_df,
        [
            (2, 7, 'Final, "A"', datetime(2020, 2, 29, 23, 59, 59), None),
            (4, None, " ", None, None),
        ],
    )


def test_quarantine_reports_first_error_and_leftmost_invalid_column(run):
    errors = [
        (5, "bad_quotes", None, 'x,a"b'),
        (6, "field_count", None, "1,2,3"),
        (7, "bad_value", "kickoff", "2021-02-29 10:00:00,a,2.0,"),
        (8, "bad_value", "match_id", ",a,9223372036854775808,"),
        (9, "bad_value", "match_id", ",a, 1,"),
    ]
    expected = [(1, line_no, "match_results", *error) for line_no, *error in errors]
    assert_rows(run("csv_quarantine", csv_files=FILES), expected)


def test_infers_first_type_compatible_with_all_valid_values(run):
    csv_text = (
        "\N{BYTE ORDER MARK}a,b,c,d,e,f\n"
        "-2147483648,2147483648,81.300,81.300,2020-01-01 00:00:00,\n"
        '"1",1,9223372036854775808,1.204.377,,""\n'
        "x,x\n"
    )
    types = [
        ("int", 2),
        ("bigint", 2),
        ("double", 2),
        ("string", 2),
        ("timestamp", 1),
        ("string", 0),
    ]
    expected = [
        (1, position, name, *type_info)
        for position, (name, type_info) in enumerate(zip("abcdef", types), start=1)
    ]
    files = make_rows_with_ids("csv_files", [("venues", csv_text), ("editions", "\n1")])
    assert_rows(run("csv_infer_types", csv_files=files), expected)


def test_header_check_returns_first_applicable_status(run):
    header_suffix = "Runners-Up,third,fourth,goals_scored,qualified_teams,matches_played,attendance\r\n"
    headers = [
        f"Competition ID,edition_year,country,winner,{header_suffix}",
        f"competition_id,edition_year,winner,country,{header_suffix}",
        f"competition_id,edition_year,country,winner,COUNTRY,{header_suffix}",
        f"country,edition_year,notes,{header_suffix}",
    ]
    files = [
        *(("editions", header) for header in headers),
        ("player_lines", "\nmatch_id"),
        ("venues", ""),
    ]
    all_missing = "match_id,team_initials,player_name,event_codes,line_up,shirt_number,player_position,coach_name"
    expected = [
        (1, "editions", "", 0, False, "ok"),
        (2, "editions", "", 0, True, "reordered"),
        (3, "editions", "", 1, False, "extra"),
        (4, "editions", "competition_id,winner", 1, True, "missing"),
        (5, "player_lines", all_missing, 0, False, "empty"),
    ]
    assert_rows(
        run("csv_header_check", csv_files=make_rows_with_ids("csv_files", files)),
        expected,
    )


def test_match_validation_returns_first_applicable_verdict(run):
    reports = [
        {},
        make_report(1, "A", "A", -1, 0, edition_year=1999),
        make_report(2, "A", "A", -1, 0, away_team_name=None),
        make_report(3, "A", "A", -1, 0),
        make_report(4, "A", "a", -1, 0, stage=None),
        make_report(5, "A", "B", 0, None),
        make_report(6, "A", "B", 0, 0, stage=None),
        *[make_report(7, "A", "", 0, 0)] * 2,
    ]
    single_report_rows = [
        (1, verdict, 1, 1)
        for verdict in ("no_edition", "no_team", "same_team", "unknown_stage")
    ]
    expected = [
        (None, "no_id", 1, 0),
        *single_report_rows,
        (1, "bad_score", 2, 2),
        (1, "valid", 2, 1),
    ]
    assert_rows(
        run("match_validation", editions=[edition(1, 2000)], match_results=reports),
        expected,
    )


def test_match_conflicts_flags_null_mismatches_and_ignores_exact_duplicates(run):
    reports = [
        *[make_report(1, "A", "B", 1, 0), make_report(3, "A", "B", None, 0)] * 2,
        make_report(1, "A", "B", 1, None, stage="Group a"),
        make_report(2, "A", "B", 1, 0),
        make_report(2, "A", "B", 1, 0, received_at=None),
    ]
    expected = [(1, 3, 2, "stage,away_team_goals", True, day(1), day(1))]
    expected.append((2, 2, 2, "received_at", False, day(2), day(2)))
    assert_rows(run("match_conflicts", match_results=reports), expected)


def test_stage_label_coverage_returns_first_matching_rule_or_null(run):
    rules = make_rows_with_ids(
        "stage_rules", [("prefix", "Final", 8), ("contains", "round", 1)]
    )
    labels = [
        ("Final round", 1),
        ("Final round", 2),
        ("final round", None),
        ("Friendly", 1),
        (None, 1),
    ]
    reports = [
        make_report(1, "A", "B", 0, 0, stage=stage, competition_id=competition)
        for stage, competition in labels
    ]
    expected = [
        ("Final round", 1, 8, 2, 2),
        ("final round", 2, 1, 1, 0),
        ("Friendly", None, None, 1, 1),
    ]
    result_df = run(
        "stage_label_coverage", match_results=reports * 2, stage_rules=rules[::-1]
    )
    assert_rows(result_df, [*expected, (None, None, None, 1, 1)])


def test_detects_unmatched_player_lines_and_match_sides(run):
    reports = [make_report(1, "A", "B", 0, 0), make_report(2, None, None, 0, 0)]
    sides = [(1, "A"), (1, "b"), (1, "b"), (2, None), (3, "A"), (None, "A")]
    expected = [
        (1, "B", "no_lines", 0),
        (1, "b", "unknown_team", 2),
        (2, None, "unknown_team", 1),
    ]
    result_df = run(
        "unmatched_sides",
        match_results=reports,
        player_lines=[make_player_line(*side, "X") for side in sides],
    )
    assert_rows(result_df, [*expected, (3, "A", "unknown_match", 1)])


def test_reconciles_score_with_goal_events_and_opponent_own_goals(run):
    reports = [
        make_report(1, "A", "B", 2, 1),
        make_report(2, "A", "B", 1, 1),
        make_report(3, "A", "B", 5, 5),
    ]
    lines = [
        *[make_player_line(1, "A", None, "G1' G1'")] * 2,
        make_player_line(1, "B", "X", "OG2' g3'"),
        make_player_line(2, "A", "X", "P1' OG4'"),
        make_player_line(2, "A", "X", "P1' Y2'"),
    ]
    expected = [(1, "B", 1, 0, 0, 1), (2, "A", 1, 2, 0, -1)]
    assert_rows(
        run("goal_reconciliation", match_results=reports, player_lines=lines), expected
    )


def test_reconciles_edition_totals_excluding_preliminary_rounds(run):
    reports = [
        make_report(1, "A", "B", 2, None, stage=None),
        make_report(2, "A", None, 1, 1, stage="preliminary"),
    ]
    reports += [
        make_report(3, "C", "D", 9, 9, stage="Preliminary round"),
        make_report(1, "A", "E", 7, 7, received_at=day(0)),
    ]
    editions = [
        edition(1, 2000, matches_played=2, goals_scored=4, qualified_teams=2),
        edition(1, 2004, matches_played=0),
        edition(1, 2008, goals_scored=1),
    ]
    expected = [
        (1, 2000, 2, 2, 4, 4, 2, 2, "ok"),
        (1, 2004, 0, 0, None, 0, None, 0, "incomplete"),
        (1, 2008, None, 0, 1, 0, None, 0, "differs"),
    ]
    assert_rows(
        run("edition_reconciliation", editions=editions, match_results=reports),
        expected,
    )


def test_duplicate_fixtures_groups_consecutive_kickoffs_less_than_a_day_apart(run):
    just_under_one_day = timedelta(days=1, microseconds=-1)
    reports = [
        make_report(3, "A", "B", 1, None, kickoff=day(0.5) - just_under_one_day),
        make_report(2, "B", "A", None, 1, kickoff=day(0.5), edition_year=1999),
        make_report(4, "A", "B", 1, None, kickoff=day(1.25)),
        make_report(5, "A", "B", 0, 0, kickoff=day(2.25)),
        make_report(6, "A", "B", 0, 0, kickoff=day(2)),
        make_report(7, "A", "B", 0, 0, kickoff=day(2), competition_id=2),
    ]
    upserted_report = make_report(1, "A", "B", 0, None, kickoff=day(2.25))
    changes = [
        {"change_id": 1, "change_kind": "delete", "changed_at": day(9), "match_id": 6},
        {
            "change_id": 2,
            "change_kind": "upsert",
            "changed_at": day(9),
            **upserted_report,
        },
    ]
    result_df = run(
        "duplicate_fixtures", match_results=reports, match_corrections=changes
    )
    expected = [
        (2, 2, 3, False),
        (3, 2, 3, False),
        (4, 2, 3, False),
        (1, 1, 2, True),
        (5, 1, 2, True),
    ]
    assert_rows(result_df.drop("competition_id", "kickoff"), expected)
