"""Tests for team, match and edition reports against hand-calculated results."""

from __future__ import annotations

from tests.support import (
    assert_rows,
    day,
    edition,
    make_player_line,
    make_rows_with_ids,
    make_report,
)


def test_group_tables_assign_same_rank_only_on_full_ties(run):
    reports = [
        *[make_report(1, "A", "C", 2, 1)] * 2,
        make_report(2, "B", "D", 1, 0),
        make_report(3, "E", "F", 0, 0),
        make_report(3, "E", "F", 0, 0, attendance=5),
        make_report(4, "A", "B", 0, 1, edition_year=None),
        make_report(5, "A", "B", 9, 0, stage="group A"),
        make_report(6, "A", "B", None, 0),
    ]
    standings = [
        ("A", 1, 1, 0, 0, 2, 1, 3, 1),
        ("B", 1, 1, 0, 0, 1, 0, 3, 2),
        ("E", 2, 0, 2, 0, 0, 0, 2, 3),
        ("F", 2, 0, 2, 0, 0, 0, 2, 3),
        ("C", 1, 0, 0, 1, 1, 2, 0, 5),
        ("D", 1, 0, 0, 1, 0, 1, 0, 6),
    ]
    null_year_rows = [
        (1, None, "Group A", "B", 1, 1, 0, 0, 1, 0, 3, 1),
        (1, None, "Group A", "A", 1, 0, 0, 1, 0, 1, 0, 2),
    ]
    assert_rows(
        run("group_tables", match_results=reports),
        [(1, 2000, "Group A", *row) for row in standings] + null_year_rows,
    )


def test_alltime_table_cleans_names_then_merges_successors_and_uses_dense_rank(run):
    rules = [
        ("successor", "prefix", "East", None, "Alb"),
        ("team", "exact", "Eal", None, "East Alb"),
    ]
    reports = [
        make_report(1, "ALB", "BOR", 1, 0),
        make_report(2, "EAL", "CEL", 3, 2, edition_year=None),
        make_report(3, "ALB", "DUN", 4, 0, edition_year=2004, away_team_name=None),
    ]
    expected = [
        (1, "Alb", 2, 3, 0, 0, 8, 2, 9, 1),
        (1, "Bor", 1, 0, 0, 1, 0, 1, 0, 2),
        (1, "Cel", 0, 0, 0, 1, 2, 3, 0, 2),
        (1, None, 1, 0, 0, 1, 0, 4, 0, 3),
    ]
    result_df = run(
        "alltime_team_table",
        match_results=reports,
        name_rules=make_rows_with_ids("name_rules", rules),
    )
    assert_rows(result_df, expected)


def test_head_to_head_ignores_home_away_order_and_tiebreaks(run):
    reports = [
        make_report(1, "B", "A", 2, 0),
        make_report(2, "A", "B", 1, 1, win_conditions="A win on penalties (4 - 3) "),
        make_report(3, "a", "B", 0, 3, kickoff=None),
        make_report(4, "A", "A", 1, 0),
    ]
    expected = [
        ("A", "B", 2, 0, 1, 1, 1, 3, day(2)),
        ("B", "a", 1, 1, 0, 0, 3, 0, None),
    ]
    assert_rows(run("head_to_head", match_results=reports), expected)


def test_coach_records_use_most_frequent_coach_and_break_ties_by_name(run):
    reports = [
        make_report(1, "A", "B", 1, 0),
        make_report(2, "A", "C", 0, 0, edition_year=None),
    ]
    coaches_by_side = {
        (1, "A"): ["Uhl", "Uhl", "Abt", None, None, None],
        (2, "A"): ["Zed", "Uhl"],
        (2, "C"): ["Uhl"],
    }
    lines = [
        make_player_line(*side, "X", coach_name=coach)
        for side, coaches in coaches_by_side.items()
        for coach in coaches
    ]
    expected = [
        ("A", "Uhl", 1, 1, 0, 2000, 2000, 0.5),
        ("C", "Uhl", 0, 1, 0, None, None, 0.0),
    ]
    assert_rows(
        run(
            "coach_records",
            match_results=reports,
            player_lines=[*lines, make_player_line(1, "B", "X")],
        ),
        expected,
    )


def test_shootout_records_assign_higher_score_to_named_winner(run):
    conditions = [
        "B win on penalties (3 - 10) at dusk",
        "A win on penalties (4 - 2)",
        "A win on penalties (100 - 2)",
    ]
    reports = [
        make_report(match_id, "A", "B", None, None, win_conditions=text)
        for match_id, text in enumerate(conditions)
    ]
    reports += [
        make_report(8, "A", "C", 0, 0, away_team_name="A", win_conditions=conditions[1])
    ]
    reports += [make_report(9, "A", "B", 0, 0, win_conditions=conditions[1].lower())]
    assert_rows(
        run("shootout_records", match_results=reports),
        [("A", 1, 1, 7, 12), ("B", 1, 1, 12, 7)],
    )


def test_match_sequence_orders_by_earliest_kickoff_with_nulls_first(run):
    kickoffs = [
        (5, day(1)),
        (4, day(9)),
        (4, day(1)),
        (4, None),
        (7, None),
        (1, day(2)),
        (None, day(0)),
    ]
    reports = [
        {"match_id": match_id, "kickoff": kickoff} for match_id, kickoff in kickoffs
    ]
    expected = [(7, None, 1), (4, day(1), 2), (5, day(1), 3), (1, day(2), 4)]
    assert_rows(run("match_sequence", match_results=reports), expected)


def test_team_form_window_covers_previous_five_matches_and_excludes_current(run):
    scores = [(4, 0), (1, 1), (0, 1), (2, 0), (0, 0), (1, 0), (0, 9)]
    reports = [
        make_report(match_id, "A", "B", *score, kickoff=day(0))
        for match_id, score in enumerate(scores, start=1)
    ]
    reports += [
        make_report(1, "A", "B", 0, 7, received_at=None),
        make_report(0, "A", "B", 1, 0),
        make_report(0, "A", "B", 0, 1),
    ]
    prior_stats = [
        (0, 0, 0, 0),
        (1, 3, 3, 4),
        (2, 4, 4, 4),
        (3, 4, 4, 3),
        (4, 7, 7, 5),
        (5, 8, 8, 5),
        (6, 11, 8, 2),
    ]
    expected = [
        (match_id, "A", day(0), *stats)
        for match_id, stats in enumerate(prior_stats, start=1)
    ]
    assert_rows(
        run("team_form", match_results=reports).filter("team_initials = 'A'"), expected
    )


def test_reports_differing_only_in_null_position_conflict(run):
    conflicting_reports = [
        {"match_id": 1, "home_team_goals": 1},
        {"match_id": 1, "away_team_goals": 1},
    ]
    assert_rows(run("merge_match_corrections", match_results=conflicting_reports), [])


def test_unbeaten_runs_break_length_ties_by_earliest_start(run):
    scores = [(1, 0), (0, 0), (0, 1), (0, 0), (2, 2)]
    reports = [
        make_report(match_id, "A", "B", *score)
        for match_id, score in enumerate(scores, start=1)
    ]
    expected = [("A", 2, 1, day(1), day(2), False), ("B", 5, 2, day(2), day(6), True)]
    assert_rows(
        run("unbeaten_runs", match_results=[*reports, make_report(6, "B", "C", 1, 0)]),
        expected,
    )


def test_elimination_chains_follow_only_later_matches(run):
    def make_stage_report(
        match_id, home, away, *score, stage="Semi-finals", **overrides
    ):
        return make_report(match_id, home, away, *score, stage=stage, **overrides)

    reports = [
        make_stage_report(1, "A", "E", 0, 1),
        make_stage_report(2, "A", "B", 0, 1, stage=None),
        make_stage_report(
            3, "B", "C", 1, 1, win_conditions="C win on penalties (4 - 3) "
        ),
        make_stage_report(4, "D", "C", 2, 0, stage="Final"),
        make_stage_report(5, "E", "C", 0, 1, kickoff=day(4)),
        make_stage_report(6, "D", "A", 0, 5, stage="Group A"),
        make_stage_report(7, "D", "B", 0, 5, stage="Third place"),
        make_stage_report(8, "D", "E", 1, 1),
    ]
    chains = [
        ("A", "B", 3, "D"),
        ("B", "C", 2, "D"),
        ("C", "D", 1, "D"),
        ("E", "C", 1, "C"),
    ]
    assert_rows(
        run("elimination_chains", match_results=reports),
        [(1, 2000, *chain) for chain in chains],
    )


def test_comeback_wins_use_per_minute_goals_that_reconcile_with_final_score(run):
    reports = [
        make_report(1, "A", "B", 3, 4),
        make_report(2, "A", "B", 2, 1),
        make_report(3, "A", "B", 2, 1),
    ]
    lines = [
        make_player_line(1, "A", "ABEL", "G5' P10'"),
        make_player_line(1, "A", "ABEL", "G5' G60' Y61'"),
        make_player_line(1, "A", "ARN", "OG20'"),
        *[make_player_line(1, "B", None, "G30' G40' G105'")] * 2,
        make_player_line(2, "B", "BERG", "G7'"),
        make_player_line(2, "A", "ABEL", "G7' G8'"),
        make_player_line(3, "B", "BERG", "G1'"),
        make_player_line(3, "A", "ABEL", "G2' G90+2'"),
    ]
    assert_rows(
        run("comeback_wins", match_results=reports, player_lines=lines),
        [(1, "B", 2, 105)],
    )


def test_edition_trends_parse_dot_separated_attendance_and_flag_only_new_records(run):
    raw_stats = [
        (1990, " 81.300 ", 10, 25),
        (1994, "ca. 90.000", 4, None),
        (1998, "81300", 0, 3),
    ]
    raw_stats.append((2006, "1.204.377", 1, 0))
    editions = [
        edition(1, y, attendance=text, matches_played=n, goals_scored=goals)
        for y, text, n, goals in raw_stats
    ]
    expected = [
        (1, 1990, 81_300, 8130.0, 2.5, None, True),
        (1, 1994, None, None, None, None, False),
        (1, 1998, 81_300, None, None, None, False),
        (1, 2006, 1_204_377, 1_204_377.0, 0.0, 1_123_077, True),
        (2, 1990, None, None, None, None, False),
    ]
    assert_rows(
        run(
            "edition_trends",
            editions=[*editions, edition(2, 1990, attendance="1234.567")],
        ),
        expected,
    )


def test_medal_table_merges_successors_and_counts_multiple_placings_per_edition(run):
    editions = [
        edition(1, 1990, None, "West A", "B", "C", "C"),
        edition(1, 1994, None, "A", "D"),
        edition(1, 2006, None, "A"),
        edition(1, 2010, None, "E"),
    ]
    rules = make_rows_with_ids("name_rules", [("placing", "contains", " A", None, "A")])
    expected = [
        (1, "A", 3, 0, 0, 0, 2006, 12, 1),
        (1, "E", 1, 0, 0, 0, 2010, None, 2),
        (1, "B", 0, 1, 0, 0, None, None, 3),
        (1, "D", 0, 1, 0, 0, None, None, 3),
        (1, "C", 0, 0, 1, 1, None, None, 4),
    ]
    assert_rows(run("medal_table", editions=editions, name_rules=rules), expected)


def test_host_performance_compares_each_co_host_with_its_other_editions(run):
    editions = [edition(1, 2000, "A/ B//A", "B", "A", "A"), edition(1, 2004, None)]
    reports = [
        make_report(1, "A", "B", 1, 0),
        make_report(2, "B", "A", 1, 1),
        make_report(3, "C", "A", 0, 2, edition_year=1990),
        make_report(4, "A", "C", 1, 0, edition_year=None),
        make_report(5, "A", "C", 1, 0, competition_id=2),
    ]
    expected = [(1, 2000, "A", 2, 2, 1, 1, 1), (1, 2000, " B", None, 0, 0, 0, 0)]
    assert_rows(
        run("host_performance", editions=editions, match_results=reports), expected
    )


def test_stage_transitions_use_next_listed_edition(run):
    reports = [
        make_report(1, "A", "B", 0, 0),
        make_report(2, "A", "C", 0, 0, stage="Final"),
        make_report(3, "A", None, 0, 0, stage="Friendly", edition_year=2008),
        make_report(4, "B", None, 0, 0, stage="Final", edition_year=2008),
        make_report(5, "C", "B", 0, 0, edition_year=2004),
    ]
    expected = [
        (8, "played", None, 1, 1 / 3),
        (8, "absent", None, 1, 1 / 3),
        (8, "no_edition", None, 1, 1 / 3),
        (2, "played", 8, 1, 1.0),
        (None, "no_edition", None, 1, 1.0),
    ]
    editions = [edition(1, 2000), edition(1, 2008)]
    assert_rows(
        run("stage_transitions", editions=editions, match_results=reports), expected
    )


def test_goals_rollup_distinguishes_null_keys_from_subtotals(run):
    reports = [
        make_report(1, "A", "B", 2, 1),
        make_report(2, "A", "b", 1, 1, edition_year=None, stage=None),
    ]
    total_stats = (2, 3, 5, 1, 1, 2.5)
    match_1_stats = (1, 2, 3, 1, 0, 3.0)
    match_2_stats = (1, 2, 2, 0, 1, 2.0)
    expected = [
        (0, None, None, None, *total_stats),
        (1, 1, None, None, *total_stats),
        (2, 1, 2000, None, *match_1_stats),
        (3, 1, 2000, "Group A", *match_1_stats),
        (2, 1, None, None, *match_2_stats),
        (3, 1, None, None, *match_2_stats),
    ]
    assert_rows(run("goals_rollup", match_results=reports * 2), expected)


def test_score_history_closes_version_on_score_change_or_delete(run):
    feed = [
        (9, "upsert", 1, 1),
        (2, "Delete", 2, 1),
        (3, "upsert", 3, None),
        (4, "delete", 3, None),
        (5, "upsert", 4, None),
        (6, "upsert", 5, None),
    ]
    changes = [
        {
            "change_id": change_id,
            "change_kind": kind,
            "changed_at": day(change_day),
            "match_id": 1,
            "home_team_goals": goals,
        }
        for change_id, kind, change_day, goals in feed * 2
    ]
    changes.append(
        {"change_id": 7, "change_kind": "delete", "changed_at": day(0), "match_id": 2}
    )
    expected = [
        (1, 1, 1, None, 2, day(1), day(3)),
        (1, 2, None, None, 1, day(3), day(3)),
    ]
    assert_rows(
        run("match_score_history", match_corrections=changes),
        [*expected, (1, 3, None, None, 2, day(4), None)],
    )
