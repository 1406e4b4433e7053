"""Tests for player and squad reports against hand-computed results."""

from __future__ import annotations

from tests.support import (
    assert_rows,
    edition,
    make_player_line,
    make_rows_with_ids,
    make_report,
)


def make_matches_for_years(*years) -> list[dict]:
    """Build one match report per year, using the year as the match ID."""
    return [make_report(year, "A", "B", 0, 0, edition_year=year) for year in years]


def test_pitch_time_spans_entry_to_exit_and_includes_goals_in_exit_minute(run):
    lines = [
        make_player_line(1, "A", "STAYS", "G0' G60' P90' G91' G45+1'"),
        make_player_line(1, "A", "STAYS", "G60'", line_up="N"),
        make_player_line(1, "A", "LEAVES", "R70' O60'"),
        make_player_line(1, "A", "ENTERS", "I75' I60'", line_up="N"),
        make_player_line(1, "A", "TOO LATE", "I90'", line_up="N"),
        make_player_line(1, "A", "BENCHED", "G61'", line_up=None),
        make_player_line(1, "B", "RIVAL", "G30'"),
        make_player_line(2, "A", "STAYS"),
    ]
    expected = [
        ("A", "STAYS", 2, 180, 3),
        ("A", "LEAVES", 1, 60, 1),
        ("A", "ENTERS", 1, 30, 2),
    ]
    assert_rows(
        run("player_pitch_time", player_lines=lines),
        [*expected, ("B", "RIVAL", 1, 90, 1)],
    )


def test_minute_band_bounds_are_inclusive(run):
    lines = [
        make_player_line(
            2000, "A", "X", "G15' G15' P16' G90+2' G120' G121' G0' G' G0001' g7'"
        ),
        make_player_line(2000, "A", None, "G1'"),
    ]
    bands = [
        ("1-15", 1, 0),
        ("16-30", 1, 1),
        ("76-90", 1, 0),
        ("91-120", 1, 0),
        ("unknown", 4, 0),
    ]
    result_df = run(
        "goal_minute_profile",
        match_results=make_matches_for_years(2000, 2000),
        player_lines=lines * 2,
    )
    assert_rows(
        result_df,
        [(1, band, goals, penalties, goals / 8) for band, goals, penalties in bands],
    )


def test_top_scorers_uses_canonical_names_and_includes_ties(run):
    events_by_player = {
        "MARI?": "G1' G2'",
        "MARIC": "G1'",
        "B": "G1' P2'",
        "C": "G1' G2'",
        "D": "G1' G2'",
        "E": "G1'",
    }
    lines = [
        make_player_line(2000, "A", name, event_codes)
        for name, event_codes in events_by_player.items()
    ]
    expected = [
        (1, 2000, "A", "MARIC", 3, 1),
        *((1, 2000, "A", name, 2, 2) for name in "BCD"),
    ]
    assert_rows(
        run(
            "edition_top_scorers",
            match_results=make_matches_for_years(2000),
            player_lines=lines,
        ),
        expected,
    )


def test_player_careers_aggregates_across_name_variants(run):
    lines = [
        *[make_player_line(1990, "A", "MARI?", "G1' G1' P2' Y3'", line_up="N")] * 2,
        make_player_line(1990, "A", "M. MARIC", "G1'"),
        make_player_line(1994, "A", "MARIC", "G1' G2' OG3' R4'", line_up="N"),
        make_player_line(7, "A", "IDLE"),
    ]
    rules = make_rows_with_ids(
        "name_rules", [("player", "prefix", "M. ", None, "MARIC")]
    )
    expected = [
        ("A", "MARIC", 2, 1, 5, 1, 1, 1, 1990, 1994),
        ("A", "IDLE", 1, 1, 0, 0, 0, 0, None, None),
    ]
    result_df = run(
        "player_careers",
        match_results=make_matches_for_years(1990, 1994),
        player_lines=lines,
        name_rules=rules,
    )
    assert_rows(result_df, expected)


def test_scoring_record_is_carried_forward_tied_and_broken(run):
    player_events = [
        (1990, "OLD", "G1' G2'"),
        (1994, "NEW", "G1'"),
        (1998, "NEW", "P1'"),
        (2002, "NEW", "Y1'"),
    ]
    lines = [
        make_player_line(year, "A", name, event_codes)
        for year, name, event_codes in [*player_events, (2006, "NEW", "G1'")]
    ]
    expected = [
        (1, 1990, "A", "OLD", 2, True),
        (1, 1994, "A", "OLD", 2, False),
        (1, 1998, "A", "OLD", 2, False),
        (1, 1998, "A", "NEW", 2, False),
        (1, 2006, "A", "NEW", 3, True),
    ]
    reports = make_matches_for_years(1990, 1994, 1998, 2002, 2006)
    assert_rows(
        run("scoring_record_progression", match_results=reports, player_lines=lines),
        expected,
    )


def test_squad_retention_compares_with_next_edition_only(run):
    squads = {
        (1990, "A"): "KLMN",
        (1994, "A"): "KlO",
        (1990, "B"): "K",
        (1998, "B"): "K",
        (1992, "A"): "KLMN",
    }
    lines = [
        make_player_line(year, team, name)
        for (year, team), names in squads.items()
        for name in names
    ]
    editions = [edition(1, year) for year in (1990, 1994, 1998)]
    reports = make_matches_for_years(1990, 1992, 1994, 1998)
    result_df = run(
        "squad_retention",
        editions=editions,
        match_results=reports,
        player_lines=lines * 2,
    )
    assert_rows(result_df, [(1, 1990, "A", 1994, 4, 1, 2, 0.25)])


def test_teammate_pairs_requires_ten_shared_starts(run):
    starts = {"b": range(12), "C": range(2, 16), "NINE": range(9)}
    lines = [
        make_player_line(match_id, "A", name)
        for name, match_ids in starts.items()
        for match_id in match_ids
    ] * 2
    lines.append(make_player_line(9, "A", "NINE", line_up="N"))
    assert_rows(
        run("teammate_pairs", player_lines=lines),
        [("A", "C", "b", 10, 14, 12, 10 / 16)],
    )


def test_similar_squads_requires_min_jaccard_similarity_and_squad_size(run):
    squads = {
        (1994, "A"): range(12),
        (1990, "B"): range(4, 16),
        (1990, "C"): range(-5, 8),
        (1990, "D"): range(10),
    }
    lines = [
        make_player_line(year, team, f"NO. {number}")
        for (year, team), numbers in squads.items()
        for number in numbers
    ]
    result_df = run(
        "similar_squads",
        match_results=make_matches_for_years(1990, 1994),
        player_lines=lines,
    )
    assert_rows(result_df, [(1, 1990, "B", 1, 1994, "A", 0.5)])


def test_frequent_scorers_requires_min_share_of_goal_tokens(run):
    lines = [
        *[make_player_line(1, "A", "MOST", "G1' " * 4996)] * 2,
        make_player_line(1, "A", "JUST", "P1' " * 5),
    ]
    lines += [
        make_player_line(1, "A", "RARE", "G1' G2' G3' Y4'"),
        make_player_line(1, "A", None, "G1'"),
    ]
    expected = [("A", "MOST", 9992, 10_000), ("A", "JUST", 5, 10_000)]
    assert_rows(run("approx_frequent_scorers", player_lines=lines), expected)
