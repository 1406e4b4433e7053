"""Tests for name lookups against hand-computed results. All names, including garbled ones, are synthetic."""

from __future__ import annotations

from tests.support import assert_rows, make_player_line, make_rows_with_ids, make_report

RULES = make_rows_with_ids(
    "name_rules",
    [
        ("player", "contains", "KOVAR", "BOR", "Jan KOVAR?"),
        ("player", "prefix", "KOV", None, "KOVAR"),
        ("player", "exact", "KOVAR", None, "hidden"),
        ("player", "contains", "K_V%", None, "unused"),
        ("team", "exact", "Eal", None, "East Alb"),
        ("team", "exact", "East Alb", None, "not again"),
        ("successor", "contains", "Alb", "EAL", "Alba"),
    ],
)
SPELLINGS = [
    ("BOR", "KOVAR"),
    ("BOR", "KOVAR"),
    (None, "KOV?R"),
    ("ALB", "kovar??"),
    ("ALB", None),
]
LINES = [
    *(make_player_line(1, *spelling) for spelling in SPELLINGS),
    make_player_line(None, "ALB", "KOVAR"),
]


def test_team_name_is_normalized_once_then_mapped_to_successor(run):
    reports = [
        make_report(1, "EAL", "ALB", 0, 0),
        make_report(1, "EAL", None, 0, 0),
    ] * 2
    expected = [
        ("Eal", "EAL", "East Alb", "Alba", 2),
        ("Alb", "ALB", "Alb", "Alb", 1),
        (None, None, None, None, 1),
    ]
    assert_rows(
        run("canonical_team_names", match_results=reports, name_rules=RULES), expected
    )


def test_canonical_player_names_include_applied_rule_id(run):
    matched_rows = [
        ("BOR", "KOVAR", "Jan KOVAR?", 1, 2),
        (None, "KOV?R", "KOVAR", 2, 1),
    ]
    unmatched_rows = [
        ("ALB", "kovar??", "kovarCC", None, 1),
        ("ALB", None, None, None, 1),
    ]
    assert_rows(
        run("canonical_player_names", player_lines=LINES, name_rules=RULES),
        matched_rows + unmatched_rows,
    )


def test_rules_are_classified_as_used_hidden_or_unused(run):
    expected = [
        (1, 1, 1, 2, "used"),
        (2, 2, 1, 1, "used"),
        (3, 1, 0, 0, "hidden"),
        (4, 0, 0, 0, "unused"),
    ]
    assert_rows(run("name_rule_usage", player_lines=LINES, name_rules=RULES), expected)


def test_placeholder_matches_one_non_ascii_letter_and_most_frequent_candidate_is_chosen(
    run,
):
    names = [
        "B?R",
        "B?R",
        "BÄR",
        "BÖR",
        "BÖR",
        "BAR",
        "BÄRS",
        "D�N?",
        "DÜNÉ",
        "DÖNÉ",
        "Z?É",
        "ZÖÈ",
        "zÖÉ",
    ]
    lines = [
        *(make_player_line(None, "ALB", name) for name in names),
        make_player_line(1, "BOR", "ZÖÉ"),
    ]
    expected = [
        ("ALB", "B?R", 2, 2, "BÖR"),
        ("ALB", "D�N?", 1, 2, "DÖNÉ"),
        ("ALB", "Z?É", 1, 0, None),
    ]
    assert_rows(run("garbled_name_repair", player_lines=lines), expected)


def test_team_identities_are_linked_transitively_by_shared_names_and_initials(run):
    linked_labels = [
        ("Zed", "Z1"),
        ("Mid", "Z1"),
        ("Mid", "M2"),
        ("Ace", "M2"),
        ("Ace", "X3"),
    ]
    isolated_label = ("ace", "m2")
    reports = [
        make_report(1, initials, None, 0, 0, home_team_name=name)
        for name, initials in [*linked_labels, isolated_label, (None, "Z1")]
    ]
    expected = [
        *((*label, "Ace", "M2", 5) for label in linked_labels),
        (*isolated_label, *isolated_label, 1),
    ]
    assert_rows(run("team_identity_groups", match_results=reports), expected)
