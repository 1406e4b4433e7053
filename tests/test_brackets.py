"""Tests for title probabilities, using brackets small enough to verify by hand."""

from __future__ import annotations

import pytest

from scoreline.models import queries
from scoreline.models.brackets import compute_title_probabilities
from tests.support import make_archive_df, make_report, make_rulebook, make_df

# A 400-point rating lead gives 10:1 odds. Only the 1998 rating applies, as it is the latest before 2000.
RATINGS = [
    ("A", 1990, 1000.0),
    ("A", 1998, 1900.0),
    ("A", 2000, 1200.0),
    ("B", 2004, 2000.0),
]


@pytest.fixture
def chances(spark):
    def compute_probabilities(*matches) -> dict:
        reports = [
            make_report(match_id, *teams, 0, 1, stage=stage)
            for match_id, (stage, teams) in enumerate(matches)
        ]
        ratings = make_df(
            spark, "team_initials string, edition_year int, rating double", RATINGS
        )
        result_df = compute_title_probabilities(
            make_archive_df(spark, "match_results", reports * 2),
            ratings,
            make_rulebook(spark),
        )
        return {row.team_initials: row.title_chance for row in result_df.collect()}

    return compute_probabilities


def test_title_probability_accounts_for_all_possible_opponents(chances):
    actual = chances(
        ("Final", "AC"),
        ("Semi-finals", "BA"),
        ("Semi-finals", "CD"),
        ("Third place", "BD"),
    )
    other_half_probability = 1 / 2 * (10 / 11 * 1 / 11 + 1 / 11 * 1 / 2)
    assert actual == pytest.approx(
        {
            "A": (10 / 11) ** 2,
            "B": 1 / 22,
            "C": other_half_probability,
            "D": other_half_probability,
        }
    )


def test_team_enters_bracket_where_it_has_no_unique_previous_round_match(chances):
    ladder_matches = [
        ("Final", "BC"),
        ("Semi-finals", "CD"),
        ("Quarter-finals", "DE"),
        ("Round of 16", "EF"),
    ]
    extra_matches = [
        ("Quarter-finals", "BX"),
        ("First round", "EY"),
        ("First round", "EZ"),
        ("First round", "FG"),
    ]
    assert chances(*ladder_matches, *extra_matches) == {
        "B": 1 / 2,
        "C": 1 / 4,
        "D": 1 / 8,
        "E": 1 / 16,
        "F": 1 / 32,
        "G": 1 / 32,
    }


@pytest.mark.parametrize(
    "second_match", [("Final", "CD"), ("Final", "BA"), ("Semi-finals", "AB")]
)
def test_multiple_finals_or_duplicate_entrants_invalidate_bracket(
    chances, second_match
):
    assert chances(("Final", "AB"), second_match) == {}


def test_probabilities_sum_to_one_per_edition(spark, sample_archive):
    totals = (
        queries.title_chances(spark, sample_archive)
        .groupBy("competition_id", "edition_year")
        .sum("title_chance")
    )
    sums = [row[-1] for row in totals.collect()]
    assert len(sums) > 100 and sums == pytest.approx([1] * len(sums))
