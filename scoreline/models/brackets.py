"""Reconstruct knockout brackets from match reports and compute title probabilities from pre-tournament ratings.

Bracket positions use binary heap indexing: the finalists are at 2 and 3, and position p is filled by the winner
of the match between 2p and 2p + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.models.ratings import ELO_SCALE, ELO_START
from scoreline.operators.joins import null_safe_join
from scoreline.operators.matches import (
    filter_different_teams,
    filter_not_null,
    get_latest_reports,
    sides,
)
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import EDITION_KEY
from scoreline.sources.workspace import materialize

# Stage ordinals of the knockout rounds, from the final backwards.
ROUNDS = (8, 6, 5, 4, 3)


def bracket_entrants(matches: DataFrame, rules: Rulebook) -> DataFrame:
    """Return each entrant's ``team_initials`` and starting position (``place``) for editions with exactly one final.

    A team is traced back to the previous round only if it played exactly one match in that round.
    """
    reports = rules.with_stage_ordinal(
        filter_different_teams(
            filter_not_null(get_latest_reports(matches), *EDITION_KEY)
        )
    )
    matchups = materialize(
        sides(reports.filter(F.col("stage_ordinal").isin(*ROUNDS)))
        .groupBy(*EDITION_KEY, "stage_ordinal", "team_initials")
        .agg(
            F.count("*").alias("n_matches"),
            F.max("opponent_initials").alias("opponent"),
        ),
        "ties",
    )
    entrants = (
        matchups.filter(F.col("stage_ordinal") == ROUNDS[0])
        .groupBy(EDITION_KEY)
        .agg(
            F.sum("n_matches").alias("n_sides"),
            F.array(F.min("opponent"), F.max("opponent")).alias("finalists"),
        )
        .filter("n_sides = 2")
        .selectExpr(*EDITION_KEY, "posexplode(finalists) AS (side, team_initials)")
        .selectExpr(*EDITION_KEY, "team_initials", "2 + side AS place", "0 AS depth")
    )
    for depth, ordinal in enumerate(ROUNDS[1:]):
        previous_round = matchups.filter(
            f"stage_ordinal = {ordinal} AND n_matches = 1"
        ).withColumn("depth", F.lit(depth))
        entrants = (
            entrants.join(
                previous_round, [*EDITION_KEY, "team_initials", "depth"], "left"
            )
            .selectExpr(
                "*",
                "posexplode(array_compact(array(team_initials, opponent))) AS (side, team)",
            )
            .selectExpr(
                *EDITION_KEY,
                "team AS team_initials",
                "IF(opponent IS NULL, place, 2 * place + side) AS place",
                "depth + int(opponent IS NOT NULL) AS depth",
            )
        )
    return entrants


def _with_prior_rating(entrants: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each team's latest ``rating`` from before the edition year. Assumes at most one rating per team and year."""
    rating_history = ratings.groupBy("team_initials").agg(
        F.collect_list(F.struct("edition_year", "rating")).alias("career")
    )
    prior_rating = F.expr(
        "array_max(filter(career, season -> season.edition_year < edition_year)).rating"
    )
    joined = null_safe_join(entrants, rating_history, ["team_initials"], "left")
    return joined.select(
        *entrants.columns, F.coalesce(prior_rating, F.lit(ELO_START)).alias("rating")
    )


def _advance_round(field: Column, depth: Column) -> Column:
    """Multiply the ``chance`` of each entrant in ``field`` by its probability of winning the round at ``depth``."""

    def get_round_position(team: Column) -> Column:
        return F.when(
            team["depth"] >= depth,
            F.call_function("shiftright", team["place"], team["depth"] - depth),
        )

    def update_probability(team: Column) -> Column:
        def add_win_probability(acc: Column, opponent: Column) -> Column:
            return acc + opponent["chance"] / (
                1 + 10 ** ((opponent["rating"] - team["rating"]) / ELO_SCALE)
            )

        opponents = F.filter(
            field,
            lambda opponent: get_round_position(opponent)
            == get_round_position(team).bitwiseXOR(1),
        )
        win_probability = F.when(
            team["depth"] >= depth,
            F.aggregate(opponents, F.lit(0.0), add_win_probability),
        ).otherwise(1.0)
        return team.withField("chance", team["chance"] * win_probability)

    return F.transform(field, update_probability)


def compute_title_probabilities(
    matches: DataFrame, ratings: DataFrame, rules: Rulebook
) -> DataFrame:
    """Return each entrant's ``rating`` and title probability (``title_chance``), based on ratings alone.

    Editions in which a team enters twice have no valid bracket and are excluded. A bracket has at most 32 entrants,
    so it is evaluated as an array within a single row.
    """
    entrant = F.struct(
        "team_initials", "rating", "place", "depth", F.lit(1.0).alias("chance")
    )
    brackets = (
        _with_prior_rating(bracket_entrants(matches, rules), ratings)
        .groupBy(EDITION_KEY)
        .agg(F.sort_array(F.collect_list(entrant)).alias("field"))
        .filter("size(array_distinct(field.team_initials)) = size(field)")
    )
    scored_entrants = F.aggregate(
        F.sequence(F.lit(len(ROUNDS) - 1), F.lit(0)), "field", _advance_round
    )
    teams = brackets.select(*EDITION_KEY, F.inline(scored_entrants))
    return teams.selectExpr(
        *EDITION_KEY, "team_initials", "rating", "chance AS title_chance"
    )
