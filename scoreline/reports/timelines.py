"""Reports computed over matches in chronological order.

The data is skewed: one team may have played a third of all matches, so long timelines are processed in blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions import outcomes
from scoreline.operators.blocks import (
    BlockWindowFunction,
    previous,
    sum_preceding,
    with_window_columns,
)
from scoreline.operators.graph import resolve_chains
from scoreline.operators.matches import (
    get_dated_results,
    filter_not_null,
    filter_with_match_id,
    knockout_result,
    sides,
)
from scoreline.operators.ranking import with_row_number
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import EDITION_KEY
from scoreline.sources.workspace import materialize

_TIME_ORDER = ["kickoff", "match_id"]


def _build_team_timelines(
    matches: DataFrame, **window_functions: BlockWindowFunction
) -> DataFrame:
    """Return each team's matches with its goal ``margin`` and the window functions evaluated in kickoff order."""
    margin = outcomes.margin(F.col("team_goals"), F.col("opponent_goals")).alias(
        "margin"
    )
    team_matches = sides(get_dated_results(matches)).select(
        "team_initials", *_TIME_ORDER, margin
    )
    return with_window_columns(
        team_matches, ["team_initials"], _TIME_ORDER, **window_functions
    )


def match_sequence(matches: DataFrame) -> DataFrame:
    """Number all matches from 1, ordered by earliest reported kickoff with nulls first."""
    kickoffs = (
        filter_with_match_id(matches)
        .groupBy("match_id")
        .agg(F.min("kickoff").alias("kickoff"))
    )
    return with_row_number(kickoffs, [], _TIME_ORDER, "match_no")


def team_form(matches: DataFrame, recent_matches: int = 5) -> DataFrame:
    """Compute each team's cumulative record and recent form before each of its matches."""

    def points_for_margin(margin: Column) -> Column:
        return outcomes.points((margin > 0).cast("int"), (margin == 0).cast("int"))

    timelines = _build_team_timelines(
        matches,
        matches_before=sum_preceding(F.lit(1)),
        points_before=sum_preceding(points_for_margin(F.col("margin"))),
        recent=previous(F.col("margin"), recent_matches),
    )
    zero = F.lit(0).cast("bigint")
    return timelines.select(
        "match_id",
        "team_initials",
        "kickoff",
        "matches_before",
        "points_before",
        F.aggregate(
            "recent", zero, lambda acc, margin: acc + points_for_margin(margin)
        ).alias("form_points"),
        F.aggregate("recent", zero, lambda acc, margin: acc + margin).alias(
            "form_goal_difference"
        ),
    )


def unbeaten_runs(matches: DataFrame) -> DataFrame:
    """Return each team's longest unbeaten run (the earliest on ties) and whether it is ongoing.

    Runs are grouped by the number of preceding defeats, which is the same for a run and the defeat that ends it.
    """
    runs = (
        _build_team_timelines(
            matches, defeats_before=sum_preceding(F.expr("int(margin < 0)"))
        )
        .groupBy("team_initials", "defeats_before")
        .agg(
            F.expr("count_if(margin >= 0) AS run_length"),
            F.expr("count_if(margin > 0) AS n_wins"),
            F.expr("min(kickoff) AS first_kickoff"),
            F.expr("max(kickoff) FILTER (WHERE margin >= 0) AS last_kickoff"),
            F.expr("every(margin >= 0) AS still_open"),
        )
        .filter("run_length > 0")
    )
    run = F.struct(
        "run_length", "n_wins", "first_kickoff", "last_kickoff", "still_open"
    )
    longest_run = F.max_by(run, F.struct("run_length", F.negative("defeats_before")))
    return (
        runs.groupBy("team_initials")
        .agg(longest_run.alias("run"))
        .select("team_initials", "run.*")
    )


def _find_eliminations(matches: DataFrame, rules: Rulebook) -> DataFrame:
    """Return the ``kickoff`` and opponent (``beaten_by``) of each team's last knockout defeat per edition."""
    ordinal = F.col("stage_ordinal")
    knockout_matches = rules.with_stage_ordinal(
        filter_not_null(get_dated_results(matches), *EDITION_KEY)
    ).filter(ordinal.isNull() | ~ordinal.isin(outcomes.GROUP, outcomes.THIRD_PLACE))
    return (
        sides(knockout_matches)
        .filter(knockout_result() == outcomes.LOSS)
        .groupBy(*EDITION_KEY, "team_initials")
        .agg(F.max(F.struct(*_TIME_ORDER, "opponent_initials")).alias("last"))
        .selectExpr(
            *EDITION_KEY,
            "team_initials",
            "last.kickoff",
            "last.opponent_initials AS beaten_by",
        )
    )


def elimination_chains(matches: DataFrame, rules: Rulebook) -> DataFrame:
    """Link each eliminated team to the team that beat it, and follow later eliminations to the end of the chain."""
    eliminations = materialize(_find_eliminations(matches, rules), "exits")
    winner_exits = eliminations.selectExpr(
        *EDITION_KEY, "team_initials AS beaten_by", "kickoff AS conqueror_out_at"
    )
    edges = eliminations.join(
        winner_exits, [*EDITION_KEY, "beaten_by"], "left"
    ).selectExpr(
        *EDITION_KEY,
        "beaten_by",
        "team_initials AS node",
        "IF(conqueror_out_at > kickoff, beaten_by, NULL) AS next",
        "beaten_by AS value",
    )
    return resolve_chains(edges, EDITION_KEY).selectExpr(
        *EDITION_KEY,
        "node AS team_initials",
        "beaten_by",
        "length AS chain_length",
        "value AS chain_end",
    )
