"""Build per-edition team standings from match reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions import outcomes
from scoreline.functions.outcomes import DRAW, LOSS, WIN
from scoreline.functions.text import first_word
from scoreline.operators.groups import apply_with_skew_handling
from scoreline.operators.matches import (
    hash_metadata_columns,
    deduplicate_reports,
    filter_with_match_id,
    sides,
)
from scoreline.plans.editions import build_edition_lookup
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import EDITION_KEY, PLACING_COLUMNS, TRANSFORMED_LAYER


def build_result_columns(*, repaired: bool) -> dict[str, Column]:
    """Build the ``result`` and ``result_tiebreak`` expressions for match sides with a ``stage_ordinal`` column.

    ``repaired=False`` uses the published dashboard's logic. The first word of the win conditions identifies the
    tiebreak winner, so multi-word team names never match. Undetermined results default to a loss: an
    incomplete score, or a knockout match whose win conditions are null instead of blank.

    With ``repaired=True`` the winner is matched by full name, missing win conditions fall back to the score,
    and an incomplete score gives a null result.
    """
    team = F.col("team_name")
    win_conditions = F.col("win_conditions")
    score_outcome = outcomes.outcome_from_goals(
        F.col("team_goals"), F.col("opponent_goals")
    )
    if repaired:
        tiebreak = effective_tiebreak = outcomes.tiebreak_outcome_by_full_name(
            team, F.col("opponent_name"), win_conditions
        )
    else:
        tiebreak = outcomes.tiebreak_outcome_by_first_word(
            team, first_word(win_conditions)
        )
        effective_tiebreak = F.when(win_conditions.isNull(), LOSS).otherwise(tiebreak)
        score_outcome = F.coalesce(score_outcome, F.lit(LOSS))
    return {
        "result": outcomes.result(
            F.col("stage_ordinal"), effective_tiebreak, score_outcome
        ),
        "result_tiebreak": tiebreak,
    }


def get_sides_with_results(
    matches: DataFrame, rules: Rulebook, *, repaired: bool = False
) -> DataFrame:
    """Return both sides of each distinct report, with ``stage_ordinal`` and results from ``build_result_columns``."""
    return sides(rules.with_stage_ordinal(deduplicate_reports(matches))).withColumns(
        build_result_columns(repaired=repaired)
    )


def _count(column: str, outcome: str | None) -> Column:
    return F.count_if(F.col(column).eqNullSafe(outcome))


def _outcome_counts() -> list[Column]:
    return [
        _count("result", WIN).alias("w"),
        _count("result", DRAW).alias("d"),
        _count("result", LOSS).alias("l"),
        _count("result", None).alias("undecided"),
        _count("result_tiebreak", WIN).alias("wt"),
        _count("result_tiebreak", LOSS).alias("lt"),
    ]


def match_sides(matches: DataFrame, editions: DataFrame, rules: Rulebook) -> DataFrame:
    """Return one row per team and distinct report, with its outcomes, edition and champion flag."""
    return (
        get_sides_with_results(matches, rules)
        .join(build_edition_lookup(editions), EDITION_KEY, "left")
        .select(
            "match_id",
            F.expr("IF(at_home, 'home', 'away') AS side"),
            "competition_id",
            F.col("edition_year").alias("wc_year"),
            "wc_name",
            F.col("stage").alias("wc_stage"),
            "stage_ordinal",
            "team_name",
            "team_initials",
            "team_goals",
            "opponent_goals",
            first_word(F.col("win_conditions")).alias("tiebreak_winner"),
            "result",
            "result_tiebreak",
            F.expr("IF(team_name = winner, 1, 0) AS flg_champion"),
        )
    )


def team_standings(
    matches: DataFrame, editions: DataFrame, rules: Rulebook, *, repaired: bool = False
) -> DataFrame:
    """Build the team table: outcomes, goals and final stage per edition, raw team name and initials.

    Sides are aggregated before the join to editions. Placings are matched on the raw name, as spelled in
    the editions. Team names are normalized last, without merging any rows.
    """

    def aggregate_results(reports: DataFrame) -> DataFrame:
        return (
            get_sides_with_results(reports, rules, repaired=repaired)
            .groupBy(*EDITION_KEY, "team_name", "team_initials")
            .agg(
                *_outcome_counts(),
                F.sum("team_goals").alias("team_goals"),
                F.max("stage_ordinal").alias("reach"),
            )
        )

    totals_df = apply_with_skew_handling(
        aggregate_results,
        EDITION_KEY,
        hash_metadata_columns(filter_with_match_id(matches)),
    )
    final_stage = outcomes.final_stage(
        F.col("reach"), outcomes.get_placing(F.col("team_name"), PLACING_COLUMNS)
    )
    standings_df = totals_df.join(
        build_edition_lookup(editions), EDITION_KEY, "left"
    ).withColumns({"wc_year": F.col("edition_year"), "final_stage": final_stage})
    return rules.repair_team_names(standings_df).select(
        TRANSFORMED_LAYER["teams"].names
    )


def corrected_standings(matches: DataFrame, rules: Rulebook) -> DataFrame:
    """Count outcomes per edition and team initials with ``repaired=True``, so that wins and losses balance."""
    results_df = get_sides_with_results(matches, rules, repaired=True)
    return results_df.groupBy(*EDITION_KEY, "team_initials").agg(*_outcome_counts())
