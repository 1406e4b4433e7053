"""Column expressions for match outcomes and tournament progression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stage ordinals, as defined in the stage rules.
(
    PRELIMINARY,
    GROUP,
    FIRST_ROUND,
    ROUND_OF_16,
    QUARTER_FINAL,
    SEMI_FINAL,
    THIRD_PLACE,
    FINAL,
) = range(1, 9)

# Stages in which a match can end in a draw.
LEAGUE_STAGES = [GROUP, FIRST_ROUND]

WIN, DRAW, LOSS = "W", "D", "L"

# Dashboard labels for the last stage a team reached.
GROUP_STAGE_LABEL = "Group Stage"
ROUND_OF_16_LABEL = "Round of 16"
QUARTER_FINAL_LABEL = "Quarter Finals"
CHAMPION = "Champion"
PLACING_LABELS = [CHAMPION, "Runner Up", "Third Place", "Fourth Place"]

POINTS_FOR_WIN, POINTS_FOR_DRAW = 3, 1


def margin(goals: Column, opponent_goals: Column) -> Column:
    """Compute the goal difference as a bigint to avoid integer overflow."""
    return goals.cast("bigint") - opponent_goals


def outcome_from_goals(goals: Column, opponent_goals: Column) -> Column:
    """Return W, D or L based on the score, or null if either goal count is null."""
    goal_diff = margin(goals, opponent_goals)
    return (
        F.when(goal_diff > 0, WIN).when(goal_diff == 0, DRAW).when(goal_diff < 0, LOSS)
    )


def tiebreak_outcome_by_first_word(team_name: Column, winner_word: Column) -> Column:
    """Return W if the team name equals ``winner_word`` and L otherwise, or null if the word is null or empty."""
    return F.when(
        winner_word != "", F.when(team_name == winner_word, WIN).otherwise(LOSS)
    )


def tiebreak_outcome_by_full_name(
    team_name: Column, opponent_name: Column, win_conditions: Column
) -> Column:
    """Return W or L if ``win_conditions`` starts with ``<name> win`` for exactly one team, otherwise null."""
    team_won, opponent_won = (
        F.coalesce(
            win_conditions.startswith(F.concat(name, F.lit(" win"))), F.lit(False)
        )
        for name in (team_name, opponent_name)
    )
    return F.when(team_won != opponent_won, F.when(team_won, WIN).otherwise(LOSS))


def result(
    stage_ordinal: Column, tiebreak_outcome: Column, score_outcome: Column
) -> Column:
    """Return the tiebreak outcome if there is one and the stage requires a winner, otherwise the score outcome."""
    return F.when(stage_ordinal.isin(LEAGUE_STAGES), score_outcome).otherwise(
        F.coalesce(tiebreak_outcome, score_outcome)
    )


def points(wins: Column, draws: Column) -> Column:
    """Compute league points from win and draw counts."""
    return wins * POINTS_FOR_WIN + draws * POINTS_FOR_DRAW


def get_placing(team_name: Column, placing_cols: Sequence[str]) -> Column:
    """Return the 1-based index of the first placing column that equals the team name, or null if none does."""
    return F.nullifzero(F.array_position(F.array(*placing_cols), team_name)).cast("int")


def final_stage(highest_ordinal: Column, placing: Column) -> Column:
    """Label the last stage a team reached. From the semi-finals onward, use its placing, or null if it has none."""
    return (
        F.when(highest_ordinal.between(PRELIMINARY, FIRST_ROUND), GROUP_STAGE_LABEL)
        .when(highest_ordinal == ROUND_OF_16, ROUND_OF_16_LABEL)
        .when(highest_ordinal == QUARTER_FINAL, QUARTER_FINAL_LABEL)
        .when(
            highest_ordinal.between(SEMI_FINAL, FINAL),
            F.get(F.lit(PLACING_LABELS), placing - 1),
        )
    )
