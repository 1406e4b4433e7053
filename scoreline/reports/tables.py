"""League tables and records, built from every distinct report with a score. Results are based on goals only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions import outcomes
from scoreline.operators.joins import null_safe_join
from scoreline.operators.lines import SIDE_KEY
from scoreline.operators.matches import (
    TEAM_INITIALS_COLUMNS,
    filter_different_teams,
    deduplicate_reports,
    filter_not_null,
    get_scored_reports,
    sides,
    aggregate_results,
)
from scoreline.operators.ranking import mode_per_group, rank_by_scores
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import EDITION_KEY

_RECORD_COLUMNS = ["w", "d", "l", "goals_for", "goals_against", "points"]
_SHOOTOUT_PATTERN = r"\A win on penalties \(([0-9]{1,2}) - ([0-9]{1,2})\)"


def _with_points(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "points": outcomes.points(F.col("w"), F.col("d")),
            "goal_difference": F.expr("goals_for - goals_against"),
        }
    )


def group_tables(matches: DataFrame) -> DataFrame:
    """Rank each group's teams by points, goal difference and goals scored. Teams tied on all three share a rank."""
    group_key = [*EDITION_KEY, "stage"]
    reports = get_scored_reports(matches.filter(F.col("stage").startswith("Group")))
    records = _with_points(
        aggregate_results(sides(reports), [*group_key, "team_initials"])
    )
    return rank_by_scores(
        records, group_key, ["points", "goal_difference", "goals_for"], "place"
    ).drop("goal_difference")


def alltime_table(matches: DataFrame, rules: Rulebook) -> DataFrame:
    """Build each competition's all-time table, merging former countries into their successors."""
    canonical_sides = rules.merge_successors(
        rules.repair_team_names(sides(get_scored_reports(matches)))
    )
    records = aggregate_results(
        canonical_sides,
        ["competition_id", "team_name"],
        F.count_distinct("edition_year").alias("n_editions"),
    )
    ranked = rank_by_scores(
        _with_points(records),
        ["competition_id"],
        ["points", "goal_difference"],
        "ranking",
        dense=True,
    )
    return ranked.select(
        "competition_id", "team_name", "n_editions", *_RECORD_COLUMNS, "ranking"
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the head-to-head record for each pair of opponents. ``team_a`` is the team whose initials sort first."""
    team_a_sides = sides(get_scored_reports(filter_different_teams(matches))).filter(
        "team_initials < opponent_initials"
    )
    records = aggregate_results(
        team_a_sides,
        ["team_initials", "opponent_initials"],
        F.max("kickoff").alias("last_kickoff"),
    )
    return records.selectExpr(
        "team_initials AS team_a",
        "opponent_initials AS team_b",
        "played",
        "w AS a_wins",
        "d AS draws",
        "l AS b_wins",
        "goals_for AS a_goals",
        "goals_against AS b_goals",
        "last_kickoff",
    )


def coach_records(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate results per coach and team. A side's coach is the most frequent coach name in its player lines."""
    coaches = mode_per_group(filter_not_null(lines, *SIDE_KEY), SIDE_KEY, "coach_name")
    coach_key = ["team_initials", "coach_name"]
    records = aggregate_results(
        null_safe_join(sides(get_scored_reports(matches)), coaches, SIDE_KEY),
        coach_key,
        F.min("edition_year").alias("first_year"),
        F.max("edition_year").alias("last_year"),
    )
    return records.selectExpr(
        *coach_key, "w", "d", "l", "first_year", "last_year", "w / played AS win_share"
    )


def _shootout_score_if_winner(name_column: str) -> Column:
    """Extract both shoot-out scores if ``win_conditions`` names the team in ``name_column`` as winner, else null."""
    win_conditions = F.col("win_conditions")
    suffix = F.substr(win_conditions, F.length(name_column) + 1)
    scores = F.array(
        *(
            F.regexp_extract(suffix, _SHOOTOUT_PATTERN, group).try_cast("int")
            for group in (1, 2)
        )
    )
    return F.when(
        win_conditions.startswith(F.col(name_column)) & suffix.rlike(_SHOOTOUT_PATTERN),
        scores,
    )


def shootout_records(matches: DataFrame) -> DataFrame:
    """Return each team's penalty shoot-out record. The higher score is assigned to the winner, regardless of order."""
    shootout_reports = filter_not_null(matches, *TEAM_INITIALS_COLUMNS).filter(
        F.col("win_conditions").contains(" win on penalties (")
    )
    return (
        sides(deduplicate_reports(shootout_reports))
        .withColumns(
            {
                "ours": _shootout_score_if_winner("team_name"),
                "theirs": _shootout_score_if_winner("opponent_name"),
            }
        )
        .filter("isnull(ours) != isnull(theirs)")
        .groupBy("team_initials")
        .agg(
            F.count("ours").alias("won"),
            F.count("theirs").alias("lost"),
            F.expr("sum(coalesce(array_max(ours), array_min(theirs))) AS kicks_scored"),
            F.expr(
                "sum(coalesce(array_min(ours), array_max(theirs))) AS kicks_conceded"
            ),
        )
    )
