"""Operators that filter and deduplicate match reports, and unpivot them to one row per side.

A match may be reported several times. Jobs use either every distinct report or only the latest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions import outcomes
from scoreline.operators.versions import get_last_per_key, get_latest_with_tie_flag
from scoreline.sources.schemas import MATCH_COLUMNS

TEAM_NAME_COLUMNS = ["home_team_name", "away_team_name"]
TEAM_INITIALS_COLUMNS = ["home_team_initials", "away_team_initials"]
TEAM_GOALS_COLUMNS = ["home_team_goals", "away_team_goals"]
CHANGE_ORDER = ["changed_at", "change_id"]

# Report details other than the teams, stage and result.
METADATA_COLUMNS = ["round_id", "kickoff", "stadium", "attendance", "received_at"]


def filter_with_match_id(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null match id."""
    return df.filter("match_id IS NOT NULL")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def deduplicate_reports(matches: DataFrame) -> DataFrame:
    """Drop exact duplicates and reports without a match id. Reports of a match that differ in any column are kept."""
    return filter_with_match_id(matches).distinct()


def hash_metadata_columns(reports: DataFrame) -> DataFrame:
    """Replace the metadata columns with a 64-bit hash, for jobs that only use them to distinguish a match's reports."""
    columns = [name for name in METADATA_COLUMNS if name in reports.columns]
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = (expr for name in columns for expr in (F.isnull(name), F.col(name)))
    return reports.withColumn(
        "_circumstances", F.xxhash64("match_id", *hash_inputs)
    ).drop(*columns)


def get_scored_reports(matches: DataFrame) -> DataFrame:
    """Return the distinct reports that have both teams' initials and goals."""
    return deduplicate_reports(filter_with_score(matches))


def get_latest_reports(matches: DataFrame) -> DataFrame:
    """Return the latest report received for each match, dropping matches whose latest reports conflict."""
    return (
        get_latest_with_tie_flag(
            filter_with_match_id(matches), "match_id", "received_at"
        )
        .filter("NOT tied")
        .drop("tied")
    )


def get_dated_results(matches: DataFrame) -> DataFrame:
    """Return the latest reports that have a kickoff time, a score and two different teams."""
    return filter_different_teams(
        filter_with_score(filter_not_null(get_latest_reports(matches), "kickoff"))
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each match, by time and then id, with an ``is_deleted`` flag."""
    latest = get_last_per_key(corrections, "match_id", CHANGE_ORDER)
    return latest.withColumn("is_deleted", F.expr("change_kind = 'delete'"))


def apply_match_changes(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one change per match: an upsert replaces all of its reports, and a delete removes them."""
    upserts = changes.filter("NOT is_deleted").select(MATCH_COLUMNS)
    return reports.join(changes, "match_id", "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )


def filter_with_score(reports: DataFrame) -> DataFrame:
    """Keep reports that have both teams' initials and goals."""
    return filter_not_null(reports, *TEAM_INITIALS_COLUMNS, *TEAM_GOALS_COLUMNS)


def filter_different_teams(reports: DataFrame) -> DataFrame:
    """Keep reports whose home and away initials are non-null and different."""
    return reports.filter("home_team_initials != away_team_initials")


def sides(reports: DataFrame) -> DataFrame:
    """Unpivot each report into two rows with ``at_home`` and the ``team_`` and ``opponent_`` name, initials and goals.

    The reports are scanned once, and column pruning still applies.
    """
    columns = [
        f"IF(at_home, {side}_team_{field}, {other_side}_team_{field}) AS {role}_{field}"
        for role, side, other_side in (
            ("team", "home", "away"),
            ("opponent", "away", "home"),
        )
        for field in ("name", "initials", "goals")
    ]
    return reports.selectExpr("*", "explode(array(true, false)) AS at_home").selectExpr(
        "*", *columns
    )


def knockout_result() -> Column:
    """Return a side's W or L by goals or, on a draw, by the winner's full name in ``win_conditions``; else null."""
    outcome = outcomes.outcome_from_goals(F.col("team_goals"), F.col("opponent_goals"))
    tiebreak = outcomes.tiebreak_outcome_by_full_name(
        F.col("team_name"), F.col("opponent_name"), F.col("win_conditions")
    )
    return F.when(outcome == outcomes.DRAW, tiebreak).otherwise(outcome)


def aggregate_results(
    team_sides: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate sides per group into played, w, d, l (by goals only), goals_for, goals_against and ``extra_aggs``."""
    return team_sides.groupBy(*group_keys).agg(
        F.expr("count(*) AS played"),
        F.expr("count_if(team_goals > opponent_goals) AS w"),
        F.expr("count_if(team_goals = opponent_goals) AS d"),
        F.expr("count_if(team_goals < opponent_goals) AS l"),
        F.expr("sum(team_goals) AS goals_for"),
        F.expr("sum(opponent_goals) AS goals_against"),
        *extra_aggs,
    )
