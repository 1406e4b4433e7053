"""Detect duplicate matches stored under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.joins import null_safe_join
from scoreline.operators.matches import filter_different_teams, filter_not_null

_TEAM_PAIR_KEY = ["competition_id", "first_team", "second_team"]


def find_duplicate_fixtures(matches: DataFrame) -> DataFrame:
    """Return matches that kick off less than 24 hours from another with the same competition and team pair.

    ``matches`` must have one row per id. Matches are sessionized into fixtures, with a gap of 24 hours or more
    starting a new one. A pair's matches on the same calendar day always share a fixture, so they are pre-aggregated
    by day. This keeps the window sort small even for a skewed pair with many ids.
    """
    normalized_df = filter_different_teams(
        filter_not_null(matches, "competition_id", "kickoff")
    ).selectExpr(
        "match_id",
        "competition_id",
        "kickoff",
        "date(kickoff) AS day",
        "least(home_team_initials, away_team_initials) AS first_team",
        "greatest(home_team_initials, away_team_initials) AS second_team",
        """IF(home_team_initials < away_team_initials,
            array(home_team_goals, away_team_goals), array(away_team_goals, home_team_goals)) AS score""",
    )
    daily_df = normalized_df.groupBy(*_TEAM_PAIR_KEY, "day").agg(
        F.count("*").alias("n_ids"),
        *(
            F.min(column).alias(f"lowest_{column}")
            for column in ("kickoff", "score", "match_id")
        ),
        *(F.max(column).alias(f"highest_{column}") for column in ("kickoff", "score")),
    )
    pair_window = Window.partitionBy(_TEAM_PAIR_KEY).orderBy("day")
    fixture_window = Window.partitionBy(*_TEAM_PAIR_KEY, "n_breaks")
    is_new_fixture = F.col("lowest_kickoff") - F.lag("highest_kickoff").over(
        pair_window
    ) >= F.expr("INTERVAL 24 HOURS")
    sessionized_df = daily_df.withColumn(
        "n_breaks", F.count_if(is_new_fixture).over(pair_window)
    ).select(
        *_TEAM_PAIR_KEY,
        "day",
        F.min("lowest_match_id").over(fixture_window).alias("fixture_id"),
        F.sum("n_ids").over(fixture_window).alias("n_matches"),
        (
            F.min("lowest_score").over(fixture_window)
            != F.max("highest_score").over(fixture_window)
        ).alias("score_differs"),
    )
    duplicates_df = null_safe_join(
        normalized_df, sessionized_df.filter("n_matches > 1"), [*_TEAM_PAIR_KEY, "day"]
    )
    return duplicates_df.select(
        "match_id",
        "competition_id",
        "kickoff",
        "fixture_id",
        "n_matches",
        "score_differs",
    )
