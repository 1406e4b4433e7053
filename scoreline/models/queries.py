"""Query entry points that run the models on an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.models import brackets, imputation, outcomes, profiles, ratings
from scoreline.sources.archive import Archive


def team_win_rank(spark: SparkSession, root: str) -> DataFrame:
    """Score all teams by PageRank over the win graph."""
    return ratings.compute_win_pagerank(Archive(spark, root).matches)


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Compute each team's Elo rating by year."""
    return ratings.compute_elo_ratings(Archive(spark, root).matches)


def team_goal_strengths(spark: SparkSession, root: str) -> DataFrame:
    """Estimate each team's attacking strength and defensive weakness, adjusted for opponents and home advantage."""
    return ratings.fit_goal_strengths(Archive(spark, root).matches)


def predict_match_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for matches from 2016 onwards, training on earlier matches."""
    return outcomes.predict_outcomes(Archive(spark, root).matches)


def impute_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Return each match's reported attendance and its out-of-fold prediction."""
    return imputation.predict_attendance(Archive(spark, root).matches)


def impute_player_position(spark: SparkSession, root: str) -> DataFrame:
    """Return each player's team sheet position and its leave-one-out prediction."""
    return imputation.predict_positions(Archive(spark, root).lines)


def cluster_team_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Group teams into five clusters by goals scored, goals conceded and draw rate."""
    return profiles.cluster_teams(Archive(spark, root).matches)


def title_chances(spark: SparkSession, root: str) -> DataFrame:
    """Compute each team's probability of winning its edition's knockout bracket from Elo ratings before that year."""
    archive = Archive(spark, root)
    return brackets.compute_title_probabilities(
        archive.matches, ratings.compute_elo_ratings(archive.matches), archive.rules
    )
