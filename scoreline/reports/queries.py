"""Reporting queries on an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.reports import (
    editions,
    estimates,
    goals,
    players,
    squads,
    tables,
    timelines,
)
from scoreline.sources.archive import Archive


def group_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build the league table for every group in every edition."""
    return tables.group_tables(Archive(spark, root).matches)


def alltime_team_table(spark: SparkSession, root: str) -> DataFrame:
    """Rank each competition's teams across all its editions."""
    archive = Archive(spark, root)
    return tables.alltime_table(archive.matches, archive.rules)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Return the head-to-head record for every pair of teams that have played each other."""
    return tables.head_to_head(Archive(spark, root).matches)


def coach_records(spark: SparkSession, root: str) -> DataFrame:
    """Count wins, draws and losses per coach and team."""
    archive = Archive(spark, root)
    return tables.coach_records(archive.matches, archive.lines)


def shootout_records(spark: SparkSession, root: str) -> DataFrame:
    """Return each team's penalty shoot-out record."""
    return tables.shootout_records(Archive(spark, root).matches)


def match_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Number all matches in the archive chronologically."""
    return timelines.match_sequence(Archive(spark, root).matches)


def team_form(spark: SparkSession, root: str) -> DataFrame:
    """Return each team's cumulative record and last five results before every match."""
    return timelines.team_form(Archive(spark, root).matches)


def unbeaten_runs(spark: SparkSession, root: str) -> DataFrame:
    """Find each team's longest unbeaten streak."""
    return timelines.unbeaten_runs(Archive(spark, root).matches)


def elimination_chains(spark: SparkSession, root: str) -> DataFrame:
    """Return each eliminated team, the team that beat it, and the last team in that elimination chain."""
    archive = Archive(spark, root)
    return timelines.elimination_chains(archive.matches, archive.rules)


def edition_trends(spark: SparkSession, root: str) -> DataFrame:
    """Compute trends in attendance and goals per match across editions."""
    return editions.compute_trends(Archive(spark, root).editions)


def medal_table(spark: SparkSession, root: str) -> DataFrame:
    """Build each competition's medal table, with the longest gap between titles."""
    archive = Archive(spark, root)
    return editions.medal_table(archive.editions, archive.rules)


def host_performance(spark: SparkSession, root: str) -> DataFrame:
    """Compare each host's results in the hosted edition with its results in other years."""
    archive = Archive(spark, root)
    return editions.host_performance(archive.editions, archive.matches)


def stage_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Compute transition frequencies between the stages a team reached in consecutive editions."""
    archive = Archive(spark, root)
    return editions.stage_transitions(archive.editions, archive.matches, archive.rules)


def goals_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate match and goal metrics overall and per competition, edition and stage."""
    return goals.rollup(Archive(spark, root).matches)


def goal_minute_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count each competition's goals per 15-minute bucket."""
    archive = Archive(spark, root)
    return goals.minute_profile(archive.lines, archive.matches)


def comeback_wins(spark: SparkSession, root: str) -> DataFrame:
    """Find comeback wins, with the largest deficit and the minute the winner last took the lead."""
    archive = Archive(spark, root)
    return goals.comeback_wins(archive.matches, archive.lines)


def edition_top_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Return each edition's top three scorers, including ties."""
    archive = Archive(spark, root)
    return players.top_scorers(archive.lines, archive.matches, archive.rules)


def player_careers(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate each player's matches, starts, goals, hat-tricks, cards and active years."""
    archive = Archive(spark, root)
    return players.careers(archive.lines, archive.matches, archive.rules)


def player_pitch_time(spark: SparkSession, root: str) -> DataFrame:
    """Compute each player's minutes played and the team's goals during that time."""
    return players.pitch_time(Archive(spark, root).lines)


def scoring_record_progression(spark: SparkSession, root: str) -> DataFrame:
    """Return each competition's all-time scoring record holders after every edition."""
    archive = Archive(spark, root)
    return players.record_progression(archive.lines, archive.matches)


def squad_retention(spark: SparkSession, root: str) -> DataFrame:
    """Compute the share of each squad retained for the next edition."""
    archive = Archive(spark, root)
    return squads.compute_retention(archive.editions, archive.matches, archive.lines)


def teammate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Find pairs of players with at least ten starts together."""
    return squads.teammate_pairs(Archive(spark, root).lines)


def similar_squads(spark: SparkSession, root: str) -> DataFrame:
    """Find pairs of squads that share at least half of their player names."""
    archive = Archive(spark, root)
    return squads.similar_squads(archive.matches, archive.lines)


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct player counts per edition, per competition and overall."""
    archive = Archive(spark, root)
    return estimates.estimate_distinct_players(archive.lines, archive.matches)


def approx_attendance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of attendance, per competition and overall."""
    return estimates.estimate_attendance_quantiles(Archive(spark, root).matches)


def approx_frequent_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Find the feed's most frequent raw scorer names, which are the best candidates for a name rule."""
    return estimates.frequent_scorers(Archive(spark, root).lines)
