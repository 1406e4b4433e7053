"""Query wrappers that run each streaming job to completion over an archive, writing to shared scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.sources.archive import Archive
from scoreline.sources.workspace import new_folder
from scoreline.streaming.goals import LiveScorers
from scoreline.streaming.matches import (
    LateReports,
    LiveStandings,
    MatchStates,
    ReportLanding,
    count_landed_per_edition,
)
from scoreline.streaming.replay import replay_attribution


def stream_land_matches(spark: SparkSession, root: str) -> DataFrame:
    """Ingest each distinct match report exactly once and return counts per edition."""
    reports = Archive(spark, root).stream("match_results")
    return count_landed_per_edition(
        ReportLanding(reports, new_folder(spark, "landing")).catch_up()
    )


def stream_team_standings(spark: SparkSession, root: str) -> DataFrame:
    """Compute live standings per edition, with newer reports of a match superseding older ones."""
    return LiveStandings(
        Archive(spark, root).stream("match_results"), new_folder(spark, "standings")
    ).catch_up()


def stream_late_reports(spark: SparkSession, root: str) -> DataFrame:
    """Count total and late reports per kickoff week."""
    return LateReports(
        Archive(spark, root).stream("match_results"), new_folder(spark, "weeks")
    ).catch_up()


def stream_apply_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest state of each corrected match, even when changes arrive out of order."""
    return MatchStates(
        Archive(spark, root).stream("match_corrections"), new_folder(spark, "states")
    ).catch_up()


def stream_scorer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Compute live goal totals per player from deduplicated lines with normalized names."""
    archive = Archive(spark, root)
    return LiveScorers(
        archive.stream("player_lines"), new_folder(spark, "scorers"), archive.rules
    ).catch_up()


def stream_goal_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Join goal lines to their match reports, flagging lines with no report within 48 hours."""
    archive = Archive(spark, root)
    return replay_attribution(archive.lines, archive.matches)
