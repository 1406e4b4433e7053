"""Incremental jobs exposed as archive queries. Each stores its table in the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.plans import audit, load, transform
from scoreline.sources import storage
from scoreline.sources.archive import Archive
from scoreline.sources.layers import Lake, Layer
from scoreline.sources.workspace import new_folder
from scoreline.updates.corrections import StoredMatches, StoredStandings, score_history
from scoreline.updates.intake import DeliveryIntake
from scoreline.updates.mart import AppearanceMart
from scoreline.updates.releases import promote
from scoreline.updates.scorer_totals import ScorerTotals


def _received_before(cutoff_date: str) -> Column:
    """Return a predicate for rows whose ``received_at`` is null or before the cutoff."""
    return F.isnull("received_at") | (
        F.col("received_at") < F.lit(cutoff_date).cast("timestamp_ntz")
    )


def merge_match_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Store the latest report for each match, then merge the change feed of upserts and deletes into that table."""
    archive = Archive(spark, root)
    matches_table = StoredMatches(spark, new_folder(spark, "matches"))
    matches_table.rebuild(archive.matches)
    matches_table.correct(archive.corrections)
    return matches_table.read()


def refresh_changed_standings(spark: SparkSession, root: str) -> DataFrame:
    """Store the standings, then refresh only the editions affected by the corrections."""
    archive = Archive(spark, root)
    standings_table = StoredStandings(
        new_folder(spark, "standings"), archive.matches, archive.editions, archive.rules
    )
    standings_table.rebuild()
    standings_table.refresh(archive.corrections)
    return standings_table.read()


def match_score_history(spark: SparkSession, root: str) -> DataFrame:
    """Return every version of each corrected score with its validity interval."""
    return score_history(Archive(spark, root).corrections)


def merge_scorer_totals(
    spark: SparkSession, root: str, since: str = "2020-01-01"
) -> DataFrame:
    """Merge lines received on or after ``since`` into the stored scorer totals and return the ranking changes."""
    lines = Archive(spark, root).lines
    totals = ScorerTotals(spark, new_folder(spark, "scorers"))
    totals.add_load(lines.filter(_received_before(since)), "earlier")
    totals.add_load(lines.filter(~_received_before(since)), "recent")
    return totals.movement()


def etl_add_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the delivered files into the raw layer, publish the dashboard, and return its totals per team."""
    archive = Archive(spark, root)
    intake = DeliveryIntake(Lake.at(spark, new_folder(spark, "lake")), archive.rules)
    intake.start(archive.raw_layer)
    intake.add(archive.deliveries)
    return audit.compute_team_totals(intake.lake.outputs)


def dashboard_release_diff(
    spark: SparkSession, root: str, year: int = 2020
) -> DataFrame:
    """Publish the dashboard as of the start of ``year``, promote the current release, and return the diff."""
    archive = Archive(spark, root)
    old_lake, new_lake = (
        Lake.at(spark, new_folder(spark, "release")) for _ in range(2)
    )
    snapshot_tables = {
        "editions": archive.editions.filter(F.col("edition_year") < year),
        "match_results": archive.matches.filter(_received_before(f"{year}-01-01")),
        "player_lines": archive.lines.filter(_received_before(f"{year}-01-01")),
    }
    transform.transform_tables(snapshot_tables, old_lake.transformed, archive.rules)
    load.publish(old_lake.transformed, old_lake.outputs, archive.rules)
    transform.transform(archive.raw_layer, new_lake.transformed, archive.rules)
    load.publish(new_lake.transformed, new_lake.outputs, archive.rules)
    return promote(
        new_lake.outputs,
        old_lake.outputs,
        Layer(spark, storage.child(old_lake.root, "changes")),
        f"since-{year}",
    )


def build_appearance_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the appearance star schema and return its facts with their team, player and edition attributes."""
    archive = Archive(spark, root)
    mart = AppearanceMart(spark, new_folder(spark, "mart"))
    mart.build(archive.lines, archive.matches, archive.editions, archive.rules)
    return mart.read()
