"""Data quality queries on an archive. Queries that persist rows write to the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.operators.matches import (
    apply_match_changes,
    get_latest_corrections,
    get_latest_reports,
)
from scoreline.quality import deliveries, fixtures, reconciliation, validation
from scoreline.sources.archive import Archive
from scoreline.sources.layers import Layer
from scoreline.sources.workspace import new_folder


def land_csv_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Load the valid rows of all delivered CSV files into typed tables and return the landed match reports."""
    landing_layer = Layer(spark, new_folder(spark, "landed"))
    return deliveries.land(Archive(spark, root).deliveries, landing_layer)[
        "match_results"
    ]


def csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the CSV rows that cannot be loaded, each with its rejection reason."""
    return deliveries.quarantine(
        Archive(spark, root).deliveries, Layer(spark, new_folder(spark, "landed"))
    )


def csv_infer_types(spark: SparkSession, root: str) -> DataFrame:
    """Return the type that schema inference would assign to each column of each delivered file."""
    return deliveries.infer_types(Archive(spark, root).deliveries)


def csv_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Check each delivered file's header for missing, extra and reordered columns."""
    return deliveries.check_headers(Archive(spark, root).deliveries)


def match_validation(spark: SparkSession, root: str) -> DataFrame:
    """Write valid and rejected match reports to separate partitions and count the verdicts per competition."""
    archive = Archive(spark, root)
    validated_reports = validation.with_verdict(
        archive.matches, archive.editions, archive.rules
    )
    return validation.count_verdicts(
        validation.split_by_verdict(validated_reports, new_folder(spark, "validated"))
    )


def match_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Find matches with conflicting report versions and list the columns that differ."""
    return validation.find_conflicting_reports(Archive(spark, root).matches)


def stage_label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """List every stage label with its rule and ordinal, to identify labels that no rule covers."""
    archive = Archive(spark, root)
    return validation.stage_coverage(archive.matches, archive.rules)


def unmatched_sides(spark: SparkSession, root: str) -> DataFrame:
    """Find sides that appear only in the player lines or only in the match reports."""
    archive = Archive(spark, root)
    return reconciliation.unmatched_sides(archive.matches, archive.lines)


def goal_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Find sides whose reported score differs from the goals in the event codes."""
    archive = Archive(spark, root)
    return reconciliation.find_goal_mismatches(archive.matches, archive.lines)


def edition_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile each edition's stated totals with those computed from its match reports."""
    archive = Archive(spark, root)
    return reconciliation.reconcile_edition_totals(archive.editions, archive.matches)


def placing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile each edition's stated top four with the results of its final and third-place match."""
    archive = Archive(spark, root)
    return reconciliation.reconcile_placings(
        archive.editions, archive.matches, archive.rules
    )


def misjudged_sides(spark: SparkSession, root: str) -> DataFrame:
    """Find sides whose published result would change under the repaired tiebreak logic, with the cause."""
    archive = Archive(spark, root)
    return validation.misjudged_sides(archive.matches, archive.rules)


def duplicate_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Find matches stored under multiple IDs after corrections are applied."""
    archive = Archive(spark, root)
    return fixtures.find_duplicate_fixtures(
        apply_match_changes(
            get_latest_reports(archive.matches),
            get_latest_corrections(archive.corrections),
        )
    )
