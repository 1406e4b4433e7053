"""Main pipeline steps exposed as queries on an archive.

Steps that write tables use a new temporary lake in the shared scratch directory and return the written data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreline.operators import lines, matches
from scoreline.plans import audit, dashboard, extract, load, standings, transform
from scoreline.sources.archive import Archive
from scoreline.sources.layers import Lake
from scoreline.sources.workspace import new_folder


def _create_temp_lake(spark: SparkSession) -> Lake:
    return Lake.at(spark, new_folder(spark, "lake"))


def _run_transform(
    spark: SparkSession, root: str, datasets: Sequence[str]
) -> dict[str, DataFrame]:
    archive = Archive(spark, root)
    return transform.transform(
        archive.raw_layer, _create_temp_lake(spark).transformed, archive.rules, datasets
    )


def _publish_dataset(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    archive = Archive(spark, root)
    lake = _create_temp_lake(spark)
    transform.transform(
        archive.raw_layer, lake.transformed, archive.rules, load.INPUTS[dataset]
    )
    return load.publish(lake.transformed, lake.outputs, archive.rules, [dataset])[
        dataset
    ]


def clean_matches(spark: SparkSession, root: str) -> DataFrame:
    """Return the match reports, dropping exact duplicates and rows without a match id."""
    return matches.deduplicate_reports(Archive(spark, root).matches)


def match_sides(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per team and report, with its outcome, tiebreak outcome, edition and champion flag."""
    archive = Archive(spark, root)
    return standings.match_sides(archive.matches, archive.editions, archive.rules)


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Parse the players' encoded event strings into one typed row per event."""
    return lines.decode_events(Archive(spark, root).lines)


def corrected_standings(spark: SparkSession, root: str) -> DataFrame:
    """Count outcomes per team and edition, matching tiebreak winners by full name."""
    archive = Archive(spark, root)
    return standings.corrected_standings(archive.matches, archive.rules)


def transform_team_standings(spark: SparkSession, root: str) -> DataFrame:
    """Write the team table: outcomes, goals and final stage per team and edition."""
    return _run_transform(spark, root, ["teams"])["teams"]


def transform_edition_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Write the scorer table: ranked goal totals per edition, team and player."""
    return _run_transform(spark, root, ["scorers"])["scorers"]


def transform_edition_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the edition table: sequence number, name, placings mapped to successor states and host-won flag."""
    return _run_transform(spark, root, ["main"])["main"]


def run_transform_stage(spark: SparkSession, root: str) -> DataFrame:
    """Write all three transformed tables and return their control totals per competition."""
    return audit.compute_transformed_totals(
        _run_transform(spark, root, transform.DATASETS)
    )


def load_champion_next_edition(spark: SparkSession, root: str) -> DataFrame:
    """Publish the champions with the stage each reached in the next edition."""
    return _publish_dataset(spark, root, "champions")


def load_alltime_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Publish the all-time scorer ranking."""
    return _publish_dataset(spark, root, "scorers")


def load_titles_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Count titles per country from the written edition table, mapping former states to their successors."""
    return dashboard.count_titles_per_country(transform_edition_table(spark, root))


def run_load_stage(spark: SparkSession, root: str) -> DataFrame:
    """Publish all three dashboard tables and return their control totals."""
    archive = Archive(spark, root)
    lake = _create_temp_lake(spark)
    transform.transform(archive.raw_layer, lake.transformed, archive.rules)
    return audit.compute_published_totals(
        load.load(lake.transformed, lake.outputs, archive.rules)
    )


def stage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw layer and return each dataset's columns, row count, file count and size."""
    raw = _create_temp_lake(spark).raw
    raw.write_all(extract.DATASETS, Archive(spark, root).table)
    return audit.audit_layer(raw)
