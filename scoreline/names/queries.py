"""Query entry points for running name normalization and entity resolution on an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.names import canonical, people, spellings
from scoreline.sources.archive import Archive


def canonical_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Return the lookup table from raw team spellings to repaired names and successor states."""
    archive = Archive(spark, root)
    return canonical.build_team_lookup(archive.matches, archive.rules)


def canonical_player_names(spark: SparkSession, root: str) -> DataFrame:
    """Return the lookup table from raw player spellings to canonical names."""
    archive = Archive(spark, root)
    return canonical.build_player_lookup(archive.lines, archive.rules)


def name_rule_usage(spark: SparkSession, root: str) -> DataFrame:
    """Report which player rules are used, which are shadowed by earlier rules, and which match nothing."""
    archive = Archive(spark, root)
    return canonical.player_rule_usage(archive.lines, archive.rules)


def garbled_name_repair(spark: SparkSession, root: str) -> DataFrame:
    """Propose a repair for each mis-decoded player name, based on the intact spellings in its team."""
    return spellings.find_garbled_name_repairs(Archive(spark, root).lines)


def suggested_name_rules(spark: SparkSession, root: str) -> DataFrame:
    """Generate name rule rows that repair the garbled player names not yet covered by a rule."""
    archive = Archive(spark, root)
    return spellings.suggest_rules(archive.lines, archive.rules)


def team_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Link teams across changes of name and initials."""
    return spellings.group_team_spellings(Archive(spark, root).matches)


def player_spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the spellings that refer to the same player within a team."""
    return spellings.group_player_spellings(Archive(spark, root).lines)


def link_players_across_teams(spark: SparkSession, root: str) -> DataFrame:
    """Resolve player identities across spellings, renamed teams and successor states, keeping namesakes separate."""
    archive = Archive(spark, root)
    return people.link_people(archive.lines, archive.matches, archive.rules)


def alltime_person_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Rank all-time scorers by person, combining career totals across spellings and successor states."""
    return people.rank_scorers(link_players_across_teams(spark, root))
