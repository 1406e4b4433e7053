"""A star schema of player appearances, with surrogate keys that are stable across runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions import events
from scoreline.operators.groups import (
    apply_with_skew_handling,
    allow_copartitioned_joins,
)
from scoreline.operators.joins import null_safe_join
from scoreline.operators.lines import (
    APPEARANCE_KEY,
    LINE_KEY,
    PLAYER_KEY,
    SIDE_KEY,
    filter_identified_lines,
    with_event_counts,
)
from scoreline.operators.matches import filter_with_match_id
from scoreline.operators.ranking import with_row_number
from scoreline.plans.editions import build_edition_lookup
from scoreline.session import scaled_shuffle_partitions
from scoreline.sources import storage
from scoreline.sources.keyed_table import KeyedTable
from scoreline.sources.layers import Layer, process_in_parallel
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import EDITION_KEY
from scoreline.sources.workspace import materialize

MEASURES = ["started", "goals", "penalty_goals"]


class Dimension:
    """A dimension table that maps each ``natural_key`` to a stable surrogate key in the column ``key``."""

    def __init__(
        self, spark: SparkSession, root: str, key: str, natural_key: Sequence[str]
    ):
        self.table = KeyedTable(spark, root, natural_key)
        self.key = key

    def admit(self, members: DataFrame) -> DataFrame:
        """Upsert members (SCD type 1), assigning surrogate keys to new ones, and return the full dimension."""
        natural_key = self.table.keys
        existing = (
            self.table.read()
            if self.table.exists
            else members.limit(0).withColumn(self.key, F.expr("0L"))
        )
        max_key = existing.agg(F.zeroifnull(F.max(self.key))).first()[0]
        changes = null_safe_join(members, existing, members.columns, "left_anti")
        keyed_changes = materialize(
            null_safe_join(
                changes, existing.select(*natural_key, self.key), natural_key, "left"
            ),
            "members",
        )
        numbered = with_row_number(
            keyed_changes.filter(F.isnull(self.key)).drop(self.key),
            [],
            natural_key,
            self.key,
        )
        inserts = numbered.withColumn(self.key, F.col(self.key) + max_key)
        self.table.merge(
            keyed_changes.filter(F.isnotnull(self.key)).unionByName(inserts)
        )
        return self.table.read()


def appearances(lines: DataFrame, rules: Rulebook) -> DataFrame:
    """Aggregate the ``MEASURES`` to one row per match, team and canonical player name."""

    def aggregate_measures(df: DataFrame) -> DataFrame:
        event_counts = with_event_counts(
            df, {"goals": events.GOALS, "penalty_goals": [events.PENALTY_GOAL]}
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("goals", "penalty_goals"))
        normalized = rules.unify_player_names(event_counts)
        return normalized.groupBy(APPEARANCE_KEY).agg(
            F.bool_or("started").alias("started"), *sum_exprs
        )

    identified_lines = filter_identified_lines(lines).select(
        *LINE_KEY, F.expr("line_up <=> 'S' AS started")
    )
    return apply_with_skew_handling(
        aggregate_measures, ["team_initials"], identified_lines
    )


def _build_facts(played: DataFrame, sheets: DataFrame, players: DataFrame) -> DataFrame:
    """Join appearances to team sheets and players to look up the team, edition and player surrogate keys."""
    return played.join(sheets, SIDE_KEY).join(players, PLAYER_KEY)


def get_single_edition_matches(matches: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the ID and edition of each match whose reports reference exactly one known edition."""
    edition = F.struct(EDITION_KEY)
    reports_by_match = (
        filter_with_match_id(matches)
        .join(editions, EDITION_KEY, "left_semi")
        .groupBy("match_id")
    )
    edition_bounds = reports_by_match.agg(
        F.min(edition).alias("lowest"), F.max(edition).alias("highest")
    )
    return edition_bounds.filter("lowest = highest").select("match_id", "lowest.*")


class AppearanceMart:
    """The appearance fact table and its team, player and edition dimensions, stored under ``root``.

    Matches with a missing or ambiguous edition reference the unknown member, whose attributes are all null.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._layer = Layer(spark, root)
        self.dimensions = {
            name: Dimension(
                spark, storage.child(root, f"{name}s"), f"{name}_key", natural_key
            )
            for name, natural_key in {
                "team": ["team_initials"],
                "player": PLAYER_KEY,
                "edition": EDITION_KEY,
            }.items()
        }

    def build(
        self, lines: DataFrame, matches: DataFrame, editions: DataFrame, rules: Rulebook
    ) -> None:
        """Upsert the dimensions before overwriting the fact table, to preserve referential integrity."""
        with scaled_shuffle_partitions(lines):
            self._build(lines, matches, editions, rules)

    def _build(
        self, lines: DataFrame, matches: DataFrame, editions: DataFrame, rules: Rulebook
    ) -> None:
        # This sort order improves compression, both when materializing and in downstream shuffles.
        sorted_appearances = appearances(lines, rules).sortWithinPartitions(
            *PLAYER_KEY, "match_id"
        )
        appearances_df = materialize(sorted_appearances, "appearances")
        edition_lookup = build_edition_lookup(editions).select(*EDITION_KEY, "wc_name")
        members = {
            "team": appearances_df.select("team_initials").distinct(),
            "player": appearances_df.select(PLAYER_KEY).distinct(),
            "edition": edition_lookup.union(
                self._layer.spark.sql("SELECT NULL, NULL, NULL")
            ),
        }
        dimension_dfs = process_in_parallel(
            self._layer.spark,
            members,
            lambda name: self.dimensions[name].admit(members[name]),
        )

        sheets = null_safe_join(
            appearances_df.select(SIDE_KEY).distinct(),
            get_single_edition_matches(matches, editions),
            ["match_id"],
            "left",
        )
        for name in ("edition", "team"):
            sheets = null_safe_join(
                sheets, dimension_dfs[name], self.dimensions[name].table.keys
            )
        sheets = materialize(
            sheets.select(*SIDE_KEY, "team_key", "edition_key"), "sheets"
        )
        facts = apply_with_skew_handling(
            _build_facts,
            ["team_initials"],
            appearances_df,
            sheets,
            dimension_dfs["player"],
        )
        surrogate_keys = (dimension.key for dimension in self.dimensions.values())
        with allow_copartitioned_joins(self._layer.spark):
            self._layer.write(
                "facts", facts.select("match_id", *surrogate_keys, *MEASURES)
            )

    def read(self) -> DataFrame:
        """Return the fact table joined with its dimension attributes."""
        teams, players, editions = (
            dimension.table.read() for dimension in self.dimensions.values()
        )
        # Join teams to players first to avoid an extra shuffle of the fact table.
        join_keys = ["team_key", "player_key"]
        team_players = players.join(teams, "team_initials")
        player_facts = apply_with_skew_handling(
            lambda facts, members: facts.join(members, join_keys),
            join_keys,
            self._layer.read("facts"),
            team_players,
        )
        denormalized = player_facts.join(editions, "edition_key")
        return denormalized.select(
            "match_id",
            *join_keys,
            "edition_key",
            *PLAYER_KEY,
            *EDITION_KEY,
            "wc_name",
            *MEASURES,
        )
