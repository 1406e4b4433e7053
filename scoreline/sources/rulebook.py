"""Load an archive's stage and name rules and apply them to DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.rules import RuleSet, RuleTable
from scoreline.sources import default_rules, schemas


class Rulebook:
    """Applies the ordered rules in the ``stage_rules`` and ``name_rules`` tables.

    Each table is loaded lazily through ``read_table`` when one of its rules is needed.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read_table = read_table

    @classmethod
    def default(cls, spark: SparkSession) -> Rulebook:
        """Create a rulebook from the library's built-in rules."""
        rules_by_table = {
            "stage_rules": default_rules.STAGE_RULES,
            "name_rules": default_rules.NAME_RULES,
        }

        def build_rule_table(table: str) -> DataFrame:
            rows = [
                (rule_id, *rule)
                for rule_id, rule in enumerate(rules_by_table[table], start=1)
            ]
            return spark.createDataFrame(rows, schemas.ARCHIVE[table])

        return cls(build_rule_table)

    @cached_property
    def stage_rules(self) -> RuleSet:
        """The rules that map a stage label to its ordinal."""
        table = self._read_table("stage_rules").withColumns(
            {"rule_set": F.lit("stage"), "only_initials": F.lit(None).cast("string")}
        )
        return RuleTable(table, value="stage_ordinal").rule_set("stage")

    @cached_property
    def _name_rules(self) -> RuleTable:
        return RuleTable(self._read_table("name_rules"), value="new_name")

    @property
    def player_rules(self) -> RuleSet:
        """The rules that normalize player names."""
        return self._name_rules.rule_set("player")

    def highest_name_rule_id(self) -> Column:
        """Return the maximum name rule ID (0 if there are none) as a scalar subquery, for numbering new rules."""
        return (
            self._read_table("name_rules").agg(F.zeroifnull(F.max("rule_id"))).scalar()
        )

    def with_stage_ordinal(self, df: DataFrame) -> DataFrame:
        """Add ``stage_ordinal`` for the ``stage`` label; null where no rule matches."""
        return self.stage_rules.apply(df, "stage", into="stage_ordinal")

    def repair_team_names(self, df: DataFrame) -> DataFrame:
        """Fix corrupted spellings in ``team_name``."""
        return self._name_rules.rule_set("team").rewrite(
            df, "team_name", "team_initials"
        )

    def merge_successors(self, df: DataFrame, column: str = "team_name") -> DataFrame:
        """Rename the teams of former states to their successors."""
        return self._name_rules.rule_set("successor").rewrite(
            df, column, "team_initials"
        )

    def merge_placings(self, editions: DataFrame) -> DataFrame:
        """Rename former states to their successors in an edition's four placing columns."""
        rules = self._name_rules.rule_set("placing")
        for placing in schemas.PLACING_COLUMNS:
            editions = rules.rewrite(editions, placing)
        return editions

    def unify_player_names(self, df: DataFrame) -> DataFrame:
        """Normalize ``player_name``. If no rule matches, treat ``?`` as a mis-encoded Ć and replace it with C."""
        fallback_name = F.replace("player_name", F.lit("?"), F.lit("C"))
        return self.player_rules.apply(
            df,
            "player_name",
            "team_initials",
            into="player_name",
            otherwise=fallback_name,
        )
