"""Canonical name lookups and usage statistics for the hand-written name rules.

Rows are aggregated by spelling first, so the rules are evaluated once per distinct spelling instead of once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.lines import PLAYER_KEY
from scoreline.operators.matches import deduplicate_reports, filter_with_match_id, sides
from scoreline.sources.rulebook import Rulebook


def _count_player_spellings(lines: DataFrame) -> DataFrame:
    return (
        filter_with_match_id(lines)
        .groupBy(PLAYER_KEY)
        .agg(F.count("*").alias("n_lines"))
    )


def build_team_lookup(matches: DataFrame, rules: Rulebook) -> DataFrame:
    """Map each raw team spelling to its repaired name and that name's successor state."""
    spellings = (
        sides(deduplicate_reports(matches))
        .groupBy("team_name", "team_initials")
        .count()
    )
    repaired = rules.repair_team_names(
        spellings.withColumn("raw_name", F.col("team_name"))
    )
    merged = rules.merge_successors(
        repaired.withColumn("successor_name", F.col("team_name")), "successor_name"
    )
    return merged.selectExpr(
        "raw_name", "team_initials", "team_name", "successor_name", "count AS n_sides"
    )


def build_player_lookup(lines: DataFrame, rules: Rulebook) -> DataFrame:
    """Map each raw player spelling in a team to its canonical name and the rule applied, if any."""
    normalized = rules.unify_player_names(
        _count_player_spellings(lines).withColumn("raw_name", F.col("player_name"))
    )
    with_rule_ids = rules.player_rules.with_rule_id(
        normalized, "raw_name", "team_initials"
    )
    return with_rule_ids.select(
        "team_initials", "raw_name", "player_name", "rule_id", "n_lines"
    )


def player_rule_usage(lines: DataFrame, rules: Rulebook) -> DataFrame:
    """Count the spellings each player rule matches and is applied to; label it ``used``, ``hidden`` or ``unused``."""
    rule_matches = rules.player_rules.all_fits(
        _count_player_spellings(lines), "player_name", "team_initials"
    )
    usage = (
        rule_matches.withColumn(
            "won",
            F.col("rule_id") == F.min("rule_id").over(Window.partitionBy(PLAYER_KEY)),
        )
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("n_fitting"),
            F.count_if("won").alias("n_won"),
            F.expr("sum(IF(won, n_lines, 0)) AS n_lines_won"),
        )
    )
    status = (
        F.when(F.col("n_fitting") == 0, "unused")
        .when(F.col("n_won") == 0, "hidden")
        .otherwise("used")
    )
    all_rules = rules.player_rules.table.select("rule_id")
    return (
        all_rules.join(usage, "rule_id", "left").fillna(0).withColumn("status", status)
    )
