"""Incrementally maintained all-time goal totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.joins import null_safe_join
from scoreline.operators.lines import LINE_KEY, PLAYER_KEY, get_distinct_goal_lines
from scoreline.operators.ranking import dense_rank_by_count
from scoreline.sources import storage
from scoreline.sources.keyed_table import Commit, CommitLog, KeyedTable
from scoreline.sources.workspace import materialize


class ScorerTotals:
    """Stored goal totals per team and raw player name, backed by a ledger of their source lines.

    Each load appends its new lines to the ledger, then applies any pending commits to the totals. Redelivered
    lines are therefore counted exactly once, and an interrupted load is completed by the next one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = CommitLog(spark, storage.child(root, "ledger"))
        self.totals = KeyedTable(spark, storage.child(root, "totals"), PLAYER_KEY)

    def add_load(self, lines: DataFrame, load_id: str) -> None:
        """Add goals from previously unseen lines to the totals. Idempotent for a given ``load_id``."""
        if not self.ledger.has(load_id):
            new_lines = get_distinct_goal_lines(lines)
            if self.ledger.commits:
                existing_keys = self.ledger.read(self.ledger.commits).select(LINE_KEY)
                new_lines = null_safe_join(
                    new_lines, existing_keys, LINE_KEY, "left_anti"
                )
            self.ledger.append(new_lines, load_id)
        load_ids = [commit.label for commit in self.ledger.commits]
        n_applied = (
            load_ids.index(self.totals.log.commits[-1].label) + 1
            if self.totals.exists
            else 0
        )
        for commit in self.ledger.commits[n_applied:]:
            self.totals.add(self._goals_of(commit, "total_goals"), commit.label)

    def movement(self) -> DataFrame:
        """Return each scorer's goals and rank before and after the latest load."""
        goal_deltas = self._goals_of(self.ledger.commits[-1], "gained")
        totals = null_safe_join(
            self.totals.read(), goal_deltas, PLAYER_KEY, "left"
        ).selectExpr(
            *PLAYER_KEY,
            "total_goals - zeroifnull(gained) AS goals_before",
            "total_goals",
        )
        ranked_before = dense_rank_by_count(
            materialize(totals, "totals"), "goals_before", "ranking_before"
        )
        return dense_rank_by_count(ranked_before, "total_goals", "ranking")

    def _goals_of(self, commit: Commit, output_col: str) -> DataFrame:
        return (
            self.ledger.read([commit])
            .groupBy(PLAYER_KEY)
            .agg(F.sum("goals").alias(output_col))
        )
