"""Live tables built from the streams of match reports and corrections.

Reports can arrive years late and must still be counted, so these jobs do not use watermarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scoreline.functions import times
from scoreline.operators.matches import (
    TEAM_GOALS_COLUMNS,
    filter_not_null,
    filter_with_match_id,
    get_latest_corrections,
    sides,
    aggregate_results,
    filter_with_score,
)
from scoreline.operators.versions import get_latest_with_tie_flag
from scoreline.sources import storage
from scoreline.sources.keyed_table import KeyedTable
from scoreline.sources.schemas import EDITION_KEY
from scoreline.sources.workspace import cached
from scoreline.streaming.job import AppendJob, UpsertJob, deduplicate_stream

LATE_AFTER_SECONDS = 24 * 60 * 60


class ReportLanding(AppendJob):
    """Writes each distinct report with a match ID to the landing directory exactly once.

    Each micro-batch writes its own ``batch=<id>`` partition, so a replay only overwrites that partition.
    """

    def __init__(self, reports: DataFrame, root: str):
        super().__init__(deduplicate_stream(filter_with_match_id(reports)), root)

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(
            storage.child(self.folder, f"batch={batch_id}")
        )

    def _sink(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self._land)


def count_landed_per_edition(landed_reports: DataFrame) -> DataFrame:
    """Return the report count, distinct match count and latest ``received_at`` for each edition."""
    return landed_reports.groupBy(EDITION_KEY).agg(
        F.count("*").alias("n_reports"),
        F.count_distinct("match_id").alias("n_matches"),
        F.max("received_at").alias("last_received_at"),
    )


class LateReports(UpsertJob):
    """Tracks total reports, late reports (by default, over a day after kickoff) and maximum delay per kickoff week."""

    def __init__(
        self,
        reports: DataFrame,
        root: str,
        late_after_seconds: int = LATE_AFTER_SECONDS,
    ):
        delay = F.floor(
            times.interval_to_seconds(F.col("received_at") - F.col("kickoff"))
        ).cast("bigint")
        weekly_stats = (
            filter_not_null(reports, "match_id", "kickoff", "received_at")
            .groupBy(times.week_start(F.col("kickoff")).alias("week_start"))
            .agg(
                F.count("*").alias("n_reports"),
                F.count_if(delay > late_after_seconds).alias("n_late"),
                F.max(delay).alias("max_delay_seconds"),
            )
        )
        super().__init__(weekly_stats, root, ["week_start"])


class MatchStates(UpsertJob):
    """Maintains the latest state of each corrected match, even when changes arrive out of order.

    Deleted matches are kept as tombstones so that an older upsert cannot restore them.
    """

    def __init__(self, corrections: DataFrame, root: str):
        states = get_latest_corrections(corrections).selectExpr(
            "match_id",
            "change_id",
            "changed_at",
            "is_deleted",
            *(
                f"IF(is_deleted, NULL, {column}) AS {column}"
                for column in [*EDITION_KEY, *TEAM_GOALS_COLUMNS]
            ),
        )
        super().__init__(states, root, ["match_id"])


class LiveStandings(UpsertJob):
    """Maintains standings per edition and team from the latest report of each match.

    The job's table holds the current report for each match. Each micro-batch retracts the contribution of its
    matches' previous reports and adds that of the current ones, so editions are never fully recomputed.
    """

    def __init__(self, reports: DataFrame, root: str):
        super().__init__(filter_with_match_id(reports), root, ["match_id"])
        self.standings = KeyedTable(
            self.spark,
            storage.child(root, "standings"),
            [*EDITION_KEY, "team_initials"],
        )

    def _contribution(self, reports: DataFrame, sign: int) -> DataFrame:
        keys = self.standings.keys
        totals = aggregate_results(
            sides(filter_with_score(reports.filter("NOT disputed"))), keys
        )
        return totals.withColumns(
            {name: sign * F.col(name) for name in totals.columns if name not in keys}
        )

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        incoming = batch_df.withColumn("disputed", F.lit(False))
        with cached(
            self.table.rows_for(incoming) if self.table.exists else incoming.limit(0)
        ) as existing:
            # A disputed row never equals an incoming row, so only a newer report can clear the flag.
            latest = get_latest_with_tie_flag(
                incoming.unionByName(existing), "match_id", "received_at"
            )
            with cached(
                latest.withColumn("disputed", F.expr("disputed OR tied")).drop("tied")
            ) as current:
                if not self.standings.log.has(label):
                    delta = self._contribution(current, +1).union(
                        self._contribution(existing, -1)
                    )
                    self.standings.add(delta, label, removes=F.col("played") == 0)
                self.table.merge(current, label)

    def result(self) -> DataFrame:
        return self.standings.read()
