"""Live tables built from the stream of player lines."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions import times
from scoreline.functions.constants import constant_array
from scoreline.operators.lines import (
    LINE_KEY,
    PLAYER_KEY,
    filter_goal_lines,
    with_goal_counts,
)
from scoreline.operators.matches import (
    TEAM_INITIALS_COLUMNS,
    TEAM_NAME_COLUMNS,
    filter_not_null,
)
from scoreline.sources import storage
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import EDITION_KEY
from scoreline.sources.workspace import cached
from scoreline.streaming.job import AppendJob, UpsertJob, deduplicate_stream

JOIN_WINDOW_HOURS = 48

# Reports with the same key in a tumbling window of this size form a burst. Only its first and last timestamps are kept.
_BURST_HOURS = 6

# Lines only join bursts in the same time bucket. Bursts near a boundary are replicated to the adjacent bucket.
_TIME_BUCKET_HOURS = 8 * JOIN_WINDOW_HOURS

LINE_COLUMNS = [*LINE_KEY, "received_at"]
_REPORT_KEY = ["match_id", *EDITION_KEY, *TEAM_NAME_COLUMNS, *TEAM_INITIALS_COLUMNS]
REPORT_COLUMNS = [*_REPORT_KEY, "received_at"]


class LiveScorers(UpsertJob):
    """Maintains goal totals per team and normalized player name. Each line counts once, even if late or duplicated."""

    def __init__(self, lines: DataFrame, root: str, rules: Rulebook):
        new_goals = with_goal_counts(
            deduplicate_stream(filter_goal_lines(lines).select(LINE_KEY))
        ).selectExpr(
            *PLAYER_KEY, "goals AS total_goals", "penalty_goals AS total_penalty_goals"
        )
        super().__init__(new_goals, root, PLAYER_KEY)
        self._rules = rules

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as new_goals:
            self.table.add(self._rules.unify_player_names(new_goals), label)


def _event_time(received_at: Column) -> Column:
    """Convert to a time-zone-aware timestamp, shifted past the Unix epoch for any year, as watermarks require."""
    return F.timestamp_seconds(
        times.interval_to_seconds(times.interval_since_year_one(received_at)) + 1
    ).alias("event_time")


def _time_bucket(time_column: str, offset_hours: int = 0) -> Column:
    return F.expr(
        f"(unix_seconds({time_column}) div 3600 + {offset_hours}) div {_TIME_BUCKET_HOURS}"
    )


def find_skewed_matches(lines: DataFrame) -> dict[int, int]:
    """Map each match with more than one state partition's share of goal lines to the number of partitions it needs."""
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = filter_goal_lines(lines).groupBy("match_id").count()
    n_salts = F.ceil(
        F.col("count") * n_partitions / counts.agg(F.sum("count")).scalar()
    )
    return dict(
        counts.select("match_id", n_salts.alias("salts")).filter("salts > 1").collect()
    )


def _load_or_init_salt_counts(
    spark: SparkSession, root: str, initial_counts: Mapping[int, int]
) -> Column:
    """Return the salt count for each row's match, fixed at first start because state partitioning depends on it."""
    path = storage.child(root, "salts.json")
    if not storage.exists(spark, path):
        storage.write_text(spark, path, json.dumps(list(initial_counts.items())))
    counts = dict(json.loads(storage.read_text(spark, path)))
    by_match = F.map_from_arrays(
        constant_array(list(counts), "bigint"),
        constant_array(list(counts.values()), "int"),
    )
    return F.coalesce(F.try_element_at(by_match, "match_id"), F.lit(1))


def _deduplicate_lines(lines: DataFrame, n_salts: Column) -> DataFrame:
    """Deduplicate lines with an aggregation, which, unlike streaming ``distinct``, combines rows before the shuffle."""
    return with_goal_counts(
        lines.groupBy(*LINE_COLUMNS, "event_time").count().drop("count")
    ).withColumns(
        {
            "stretch": _time_bucket("event_time"),
            "salt": F.pmod(F.hash(*LINE_COLUMNS), n_salts),
        }
    )


def _build_report_bursts(reports: DataFrame, n_salts: Column) -> DataFrame:
    """Aggregate reports into bursts, replicated to every time bucket and salt that may hold matching lines."""
    buckets = F.sequence(
        _time_bucket("burst_end", -JOIN_WINDOW_HOURS - _BURST_HOURS),
        _time_bucket("burst_end", JOIN_WINDOW_HOURS),
    )
    return (
        reports.groupBy(*_REPORT_KEY, F.window("event_time", f"{_BURST_HOURS} hours"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .select(
            *_REPORT_KEY,
            "first_at",
            "last_at",
            F.window_time("window").alias("burst_end"),
        )
        .withColumn("report_stretch", F.explode(buckets))
        .withColumn("report_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .withColumnRenamed("match_id", "report_id")
    )


def _join_lines_to_bursts(lines: DataFrame, bursts: DataFrame) -> DataFrame:
    """Left join lines to report bursts to add the edition and team name.

    A burst is shorter than the join window, so it has a report in the window if and only if its first or last one is.
    """
    join_condition = F.expr(
        f"""match_id = report_id AND stretch = report_stretch AND salt = report_salt
        AND team_initials IN (home_team_initials, away_team_initials)
        AND burst_end >= event_time - INTERVAL {JOIN_WINDOW_HOURS} HOURS
        AND burst_end <= event_time + INTERVAL {JOIN_WINDOW_HOURS + _BURST_HOURS} HOURS
        AND (
            abs(first_at - received_at) <= INTERVAL {JOIN_WINDOW_HOURS} HOURS
            OR abs(last_at - received_at) <= INTERVAL {JOIN_WINDOW_HOURS} HOURS
        )"""
    )
    # The two names are identical unless the report has the same initials for the home and away teams.
    team_names = F.array(
        F.expr(
            "IF(team_initials = home_team_initials, home_team_name, away_team_name)"
        ),
        F.expr(
            "IF(team_initials = away_team_initials, away_team_name, home_team_name)"
        ),
    )
    joined = lines.join(bursts, join_condition, "left").select(
        *LINE_COLUMNS,
        "goals",
        *EDITION_KEY,
        F.explode(F.array_distinct(team_names)).alias("team_name"),
        F.isnotnull("report_id").alias("paired"),
        "event_time",
    )
    return joined.distinct().drop("event_time")


class GoalAttribution(AppendJob):
    """Joins each goal line to the reports for its match and team that were received within 48 hours of it.

    Both streams must be ordered by ``received_at`` to within ``watermark_delay``. Watermarks then limit the
    state to the last few days, and a line is emitted as unmatched once no matching report can still arrive.
    The watermark stalls while a source is idle; use ``advance_clock`` or ``finish`` to advance it.
    Rows that arrive behind the watermark are dropped, logged, and counted in ``n_late``.

    Every match is bucketed by time. Skewed matches in ``salt_counts`` (see ``find_skewed_matches``) are also salted
    across the given number of state partitions, with their reports replicated to each.
    """

    def __init__(
        self,
        lines: DataFrame,
        reports: DataFrame,
        root: str,
        salt_counts: Mapping[int, int] | None = None,
        watermark_delay: str = "1 hour",
    ):
        self._clock_folder = storage.child(root, "clock")
        # Use a glob pattern so the directory need not exist before the first heartbeat.
        heartbeats = lines.sparkSession.readStream.schema(
            "event_time timestamp"
        ).parquet(storage.child(root, "{clock}"))

        def apply_watermark(df: DataFrame, columns: Sequence[str]) -> DataFrame:
            # Heartbeats carry only a timestamp. Packing the rows stops filter pushdown from dropping heartbeats early.
            packed = filter_not_null(df, "match_id", "received_at").select(
                _event_time(F.col("received_at")),
                F.array(F.struct(*columns)).alias("packed"),
            )
            watermarked = packed.unionByName(
                heartbeats, allowMissingColumns=True
            ).withWatermark("event_time", watermark_delay)
            return watermarked.select("event_time", F.inline(F.slice("packed", 1, 1)))

        n_salts = _load_or_init_salt_counts(lines.sparkSession, root, salt_counts or {})
        goal_lines = _deduplicate_lines(
            apply_watermark(filter_goal_lines(lines), LINE_COLUMNS), n_salts
        )
        bursts = _build_report_bursts(apply_watermark(reports, REPORT_COLUMNS), n_salts)
        super().__init__(_join_lines_to_bursts(goal_lines, bursts), root)

    def _tick(self, timestamp: str) -> None:
        heartbeat = _event_time(F.lit(timestamp).cast("timestamp_ntz"))
        self.spark.range(1, numPartitions=1).select(heartbeat).write.mode(
            "append"
        ).parquet(self._clock_folder)

    def advance_clock(self, now: datetime) -> None:
        """Write a heartbeat signaling that all rows received before ``now`` have arrived on both streams."""
        self._tick(now.isoformat())

    def finish(self) -> DataFrame:
        """Process the backlog first, then advance the watermark past all event times to flush the buffered lines."""
        self.catch_up()
        self._tick("+10001-01-01")
        return self.catch_up()
