"""Replay of the goal attribution stream from stored tables whose files are not ordered by time."""

from __future__ import annotations

from math import ceil, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions.constants import constant_array
from scoreline.operators.lines import filter_goal_lines
from scoreline.operators.matches import filter_not_null
from scoreline.session import SHUFFLE_PARTITIONS_KEY, configured
from scoreline.sources import storage
from scoreline.sources.workspace import materialize, new_folder
from scoreline.streaming.goals import (
    LINE_COLUMNS,
    REPORT_COLUMNS,
    GoalAttribution,
    find_skewed_matches,
)

# Each state partition opens its own state stores, which is not worth the overhead below the minimum. At the maximum,
# a micro-batch takes about a minute, which bounds the work lost if the job is interrupted.
MIN_LINES_PER_TASK = 10_000
MAX_LINES_PER_TASK = 500_000

# Above this many state partitions, doubling the partition count requires four times as many lines.
SMALL_TASK_COUNT = 4


def _received_day() -> Column:
    return F.unix_date(F.col("received_at").cast("date"))


def _plan_periods_and_partitions(
    n_lines: int, min_periods: int, max_tasks: int
) -> tuple[int, int]:
    """Return the number of replay periods and state partitions to use for ``n_lines`` lines.

    Each stateful task reports a metric for every state partition, so the metrics sent to the driver per micro-batch
    grow quadratically with the partition count. Scaling that count with the square root of the lines per period keeps
    this overhead linear in the input on any cluster size. Once tasks are at capacity, more lines add more periods.
    """
    max_tasks = min(
        max_tasks, SMALL_TASK_COUNT * ceil(MAX_LINES_PER_TASK / MIN_LINES_PER_TASK)
    )
    n_periods = max(min_periods, ceil(n_lines / (max_tasks * MAX_LINES_PER_TASK)))
    max_useful_tasks = n_lines // (n_periods * MIN_LINES_PER_TASK) + 1
    return n_periods, min(
        max_tasks, max_useful_tasks, isqrt(SMALL_TASK_COUNT * max_useful_tasks)
    )


def replay_attribution(
    lines: DataFrame, reports: DataFrame, min_periods: int = 3
) -> DataFrame:
    """Replay the tables through ``GoalAttribution`` one period at a time and return the final result.

    Periods are date ranges with roughly equal line counts. Each runs as one micro-batch, which also evicts state
    older than the watermark. The number of state partitions is capped at the session's core count.
    """
    spark = lines.sparkSession
    lines = filter_not_null(filter_goal_lines(lines), "received_at").select(
        LINE_COLUMNS
    )
    reports = filter_not_null(reports, "match_id", "received_at").select(REPORT_COLUMNS)

    max_tasks = min(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        spark.sparkContext.defaultParallelism,
    )
    n_periods, n_tasks = _plan_periods_and_partitions(
        lines.count(), min_periods, max_tasks
    )
    quantiles = [i / n_periods for i in range(1, n_periods + 1)]
    end_days = (
        lines.agg(F.percentile_approx(_received_day(), quantiles)).first()[0] or []
    )
    period = F.size(
        F.filter(
            constant_array(end_days[:-1], "int"),
            lambda end_day: end_day < _received_day(),
        )
    )

    root = new_folder(spark, "replay")
    sources = {
        storage.child(root, name): materialize(
            df.withColumn("period", period), name, "period"
        )
        for name, df in {"lines": lines, "reports": reports}.items()
    }

    def write_period(period_index: int) -> None:
        for folder, df in sources.items():
            df.filter(F.col("period") == period_index).write.mode("append").parquet(
                folder
            )

    write_period(0)
    with configured(spark, {SHUFFLE_PARTITIONS_KEY: str(n_tasks)}):
        streams = (
            spark.readStream.schema(df.schema).parquet(folder)
            for folder, df in sources.items()
        )
        job = GoalAttribution(
            *streams, storage.child(root, "job"), find_skewed_matches(lines)
        )
        # Skip no-data micro-batches, since the next period's micro-batch evicts expired state anyway.
        with configured(
            spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        ):
            for period_index in range(1, n_periods):
                job.catch_up()
                write_period(period_index)
        return job.finish()
