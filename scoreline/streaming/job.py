"""Base classes for streaming jobs: checkpoint and output locations, and processing-time and available-now triggers."""

from __future__ import annotations

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreline.session import configured
from scoreline.sources import storage
from scoreline.sources.keyed_table import KeyedTable
from scoreline.sources.workspace import materialize

log = logging.getLogger(__name__)

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Unbounded state outgrows the executor heap, so use RocksDB unless the session configures a state store provider.
STATE_DEFAULTS = {
    STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Spark retains progress for the last 100 micro-batches. They take longer than this interval, so none are missed.
_POLL_INTERVAL_SECONDS = 10

# Prevents queries that start concurrently from mistaking each other's temporary defaults for user configuration.
_START_LOCK = threading.Lock()


def _get_unset_state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults that the session has not set, or none if it configures a provider."""
    defaults = {} if spark.conf.get(STATE_PROVIDER_KEY, None) else STATE_DEFAULTS
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them before the
    shuffle. A row is new if all its occurrences so far share one micro-batch timestamp, which is stable on replay.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    flagged = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(stream.columns)
        .agg(is_new.alias("_is_new"))
    )
    return flagged.filter("_is_new").drop("_is_new")


class StreamJob(ABC):
    """A streaming job that writes under ``root``. Restarting with the same root resumes from the checkpoint.

    ``n_late`` counts the rows dropped by the watermark in this run; duplicates within a task count once.
    """

    def __init__(self, stream: DataFrame, root: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.root = root
        self.n_late = 0

    @abstractmethod
    def _sink(self) -> DataStreamWriter:
        """Return the stream writer for this job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self._sink().option(
            "checkpointLocation", storage.child(self.root, "checkpoint")
        )
        with _START_LOCK, configured(self.spark, _get_unset_state_defaults(self.spark)):
            return writer.trigger(**trigger).start()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that triggers a micro-batch every ``interval``."""
        return self._start(processingTime=interval)

    def watch(self, query: StreamingQuery) -> None:
        """Block until the query terminates, logging a warning for each micro-batch that drops late rows."""
        last_logged_batch_id, terminated = -1, False
        try:
            while not terminated:
                terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
                for progress in query.recentProgress:
                    n_late = sum(
                        operator.numRowsDroppedByWatermark
                        for operator in progress.stateOperators
                    )
                    if n_late and progress.batchId > last_logged_batch_id:
                        log.warning(
                            "Micro-batch %d dropped %d rows that came too late",
                            progress.batchId,
                            n_late,
                        )
                        last_logged_batch_id, self.n_late = (
                            progress.batchId,
                            self.n_late + n_late,
                        )
        finally:
            query.stop()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the ``result``."""
        self.watch(self._start(availableNow=True))
        return self.result()

    def finish(self) -> DataFrame:
        """Process the remaining data once no more input will arrive."""
        return self.catch_up()


class AppendJob(StreamJob):
    """Appends the stream to a Parquet directory. The file sink's metadata log provides exactly-once semantics."""

    @property
    def folder(self) -> str:
        """The output directory."""
        return storage.child(self.root, "rows")

    def _sink(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option("path", self.folder)

    def result(self) -> DataFrame:
        return (
            self.spark.read.schema(self.stream.schema)
            .parquet(self.folder)
            .select(self.stream.columns)
        )


class UpsertJob(StreamJob):
    """Upserts the stream into a keyed table. Commits are labeled with the batch ID, so replays are idempotent."""

    def __init__(self, stream: DataFrame, root: str, keys: Sequence[str]):
        super().__init__(stream, root)
        self.table = KeyedTable(self.spark, storage.child(root, "table"), keys)

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        """Merge one micro-batch into the table. The commit to ``self.table`` must be the last step."""
        # The initial snapshot reads its input twice, so materialize it to avoid rerunning the stateful operators.
        self.table.merge(
            batch_df if self.table.exists else materialize(batch_df, "first-batch"),
            label,
        )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if self.table.log.has(label):
            # Streaming state is only committed once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._apply(batch_df, label)

    def _sink(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(
            self._apply_once
        )

    def result(self) -> DataFrame:
        return self.table.read()
