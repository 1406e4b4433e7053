"""Helpers for running Python in Spark tasks. Rows are transferred via Arrow and deserialized a few MB at a time."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 10_000
SLICE_CELLS = 1 << 13

Batches = Iterable[pa.RecordBatch]


class WorkerSingleton:
    """An object built lazily from a broadcast factory function, once per Python worker, and reused across tasks.

    Unlike a plain broadcast, this does not require the object's class to be installed on the executors.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], Any]):
        self._parcel = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    @property
    def value(self) -> Any:
        """Return this worker's instance, building it on first access."""
        state = self._parcel.value
        if "value" not in state:
            state["value"] = cloudpickle.loads(state["build"])()
        return state["value"]


def _iter_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_chunk = max(1, batch.num_rows * CHUNK_BYTES // max(batch.nbytes, 1))
        for offset in range(0, batch.num_rows, rows_per_chunk):
            yield batch.slice(offset, rows_per_chunk)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for chunk in _iter_chunks(batches):
        yield from zip(*(column.to_pylist() for column in chunk.columns))


def batch_by_size(
    items: Iterable, size_func: Callable[[Any], int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_func(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields rows matching ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*rows), arrow_schema)
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def process_partition(batches: Batches) -> Batches:
        bytes_read, results = 0, []

        def iter_input_rows() -> Iterator[tuple]:
            nonlocal bytes_read
            for chunk in _iter_chunks(batches):
                bytes_read += chunk.nbytes
                yield from iter_rows([chunk])

        for result in func(iter_input_rows()):
            results.append(result)
            if bytes_read >= CHUNK_BYTES or len(results) >= CHUNK_ROWS:
                yield to_record_batch(results)
                bytes_read, results = 0, []
        if results:
            yield to_record_batch(results)

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(df: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Map each row to a row matching ``schema``. ``func`` receives the column values as positional arguments."""
    return map_partitions(df, lambda rows: (func(*row) for row in rows), schema)


def _compress_slices(counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    flat_counts = counts.ravel()
    for start in range(0, len(flat_counts), SLICE_CELLS):
        if (slice_counts := flat_counts[start : start + SLICE_CELLS]).any():
            yield start, zlib.compress(slice_counts.tobytes(), level=1)


def _sum_slices(slices: Iterable[tuple[int, bytes]], shape: tuple) -> np.ndarray:
    totals = np.zeros(shape, np.int64)
    for start, compressed in slices:
        slice_counts = np.frombuffer(zlib.decompress(compressed), np.int64)
        totals.ravel()[start : start + len(slice_counts)] += slice_counts
    return totals


def aggregate_counts(
    df: DataFrame,
    update_counts: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple,
) -> np.ndarray:
    """Aggregate all rows into a count array of a fixed ``shape``.

    ``update_counts`` adds one batch to a task-local array in place. These partial counts are shuffled as compressed
    slices and summed in parallel, so only one set of counts is collected to the driver.
    """

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            update_counts(counts, batch)
        if slices := list(_compress_slices(counts)):
            yield pa.record_batch(list(zip(*slices)), names=["start", "counts"])

    schema = "start BIGINT, counts BINARY"
    partial_counts = df.mapInArrow(count_partition, schema).repartition("start")
    slice_totals = map_partitions(
        partial_counts,
        lambda slices: _compress_slices(_sum_slices(slices, shape)),
        schema,
    )
    return _sum_slices(slice_totals.collect(), shape)
