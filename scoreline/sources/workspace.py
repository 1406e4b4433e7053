"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scoreline.session import configured, parquet_codec
from scoreline.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, a finished query's shuffle files stay on the executors until its plan is garbage-collected.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scoreline-"))
    return sc.getCheckpointDir()


@cache
def _get_session_folder(spark: SparkSession, root: str) -> str:
    folder = storage.child(root, f"scoreline-{uuid4().hex}")
    storage.make_temporary_folder(spark, folder)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch storage. Its contents are deleted on application exit."""
    return storage.child(
        _get_session_folder(spark, get_shared_root(spark)), f"{label}-{uuid4().hex}"
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within a ``with`` block and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet in shared scratch storage and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint, but also supports column pruning and gives the optimizer
    accurate size statistics, so downstream joins broadcast the table exactly when it is small enough.
    Upstream shuffle files are never read again, so Spark can delete them immediately.
    """
    spark = df.sparkSession
    folder = new_folder(spark, label)
    with configured(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(
            folder, partitionBy=partition_by, compression=parquet_codec(spark)
        )
    return spark.read.schema(df.schema).parquet(folder)
