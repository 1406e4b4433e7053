"""Spark session setup for the CLI. Library functions accept any session."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import reduce
from math import ceil
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Below this row count, task startup overhead exceeds the processing time.
ROWS_PER_TASK = 10_000

# Sorting or grouping this many rows takes a few hundred MB. Much larger tasks spill to disk at every step.
MAX_ROWS_PER_TASK = 500_000

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only where neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_CONFIG_LOCK = threading.Lock()
_PREVIOUS_SETTINGS: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    Pass object-store options such as ``spark.hadoop.fs.s3a.endpoint`` in ``settings``. Do not pass credentials:
    they are resolved by the file system's own provider chain.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def parquet_codec(spark: SparkSession) -> str:
    """Return the compression codec for layers and scratch tables: the session's if set, otherwise Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. If contexts overlap, the last to exit restores the original values."""
    with _CONFIG_LOCK:
        previous_values = _PREVIOUS_SETTINGS.setdefault(spark, defaultdict(list))
        for key, value in settings.items():
            previous_values[key].append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _CONFIG_LOCK:
            for key in settings:
                if (value := previous_values[key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def fixed_shuffle_partitions(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that disables adaptive execution and sizes shuffles for about ``n_rows`` rows."""
    n_partitions = min(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), n_rows // ROWS_PER_TASK + 1
    )
    return configured(
        spark,
        {
            SHUFFLE_PARTITIONS_KEY: str(n_partitions),
            "spark.sql.adaptive.enabled": "false",
        },
    )


def estimate_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the session's shuffle partition count, increased if ``n_rows`` rows would not fit in task memory."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), ceil(n_rows / MAX_ROWS_PER_TASK)
    )


def scaled_shuffle_partitions(*tables: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales the shuffle partition count up to fit the largest table.

    Adaptive execution coalesces small partitions, but never raises the session's partition count.
    All tables are counted in a single query and should be cheap to count.
    """
    if not tables:
        return nullcontext()
    spark = tables[0].sparkSession
    unioned = reduce(
        DataFrame.union,
        (df.select(F.lit(index).alias("table")) for index, df in enumerate(tables)),
    )
    counts = unioned.agg(
        *(F.count_if(F.col("table") == index) for index in range(len(tables)))
    ).first()
    return configured(
        spark, {SHUFFLE_PARTITIONS_KEY: str(estimate_partitions(spark, max(counts)))}
    )
