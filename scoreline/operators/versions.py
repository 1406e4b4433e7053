"""Operators that select the latest record for each key.

These use aggregates instead of windows: partial aggregation reduces each task's rows to one per key, so a key with
millions of versions costs no more to shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Also supports streaming DataFrames in update mode."""
    value_cols = [name for name in df.columns if name != key and name not in order_by]
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*order_by, *value_cols)).alias("row"))
        .select(key, "row.*")
    )


def get_latest_with_tie_flag(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the latest row per key by ``time_col`` (null is earliest), flagged ``tied`` if a different row ties it.

    The latest rows are identical if their maximum and minimum hashes match, so only one full row per key is shuffled.
    """
    value_cols = [name for name in df.columns if name not in (key, time_col)]
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*value_cols, *map(F.isnull, value_cols))
    latest_row = F.max(
        F.struct(
            time_col, row_hash.alias("digest"), F.struct(value_cols).alias("others")
        )
    )
    min_hash = F.bitwise_not(
        F.max(F.struct(time_col, F.bitwise_not(row_hash).alias("inverse")))["inverse"]
    )
    aggregated = df.groupBy(key).agg(
        latest_row.alias("highest"), min_hash.alias("lowest")
    )
    return aggregated.select(
        key,
        "highest.others.*",
        f"highest.{time_col}",
        F.expr("highest.digest != lowest AS tied"),
    )
