"""Null-safe joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this to join rows to their own aggregate. Adaptive execution splits a skewed key only if both
    sides come directly from a shuffle, and a plain join would reuse the aggregate's partitioning instead.
    Null-safe keys hash differently, which forces a shuffle of the aggregate and enables the split.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row. Unlike a window, this does not force a group into one task.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    aggregated = df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return null_safe_join(df, aggregated, keys)
