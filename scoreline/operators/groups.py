"""Multi-step transformations within groups, such as teams, using a single shuffle.

By default, Spark reshuffles for every step whose keys differ from the previous step's. If all of them include the
group keys, partitioning by group once satisfies every step. Rows in a group are similar, so they also compress well.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.session import (
    MAX_ROWS_PER_TASK,
    SHUFFLE_PARTITIONS_KEY,
    ROWS_PER_TASK,
    configured,
    estimate_partitions,
)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Repartition by ``keys``, using the session's partition count or as many partitions as ``n_rows`` requires.

    The partitions are not coalesced by adaptive execution, because their compressed size understates the work.
    """
    return df.repartition(estimate_partitions(df.sparkSession, n_rows), *keys)


def allow_copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which tables co-partitioned by a subset of their join keys join without another shuffle."""
    return configured(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})


def find_largest_groups(
    df: DataFrame, keys: Sequence[str], n_groups: int, above: int = 0
) -> tuple[int, dict[int, int]]:
    """Return the row count and, by key hash, the sizes of the ``n_groups`` largest groups exceeding ``above`` rows.

    Every row is also counted under a null hash, so one aggregation yields both the group sizes and the total.
    """
    sizes = (
        df.select(F.explode(F.array(F.xxhash64(*keys), F.lit(None))).alias("digest"))
        .groupBy("digest")
        .count()
    )
    largest = (
        sizes.filter(F.isnull("digest") | (F.col("count") > above))
        .orderBy(F.desc("count"))
        .limit(n_groups + 1)
    )
    # Aggregate on an executor to avoid collecting every partition's candidates to the driver.
    size_by_hash = dict(
        largest.agg(F.collect_list(F.struct("digest", "count"))).first()[0]
    )
    return size_by_hash.pop(None, 0), size_by_hash


def _detect_skewed_groups(df: DataFrame, keys: Sequence[str]) -> tuple[int, list[int]]:
    """Return the row count and the key hashes of groups exceeding one task's share (always fewer than the tasks)."""
    n_tasks = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    min_size = min(ROWS_PER_TASK, MAX_ROWS_PER_TASK)
    n_rows, sizes = find_largest_groups(df, keys, n_tasks, above=min_size)
    skew_threshold = min(max(n_rows / n_tasks, ROWS_PER_TASK), MAX_ROWS_PER_TASK)
    if sum(size > skew_threshold for size in sizes.values()) == n_tasks:
        # The session has too few partitions for this row count, so more groups may be skewed.
        _, sizes = find_largest_groups(
            df, keys, estimate_partitions(df.sparkSession, n_rows), above=min_size
        )
    return n_rows, [
        key_hash for key_hash, size in sizes.items() if size > skew_threshold
    ]


def apply_with_skew_handling(
    transform: Callable[..., DataFrame],
    keys: Sequence[str],
    df: DataFrame,
    *lookups: DataFrame,
) -> DataFrame:
    """Compute ``transform(df, *lookups)`` for a transform that never combines rows with different ``keys``.

    Groups too large for one task skip the repartitioning and are shuffled by each step's finer keys. Detecting them
    costs an extra scan of the keys of ``df``. If the transform joins, evaluate within ``allow_copartitioned_joins``.
    """
    tables = [df, *lookups]
    n_rows, skewed = _detect_skewed_groups(df, keys)
    is_skewed = F.xxhash64(*keys).isin(skewed)
    result = transform(
        *(
            repartition_by_keys(table.filter(~is_skewed), keys, n_rows)
            for table in tables
        )
    )
    return (
        result.unionByName(transform(*(table.filter(is_skewed) for table in tables)))
        if skewed
        else result
    )
