"""Ordered window functions that stay parallel when a group is too large for one task.

A standard window sends a whole group to one task, or all rows if it has no partition key. Here a group with
more than one task's share of the rows is range-partitioned into blocks of roughly equal size. The window runs
within each block, and the result is then combined with the carry-over from the group's preceding blocks.

The number of shuffle partitions bounds both the number of such groups and the number of blocks, so the broadcast
size does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scoreline.operators.groups import find_largest_groups
from scoreline.operators.joins import null_safe_join
from scoreline.sources.workspace import materialize

BLOCK_COLUMN = "_block"


def _preceding_frame(window: WindowSpec, n_rows: int | None = None) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding if n_rows is None else -n_rows, -1
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _add_carry(in_block: Column, carried: Column) -> Column:
    return F.zeroifnull(in_block) + F.zeroifnull(carried)


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function decomposed into steps that can be evaluated block by block.

    in_block: computes the partial result over a group's rows within one block.
    summary: computes the state that later blocks need, taken at the last of these rows.
    carried: computes a block's carry-over from the summaries, using a window over the group's blocks.
    combined: computes the final value from ``in_block`` and ``carried``, which is null in a group's first block.
    """

    in_block: Callable[[WindowSpec], Column]
    summary: Callable[[WindowSpec], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combined: Callable[[Column, Column], Column] = _add_carry


def sum_preceding(value: Column) -> BlockWindowFunction:
    """Sum ``value`` over the group's preceding rows. The result is 0 for the first row."""
    return BlockWindowFunction(
        in_block=lambda row_window: F.sum(value).over(_preceding_frame(row_window)),
        summary=lambda row_window: F.sum(value).over(_cumulative_frame(row_window)),
        carried=lambda summary, block_window: F.sum(summary).over(
            _preceding_frame(block_window)
        ),
    )


def sum_since_reset(value: Column, resets: Column) -> BlockWindowFunction:
    """Sum ``value`` over the group's preceding rows, back to and including the last one where ``resets`` is true."""

    def compute_state(
        value: Column, resets: Column, window: WindowSpec, frame: WindowSpec
    ) -> Column:
        sum_before_reset = F.last(
            F.when(resets, F.zeroifnull(F.sum(value).over(_preceding_frame(window)))),
            True,
        ).over(frame)
        total = F.zeroifnull(F.sum(value).over(frame)) - F.zeroifnull(sum_before_reset)
        return F.struct(
            total.alias("total"), sum_before_reset.isNotNull().alias("was_reset")
        )

    return BlockWindowFunction(
        in_block=lambda row_window: compute_state(
            value, resets, row_window, _preceding_frame(row_window)
        ),
        summary=lambda row_window: compute_state(
            value, resets, row_window, _cumulative_frame(row_window)
        ),
        carried=lambda summary, block_window: compute_state(
            summary["total"],
            summary["was_reset"],
            block_window,
            _preceding_frame(block_window),
        )["total"],
        combined=lambda in_block, carried: _add_carry(
            in_block["total"], F.when(~in_block["was_reset"], carried)
        ),
    )


def previous(value: Column, count: int) -> BlockWindowFunction:
    """Collect ``value`` from up to ``count`` preceding rows into an array, oldest first. The value must not be null."""

    def take_last_values(in_block: Column, carried: Column) -> Column:
        values = F.concat(F.coalesce(carried, F.array()), in_block)
        return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)

    return BlockWindowFunction(
        in_block=lambda row_window: F.collect_list(value).over(
            _preceding_frame(row_window, count)
        ),
        summary=lambda row_window: F.array_append(
            F.collect_list(value).over(_preceding_frame(row_window, count)), value
        ),
        carried=lambda summary, block_window: F.flatten(
            F.collect_list(summary).over(_preceding_frame(block_window, count))
        ),
        combined=take_last_values,
    )


def _build_run_counter(
    key: Column, count_runs: Callable[[WindowSpec], Column]
) -> BlockWindowFunction:
    """Accumulate ``count_runs`` across blocks, counting a run that spans a block boundary only once."""

    def summarize_block(row_window: WindowSpec) -> Column:
        return F.struct(
            count_runs(row_window).alias("runs"),
            F.first(key).over(_cumulative_frame(row_window)).alias("first"),
            key.alias("last"),
        )

    def compute_carry(summary: Column, block_window: WindowSpec) -> Column:
        continues_run = summary["first"] == F.lag(summary["last"]).over(block_window)
        return F.sum(summary["runs"]).over(_preceding_frame(block_window)) - F.count_if(
            continues_run
        ).over(_cumulative_frame(block_window))

    return BlockWindowFunction(count_runs, summarize_block, compute_carry)


def run_number(key: Column) -> BlockWindowFunction:
    """Count the runs of consecutive rows with the same non-null ``key``, up to and including the current row."""

    def count_runs(row_window: WindowSpec) -> Column:
        return F.count(F.when(~key.eqNullSafe(F.lag(key).over(row_window)), key)).over(
            _cumulative_frame(row_window)
        )

    return _build_run_counter(key, count_runs)


def dense_rank(rank_cols: Sequence[str]) -> BlockWindowFunction:
    """Dense-rank by ``rank_cols``, the leading sort columns. The others only allow ties to be split across blocks."""
    return _build_run_counter(
        F.struct(*rank_cols),
        lambda row_window: F.dense_rank().over(row_window.orderBy(*rank_cols)),
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partition_into_blocks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys`` into numbered blocks of roughly equal size, with one block per partition.

    A window requires partitioning by its own columns, and hashing the block id would put several blocks in one task.
    """
    ranges = df.repartitionByRange(_get_shuffle_partitions(df), *keys).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )
    return ranges.repartitionById(_get_shuffle_partitions(df), BLOCK_COLUMN)


def apply_block_windows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    **functions: BlockWindowFunction,
) -> DataFrame:
    """Like ``with_window_columns``, but split all rows into blocks with no size check. Use for a few large groups."""
    keys = [BLOCK_COLUMN, *partition_by]
    row_window = Window.partitionBy(keys).orderBy(*order_by)
    block_window = Window.partitionBy(*partition_by).orderBy(BLOCK_COLUMN)

    def build_struct(
        build_field: Callable[[BlockWindowFunction, str], Column],
    ) -> Column:
        return F.struct(
            *(
                build_field(function, name).alias(name)
                for name, function in functions.items()
            )
        )

    is_last = F.lead(BLOCK_COLUMN).over(row_window).isNull()
    partial_results = partition_into_blocks(df, [*partition_by, *order_by]).select(
        "*",
        F.when(
            is_last, build_struct(lambda function, _: function.summary(row_window))
        ).alias("_summary"),
        build_struct(lambda function, _: function.in_block(row_window)).alias(
            "_in_block"
        ),
    )
    # Range boundaries are sampled. Materialize so that both consumers and any retried task see the same blocks.
    materialized = materialize(partial_results, "blocks")

    carried = build_struct(
        lambda function, name: function.carried(F.col("_summary")[name], block_window)
    )
    block_carries = (
        materialized.filter("_summary IS NOT NULL")
        .select(
            *keys,
            F.when(F.row_number().over(block_window) > 1, carried).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    result_cols = (
        function.combined(F.col("_in_block")[name], F.col("_carried")[name]).alias(name)
        for name, function in functions.items()
    )
    return null_safe_join(
        materialized, F.broadcast(block_carries), keys, "left"
    ).select(*df.columns, *result_cols)


def _apply_group_windows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    functions: Mapping[str, BlockWindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumns(
        {
            name: f.combined(f.in_block(window), F.lit(None))
            for name, f in functions.items()
        }
    )


def with_window_columns(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    **functions: BlockWindowFunction,
) -> DataFrame:
    """Add a column per named function, over ``partition_by`` groups sorted by ``order_by`` (ascending, nulls first)."""
    if not partition_by:
        return apply_block_windows(df, partition_by, order_by, **functions)

    materialized = materialize(df, "groups")
    n_rows, group_sizes = find_largest_groups(
        materialized, partition_by, _get_shuffle_partitions(df)
    )
    hot_key_hashes = [
        key_hash
        for key_hash, size in group_sizes.items()
        if size * _get_shuffle_partitions(df) > n_rows
    ]
    if not hot_key_hashes:
        return _apply_group_windows(materialized, partition_by, order_by, functions)

    is_hot_key = F.xxhash64(*partition_by).isin(hot_key_hashes)
    small_group_results = _apply_group_windows(
        materialized.filter(~is_hot_key), partition_by, order_by, functions
    )
    return small_group_results.unionByName(
        apply_block_windows(
            materialized.filter(is_hot_key), partition_by, order_by, **functions
        )
    )
