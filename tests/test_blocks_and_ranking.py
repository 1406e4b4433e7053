"""Tests for block-partitioned window functions and rankings, compared with Spark's native windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scoreline.operators import ranking
from scoreline.operators.blocks import (
    partition_into_blocks,
    dense_rank,
    previous,
    run_number,
    sum_preceding,
    with_window_columns,
)
from tests.support import assert_rows, collect_row_counts, make_df

SCHEMA = "team string, position int, value int"


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame skewed by team: one hot key, a null key and many keys with only a row or two."""
    rng = random.Random(3)
    teams = (
        ["hot"] * 400 + [None] * 90 + [f"team {rng.randrange(60)}" for _ in range(110)]
    )
    positions = rng.sample([None, *range(len(teams) - 1)], len(teams))
    return make_df(
        spark,
        SCHEMA,
        [(*row, rng.choice([None, 0, 1, 1, 1, 1, 5])) for row in zip(teams, positions)],
    )


@pytest.mark.parametrize("by, n_rows", [(["team"], 600), ([], 600), (["team"], 12)])
def test_running_functions_match_native_windows(spark, skewed, by, n_rows):
    df = make_df(spark, SCHEMA, skewed.head(n_rows))
    value = F.col("value")
    value_or_zero = F.zeroifnull("value")
    actual = with_window_columns(
        df,
        by,
        ["position"],
        total=sum_preceding(value),
        recent=previous(value_or_zero, 4),
        run=run_number(value),
    )

    window = Window.partitionBy(*by).orderBy("position")
    expected = df.withColumn(
        "begins", value.isNotNull() & ~value.eqNullSafe(F.lag(value).over(window))
    ).select(
        *df.columns,
        F.zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        F.collect_list(value_or_zero).over(window.rowsBetween(-4, -1)).cast("string"),
        F.count_if("begins").over(window),
    )
    assert collect_row_counts(
        actual.withColumn("recent", F.col("recent").cast("string"))
    ) == collect_row_counts(expected)


def test_dense_rank_handles_ties_spanning_multiple_blocks(skewed):
    actual = with_window_columns(
        skewed, ["team"], ["value", "position"], rank=dense_rank(["value"])
    )
    expected = skewed.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("team").orderBy("value"))
    )
    assert collect_row_counts(actual) == collect_row_counts(expected)


def test_hot_key_is_distributed_evenly_across_partitions(skewed):
    partition_sizes = collect_row_counts(
        partition_into_blocks(skewed, ["team", "position"]), F.spark_partition_id()
    )
    assert len(partition_sizes) == 8
    assert max(partition_sizes.values()) < 1.3 * min(partition_sizes.values())


def test_row_numbers_start_at_one(skewed):
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("team").orderBy("position"))
    )
    assert collect_row_counts(
        ranking.with_row_number(skewed, ["team"], ["position"], "n")
    ) == collect_row_counts(expected)


@pytest.mark.parametrize("dense, plain", [(False, F.rank), (True, F.dense_rank)])
def test_histogram_ranks_match_native_ranks(skewed, dense, plain):
    df = skewed.withColumn("tiebreak", F.col("position") % 3)
    window = Window.partitionBy("team").orderBy(F.desc("value"), F.desc("tiebreak"))
    actual = ranking.rank_by_scores(
        df, ["team"], ["value", "tiebreak"], "rank", dense=dense
    )
    assert collect_row_counts(actual) == collect_row_counts(
        df.withColumn("rank", plain().over(window))
    )


def test_dense_rank_by_count_leaves_zero_and_null_unranked(spark):
    df = make_df(spark, "goals bigint", [(9,), (9,), (4,), (1,), (0,), (None,)])
    expected = [(9, 1), (9, 1), (4, 2), (1, 3), (0, None), (None, None)]
    assert_rows(ranking.dense_rank_by_count(df, "goals", "rank"), expected)


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (2, "z"),
        (2, "Z"),
        (None, None),
        (None, None),
        (None, "x"),
        (3, None),
    ]
    df = make_df(spark, "side int, coach string", rows)
    assert_rows(
        ranking.mode_per_group(df, ["side"], "coach"), [(1, "b"), (2, "Z"), (None, "x")]
    )
