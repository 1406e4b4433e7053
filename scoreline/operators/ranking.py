"""Ranking operators that avoid sorting a whole group or table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.blocks import sum_preceding, with_window_columns
from scoreline.operators.joins import null_safe_join


def with_row_number(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by`` ascending with nulls first."""
    indexed = with_window_columns(
        df, group_keys, order_by, **{output_col: sum_preceding(F.lit(1))}
    )
    return indexed.withColumn(output_col, F.col(output_col) + 1)


def dense_rank_by_count(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add a global dense rank by ``count_col`` descending. A count of 0 gets a null rank.

    Only the distinct counts are ranked and broadcast back. If they sum to N, there are fewer than
    sqrt(2N) of them: under 1.5 million for a trillion goals.
    """
    distinct_counts = df.select(count_col).filter(F.col(count_col) > 0).distinct()
    ranked = distinct_counts.withColumn(
        output_col, F.row_number().over(Window.orderBy(F.desc(count_col)))
    )
    return df.join(F.broadcast(ranked), count_col, "left").select(
        *df.columns, output_col
    )


def rank_by_scores(
    df: DataFrame,
    group_keys: Sequence[str],
    scores: Sequence[str],
    output_col: str,
    *,
    dense: bool = False,
) -> DataFrame:
    """Rank rows within groups by scores such as points or goals, descending. Ties share a rank.

    Scores have low cardinality even in a huge group, so the window runs over the group's histogram
    instead of its rows. With ``dense``, ties leave no gaps.
    """
    histogram = df.groupBy(*group_keys, *scores).count()
    window = Window.partitionBy(*group_keys).orderBy(
        *(F.desc(score) for score in scores)
    )
    rank = (
        F.row_number().over(window)
        if dense
        else F.sum("count").over(window) - F.col("count") + 1
    )
    return null_safe_join(
        df,
        histogram.select(*group_keys, *scores, rank.cast("int").alias(output_col)),
        [*group_keys, *scores],
    )


def mode_per_group(
    df: DataFrame, group_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the most frequent non-null value of ``value_col`` per group, breaking ties by the smallest value."""
    counts = df.dropna(subset=value_col).groupBy(*group_keys, value_col).count()
    return counts.groupBy(*group_keys).agg(
        F.min(F.struct(F.negative("count"), value_col))[value_col].alias(value_col)
    )
