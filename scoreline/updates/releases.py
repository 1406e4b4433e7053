"""Promote a new release of the dashboard tables and record a change log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.groups import apply_with_skew_handling
from scoreline.sources.layers import Layer
from scoreline.sources.schemas import column_named

# The business key of each dashboard table. Keys are not necessarily unique.
TABLE_KEYS = {
    "general": ["competition_id", "edition_year"],
    "champions": ["competition_id", "wc_year", "team_name"],
    "scorers": ["team_name", "player_name"],
}


def _diff_by_key(tagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys whose old and new rows differ, with ``n_old``, ``n_new`` and the changed column ``positions``."""
    count_cols = ("n_old", "n_new")
    return (
        tagged.groupBy(*keys, "values")
        .agg(
            F.expr("count_if(sign < 0) AS n_old"), F.expr("count_if(sign > 0) AS n_new")
        )
        .select(
            *keys,
            *count_cols,
            F.expr(
                "posexplode_outer(IF(n_old != n_new, `values`, NULL)) AS (position, value)"
            ),
        )
        .groupBy(*keys, "position", "value")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .groupBy(*keys)
        .agg(
            # Count each exploded row only once, at its first column.
            *(
                F.expr(f"sum({name}) FILTER (WHERE nvl(position, 0) = 0) AS {name}")
                for name in count_cols
            ),
            F.expr("collect_set(position) FILTER (WHERE n_old != n_new) AS positions"),
            F.expr("count(position) > 0 AS differs"),
        )
        .filter("differs")
    )


def find_changed_keys(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys whose rows differ, with ``change_kind``, ``n_old``, ``n_new`` and ``changed_columns``.

    Rows are compared as multisets, as are the values of each column. Whole rows are compared first, so only
    those that differ are exploded for the column-level comparison.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    values = F.array(*(column_named(name).cast("string") for name in value_cols)).alias(
        "values"
    )
    tagged = (
        df.select(*keys, values, F.lit(sign).alias("sign"))
        for df, sign in ((old_df, -1), (new_df, 1))
    )
    diff_df = apply_with_skew_handling(
        partial(_diff_by_key, keys=keys), keys, reduce(DataFrame.union, tagged)
    )
    change_kind = (
        F.when(F.col("n_old") == 0, "added")
        .when(F.col("n_new") == 0, "removed")
        .otherwise("changed")
    )
    changed_cols = F.array_join(
        F.filter(
            F.lit(value_cols),
            lambda _, position: F.array_contains("positions", position),
        ),
        ",",
    )
    return diff_df.select(
        *keys,
        change_kind.alias("change_kind"),
        "n_old",
        "n_new",
        F.when(change_kind == "changed", changed_cols).alias("changed_columns"),
    )


def diff_release_tables(published: Layer, staged: Layer) -> DataFrame:
    """Union the ``find_changed_keys`` results for all three dashboard tables. Missing key columns are null."""
    changes = (
        find_changed_keys(published.read(dataset), staged.read(dataset), keys)
        .withColumnRenamed("wc_year", "edition_year")
        .withColumn("dataset", F.lit(dataset))
        for dataset, keys in TABLE_KEYS.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), changes
    ).select(
        "dataset",
        *TABLE_KEYS["general"],
        *TABLE_KEYS["scorers"],
        "change_kind",
        "n_old",
        "n_new",
        "changed_columns",
    )


def promote(
    staged: Layer, published: Layer, logs: Layer, release_name: str
) -> DataFrame:
    """Log the diff against the published tables under ``release_name``, then publish the staged tables.

    A completed change log is never overwritten, so a promotion that fails while publishing is safe to retry.
    """
    if not staged.holds(TABLE_KEYS):
        raise FileNotFoundError("The staged release is not complete")
    if not logs.holds([release_name]):
        logs.write(release_name, diff_release_tables(published, staged))
    published.write_all(TABLE_KEYS, staged.read)
    return logs.read(release_name)
