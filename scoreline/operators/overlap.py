"""Exact joins of sets by their overlap, without pairing all sets that share a common item.

Both joins use prefix filtering (Chaudhuri, Ganti, Kaushik 2006; Xiao, Wang, Lin, Yu 2008). With items sorted
from rare to common, two sets that share k items must share one outside the last k - 1 of either. So the most
common items, where pairing would explode, produce no candidates and are only looked up afterwards.

``members`` has one distinct row per set and item. They are read twice, so costly ones should be materialized first.
Results name a pair's sets by the structs ``a`` < ``b`` of their key columns and ``size``. No set is ever collected
into one row or task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.joins import null_safe_join
from scoreline.operators.ranking import with_row_number
from scoreline.sources.workspace import materialize

# An item that is in at most this many sets makes so few candidates that looking it up later would cost more.
MAX_RARE_ITEM_FREQUENCY = 16

# Keeps floating-point error in a bound from losing a pair. The final test uses no slack.
_EPSILON = 1e-6


def _assign_set_ids(
    members: DataFrame, set_key: Sequence[str], item_key: Sequence[str], min_size: int
) -> tuple[DataFrame, DataFrame]:
    """The sets of at least ``min_size`` items, each with a ``set_id``, and their members under that id."""
    sizes = (
        members.groupBy(*set_key)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    sets = materialize(
        sizes.withColumn("set_id", F.monotonically_increasing_id()), "sets"
    )
    # A merge join leaves each set's members together, so they compress well from here on.
    numbered = members.join(sets.hint("merge"), list(set_key)).select(
        "set_id", "size", *item_key
    )
    return sets, materialize(numbered, "numbered")


def _restore_set_keys(pairs: DataFrame, sets: DataFrame, measure: str) -> DataFrame:
    """Turn the ids ``x`` and ``y`` back into the sets' keys."""
    names = sets.select("set_id", F.struct(sets.drop("set_id").columns))
    named = pairs.join(names.toDF("x", "x_name"), "x").join(
        names.toDF("y", "y_name"), "y"
    )
    return named.selectExpr(
        "least(x_name, y_name) AS a", "greatest(x_name, y_name) AS b", measure
    )


def _filter_frequent_items(
    members: DataFrame, item_key: Sequence[str], n_sets: int
) -> DataFrame:
    """The members whose item is in more than ``n_sets`` sets, with a ``rarity`` that is lowest for the commonest."""
    items = (
        members.groupBy(*item_key)
        .agg(F.expr("-count(*) AS rarity"))
        .filter(F.col("rarity") < -n_sets)
    )
    return null_safe_join(members, items, item_key)


def find_overlapping_pairs(
    members: DataFrame,
    set_key: Sequence[str],
    item_key: Sequence[str],
    min_overlap: int,
) -> DataFrame:
    """All pairs of sets whose ``overlap`` is at least ``min_overlap`` items."""
    sets, members = _assign_set_ids(members, set_key, item_key, min_overlap)

    def of(role: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.col("set_id").alias(role), *item_key)

    # A limit on row_number is applied in every task before the shuffle, so a huge set sends few rows.
    place = F.row_number().over(
        Window.partitionBy("set_id").orderBy("rarity", *item_key)
    )
    common = _filter_frequent_items(
        members, item_key, MAX_RARE_ITEM_FREQUENCY
    ).withColumn("place", place)
    suffixes = materialize(common.filter(F.col("place") < min_overlap), "suffixes")
    all_rare = suffixes.isEmpty()

    prefixes = (
        members
        if all_rare
        else members.join(suffixes, ["set_id", *item_key], "left_anti")
    )
    shared = of("x", prefixes).join(of("y", prefixes), list(item_key)).filter("x < y")
    overlaps = shared.groupBy("x", "y").agg(F.count("*").alias("overlap"))
    if not all_rare:
        in_x_suffix = overlaps.join(of("x", suffixes), "x").join(
            of("y", members), ["y", *item_key]
        )
        in_y_suffix_only = overlaps.join(of("y", suffixes), "y").join(
            of("x", prefixes), ["x", *item_key]
        )
        looked_up = in_x_suffix.unionByName(in_y_suffix_only).selectExpr("x", "y", "1L")
        overlaps = (
            overlaps.union(looked_up)
            .groupBy("x", "y")
            .agg(F.sum("overlap").alias("overlap"))
        )
    return _restore_set_keys(
        overlaps.filter(F.col("overlap") >= min_overlap), sets, "overlap"
    )


def _find_prefix_candidates(
    placed: DataFrame, item: str, threshold: float
) -> DataFrame:
    """Sets ``x`` and ``y`` that may be similar, once for each item in both their prefixes. The smaller of the two is x.

    Sets that share an item by chance grow with the square of its frequency, so they are dropped before any shuffle.
    Each item sets one bit of a signature, and a bit in which two signatures differ proves an item that only one set
    has (bitmap filtering; Sandes, Teodoro, Melo 2020).
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(item), F.lit(64))
    )
    share = threshold / (1 + threshold)

    def in_prefix(needed_share: float) -> Column:
        return F.col("place") + _EPSILON >= needed_share * F.col("size")

    signatures = placed.groupBy("set_id").agg(F.bit_or(bit).alias("bits"))
    signed = materialize(
        null_safe_join(placed.filter(in_prefix(threshold)), signatures, ["set_id"]),
        "prefixes",
    )

    def of(role: str, rows: DataFrame) -> DataFrame:
        described = (
            F.col(name).alias(f"{role}_{name}") for name in ("size", "place", "bits")
        )
        return rows.select(F.col("set_id").alias(role), *described, item)

    most_differences = (1 - 2 * share) * (F.col("x_size") + F.col("y_size"))
    return (
        of("x", signed.filter(in_prefix(2 * share)))
        .join(of("y", signed), item)
        .filter("x_size < y_size OR x_size = y_size AND x < y")
        .filter(F.col("x_size") + _EPSILON >= threshold * F.col("y_size"))
        .filter(F.expr("bit_count(x_bits ^ y_bits)") <= most_differences + _EPSILON)
    )


def find_similar_sets(
    members: DataFrame,
    set_key: Sequence[str],
    item: str,
    threshold: float,
    min_size: int,
) -> DataFrame:
    """All pairs of sets of at least ``min_size`` items whose Jaccard ``similarity`` is at least ``threshold``."""
    sets, members = _assign_set_ids(members, set_key, [item], min_size)
    # Counted from the commonest item, a place is also the most that can be shared from that item on.
    placed = with_row_number(
        _filter_frequent_items(members, [item], 1),
        ["set_id"],
        ["rarity", item],
        "place",
    )
    placed = materialize(placed.drop("rarity"), "placed")

    # Similar sets share at least this part of their summed sizes.
    share = threshold / (1 + threshold)
    sizes = F.col("x_size") + F.col("y_size")
    pair = ["x", "y", "x_size", "y_size"]
    candidates = (
        _find_prefix_candidates(placed, item, threshold)
        .groupBy(pair)
        .agg(F.expr("count(*) + least(min(x_place), min(y_place)) - 1 AS most_overlap"))
        .filter(F.col("most_overlap") + _EPSILON >= share * sizes)
    )
    similarities = (
        candidates.join(placed.select(F.col("set_id").alias("x"), item), "x")
        .join(placed.select(F.col("set_id").alias("y"), item), ["y", item])
        .groupBy(pair)
        .agg((F.count("*") / (sizes - F.count("*"))).alias("similarity"))
    )
    return _restore_set_keys(
        similarities.filter(F.col("similarity") >= threshold), sets, "similarity"
    )
