"""Fuzzy matching that finds spelling variants in the data, so that fewer rules have to be written by hand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions import spelling
from scoreline.operators.graph import with_component_id
from scoreline.operators.groups import (
    apply_with_skew_handling,
    allow_copartitioned_joins,
)
from scoreline.operators.joins import null_safe_join, with_group_aggregates
from scoreline.operators.lines import PLAYER_KEY
from scoreline.operators.matches import filter_not_null, filter_with_match_id, sides
from scoreline.operators.ranking import with_row_number
from scoreline.session import scaled_shuffle_partitions
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.workspace import materialize

_SHIRT_KEY = ["team_initials", "shirt_number"]
_SURNAME_SHIRT_KEY = ["surname", *_SHIRT_KEY]
_SKELETON_KEY = ["team_initials", "skeleton"]
_LANES = 6


def _with_smallest_member(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each group's ``smallest`` member, as a struct, and its ``group_size``."""
    return with_group_aggregates(
        df, ["group_id"], smallest=F.min(F.struct(*order_by)), group_size=F.count("*")
    )


def group_team_spellings(matches: DataFrame) -> DataFrame:
    """Group (team name, initials) pairs into connected components linked by shared names or initials."""
    label_cols = ["team_name", "team_initials"]
    labels = materialize(
        filter_not_null(sides(filter_with_match_id(matches)), *label_cols)
        .select(label_cols)
        .distinct(),
        "labels",
    )
    components = with_component_id(
        labels, "team_initials", labels.select("team_initials", "team_name")
    )
    return _with_smallest_member(components, label_cols).selectExpr(
        *label_cols,
        "smallest.team_name AS group_name",
        "smallest.team_initials AS group_initials",
        "group_size",
    )


def _surname_block_key(surname: Column) -> Column:
    """Build a blocking key from the surname, team and shirt number."""
    # Appending the length keeps the key unambiguous even if the values contain the separator.
    return F.concat_ws(" ", surname, *_SHIRT_KEY, F.length(surname))


def _with_surname(names: DataFrame) -> DataFrame:
    """Add the ``surname`` column if it is missing, falling back to the full name when no surname can be parsed."""
    if "surname" in names.columns:
        return names
    return names.withColumn(
        "surname", F.coalesce(spelling.surname(F.col("player_name")), "player_name")
    )


def _filter_shared_keys(df: DataFrame, *key: str) -> DataFrame:
    """Keep rows whose ``key`` is shared with another ``surname`` for the same team and shirt number."""
    surname_hash = F.xxhash64("surname")
    window = Window.partitionBy(*key, *_SHIRT_KEY)
    is_shared = F.min(surname_hash).over(window) != F.max(surname_hash).over(window)
    return df.withColumn("contested", is_shared).filter("contested").drop("contested")


def _build_typo_keys(names: DataFrame) -> DataFrame:
    """Return the single-edit patterns each surname shares with another. Only names with a matching half are expanded."""
    name = F.col("player_name")
    candidates = _filter_shared_keys(
        names.withColumn("half", F.explode(F.array(*spelling.hash_halves(name)))),
        "half",
    )
    # Hash to 128 bits, so that key size does not depend on name length.
    prefix_hash, suffix_hash = (
        F.xxhash64(*_SHIRT_KEY, part)
        for part in spelling.split_at_edit_position(name, F.col("hole"))
    )
    patterns = (
        candidates.drop("half")
        .distinct()
        .withColumn("hole", F.explode(spelling.edit_positions(name)))
        .withColumns({"before": prefix_hash, "after": suffix_hash})
        .drop("player_name", "hole")
    )
    return _filter_shared_keys(patterns, "before", "after")


def group_surname_typos(names: DataFrame, count_col: str | None = None) -> DataFrame:
    """Return each ``surname`` linked to another by one typo for the same team and shirt number, with a ``group_id``.

    If set, ``count_col`` is summed over all names with that surname and shirt, and the input may contain duplicates.
    If the ``surname`` column is missing, it is parsed from the names after the shuffle.
    """

    def build_keys(df: DataFrame) -> DataFrame:
        df = _with_surname(df)
        if count_col:
            df = df.groupBy(*_SURNAME_SHIRT_KEY, "player_name").agg(
                F.sum(count_col).alias(count_col)
            )
            df = df.withColumn(
                count_col, F.sum(count_col).over(Window.partitionBy(_SURNAME_SHIRT_KEY))
            )
        return _build_typo_keys(df)

    keys = materialize(
        apply_with_skew_handling(build_keys, _SHIRT_KEY, names), "patterns"
    )
    keys = keys.withColumn("family", _surname_block_key(F.col("surname")))
    families = keys.drop("before", "after").distinct()
    family_patterns = keys.select("family", F.struct("before", "after"))
    return with_component_id(families, "family", family_patterns).drop("family")


def group_player_spellings(lines: DataFrame) -> DataFrame:
    """Group spellings for the same team and shirt number that share a surname or differ by a single typo.

    Names are never compared pairwise. They are first blocked by surname into families, and families are
    linked when their names share a single-edit pattern.
    """

    def assign_groups(names: DataFrame, typo_groups: DataFrame) -> DataFrame:
        window = Window.partitionBy(
            F.coalesce("group_id", _surname_block_key(F.col("surname"))), *_SHIRT_KEY
        )
        return (
            _with_surname(names)
            .join(typo_groups, _SURNAME_SHIRT_KEY, "left")
            .withColumns(
                {
                    "group_name": F.min("player_name").over(window),
                    "group_size": F.count("*").over(window),
                }
            )
            .filter("group_size > 1")
            .select(*_SHIRT_KEY, "player_name", "group_name", "group_size")
        )

    spellings = (
        filter_not_null(lines, *PLAYER_KEY)
        .filter("shirt_number > 0")
        .select(*_SHIRT_KEY, "player_name")
        .distinct()
    )
    with scaled_shuffle_partitions(lines):
        # This sort order improves compression, both here and in downstream shuffles.
        names = materialize(
            spellings.sortWithinPartitions(*_SHIRT_KEY, "player_name"), "names"
        )
        groups = apply_with_skew_handling(
            assign_groups,
            _SHIRT_KEY,
            names,
            materialize(group_surname_typos(names), "linked"),
        )
        with allow_copartitioned_joins(lines.sparkSession):
            return materialize(groups, "groups")


def candidate_pairs(intact: DataFrame, garbled: DataFrame) -> DataFrame:
    """Pair each intact name with the garbled patterns it could match within the same team and skeleton.

    Character positions are assigned round-robin to a few buckets (lanes). An intact name is joined on its characters in
    the lanes with no replacement character, once per lane bitmask that occurs. There are at most 2 ** ``_LANES``
    bitmasks, even when all names of a given length share one skeleton, as in non-Latin scripts.
    """

    def build_block_key(name: Column) -> Column:
        mask = F.transform(
            F.sequence(F.lit(0), F.length(name) - 1),
            lambda pos: F.getbit("lanes", pos % _LANES) == 1,
        )
        return spelling.masked(name, mask).alias("block")

    lane_bits = F.expr(
        f"transform(places, (marked, at) -> shiftleft(int(marked), at % {_LANES}))"
    )
    patterns = garbled.select(*_SKELETON_KEY, "masked", "places").distinct()
    patterns = patterns.withColumn(
        "lanes", F.aggregate(lane_bits, F.lit(0), lambda acc, bit: acc.bitwiseOR(bit))
    )
    return (
        null_safe_join(
            intact, patterns.select(*_SKELETON_KEY, "lanes").distinct(), _SKELETON_KEY
        )
        .select("*", build_block_key(F.col("player_name")))
        .join(
            patterns.select("*", build_block_key(F.col("masked"))),
            [*_SKELETON_KEY, "lanes", "block"],
        )
    )


def find_garbled_name_repairs(lines: DataFrame) -> DataFrame:
    """Return each garbled player name with its most likely intact spelling from the same team.

    A candidate has a non-ASCII character wherever the garbled name has a replacement character, and matches elsewhere.
    """
    name = F.col("player_name")
    spellings = materialize(
        filter_not_null(lines, *PLAYER_KEY)
        .filter(spelling.has_non_ascii(name) | spelling.is_garbled(name))
        .groupBy(PLAYER_KEY)
        .agg(F.count("*").alias("n_lines"))
        .withColumn("skeleton", spelling.skeleton(name)),
        "spellings",
    )
    masked = spelling.masked(name, F.col("places"))
    garbled = spellings.filter(spelling.is_garbled(name)).withColumn(
        "places", spelling.replacement_char_mask(name)
    )
    garbled = garbled.withColumn("masked", masked)
    candidates = (
        candidate_pairs(spellings.filter(~spelling.is_garbled(name)), garbled)
        .filter(masked == F.col("masked"))
        .groupBy(*_SKELETON_KEY, "masked")
        .agg(
            F.count("*").alias("n_candidates"),
            F.expr("min(struct(-n_lines, player_name)).player_name AS repaired_name"),
        )
    )
    return garbled.join(candidates, [*_SKELETON_KEY, "masked"], "left").selectExpr(
        "team_initials",
        "player_name AS garbled_name",
        "n_lines",
        "zeroifnull(n_candidates) AS n_candidates",
        "repaired_name",
    )


def suggest_rules(lines: DataFrame, rules: Rulebook) -> DataFrame:
    """Generate ``name_rules`` rows that map garbled names to the canonical form of their intact spelling.

    Only names with exactly one candidate and no matching rule are included. Ids continue from the highest in use,
    starting with the rule that repairs the most lines.
    """
    unambiguous = (
        find_garbled_name_repairs(lines)
        .filter("n_candidates = 1")
        .withColumnRenamed("repaired_name", "player_name")
    )
    unmatched = rules.player_rules.with_rule_id(
        unambiguous, "garbled_name", "team_initials"
    ).filter("rule_id IS NULL")
    suggestions = rules.unify_player_names(unmatched).selectExpr(
        "garbled_name AS fit_text",
        "team_initials AS only_initials",
        "player_name AS new_name",
        "-n_lines AS rarity",
    )
    return with_row_number(
        suggestions, [], ["rarity", "only_initials", "fit_text"], "number"
    ).select(
        (rules.highest_name_rule_id() + F.col("number")).alias("rule_id"),
        F.lit("player").alias("rule_set"),
        F.lit("exact").alias("fit_kind"),
        "fit_text",
        "only_initials",
        "new_name",
    )
