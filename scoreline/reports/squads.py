"""Squad and teammate reports. A squad is the set of raw player names for one team in one edition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators import overlap
from scoreline.operators.groups import apply_with_skew_handling
from scoreline.operators.lines import (
    APPEARANCE_KEY,
    PLAYER_KEY,
    SIDE_KEY,
    filter_identified_lines,
    squad_members,
)
from scoreline.operators.periods import get_next_editions, yearly_window
from scoreline.session import scaled_shuffle_partitions
from scoreline.sources.schemas import EDITION_KEY
from scoreline.sources.workspace import materialize

_SQUAD_KEY = [*EDITION_KEY, "team_initials"]


def compute_retention(
    editions: DataFrame, matches: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute squad retention in the competition's next edition, for teams with a squad in both editions."""

    def is_in_next_edition(*keys: str) -> Column:
        return F.lead("edition_year").over(yearly_window(*keys)) == F.col("next_year")

    squad_counts = (
        squad_members(lines, matches)
        .join(get_next_editions(editions), EDITION_KEY)
        .withColumn("kept", is_in_next_edition(*PLAYER_KEY))
        .groupBy(*_SQUAD_KEY, "next_year")
        .agg(F.count("*").alias("n_players"), F.count_if("kept").alias("n_kept"))
    )
    retention = squad_counts.withColumns(
        {
            "n_new": F.lead("n_players").over(yearly_window("team_initials"))
            - F.col("n_kept"),
            "kept_share": F.expr("n_kept / n_players"),
            "returned": is_in_next_edition("team_initials"),
        }
    )
    return retention.filter("returned").drop("returned")


def get_regular_player_starts(lines: DataFrame, min_starts: int) -> DataFrame:
    """Return the distinct starts of players with at least ``min_starts`` starts for their team."""

    def filter_regular_players(starters: DataFrame) -> DataFrame:
        # The window co-locates and sorts each player's starts, so they compress well in downstream shuffles.
        player_window = Window.partitionBy(PLAYER_KEY).orderBy("match_id")
        n_starts = F.count("*").over(
            player_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        return (
            starters.distinct()
            .withColumn("regular", n_starts >= min_starts)
            .filter("regular")
            .drop("regular")
        )

    starters = (
        filter_identified_lines(lines).filter("line_up = 'S'").select(APPEARANCE_KEY)
    )
    return apply_with_skew_handling(filter_regular_players, ["team_initials"], starters)


def teammate_pairs(lines: DataFrame, min_starts: int = 10) -> DataFrame:
    """Find pairs of players who started at least ``min_starts`` matches together for the same team."""
    with scaled_shuffle_partitions(lines):
        starts = materialize(get_regular_player_starts(lines, min_starts), "starts")
        pairs = overlap.find_overlapping_pairs(starts, PLAYER_KEY, SIDE_KEY, min_starts)
    return pairs.selectExpr(
        "a.team_initials",
        "a.player_name AS player_a",
        "b.player_name AS player_b",
        "overlap AS starts_together",
        "a.size AS starts_a",
        "b.size AS starts_b",
        "overlap / (a.size + b.size - overlap) AS together_share",
    )


def similar_squads(
    matches: DataFrame, lines: DataFrame, threshold: float = 0.5, min_players: int = 11
) -> DataFrame:
    """Find all squad pairs with similar sets of player names, which indicate renamed teams or duplicate editions."""
    with scaled_shuffle_partitions(lines):
        pairs = overlap.find_similar_sets(
            squad_members(lines, matches),
            _SQUAD_KEY,
            "player_name",
            threshold,
            min_players,
        )
    aliases = dict(zip(_SQUAD_KEY, ("competition", "year", "team")))
    squad_key_exprs = (
        f"{side}.{column} AS {alias}_{side}"
        for side in "ab"
        for column, alias in aliases.items()
    )
    return pairs.selectExpr(*squad_key_exprs, "similarity")
