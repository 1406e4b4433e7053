"""Operators that filter, deduplicate and parse player lines, and join them to their editions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions import events
from scoreline.operators.groups import (
    apply_with_skew_handling,
    allow_copartitioned_joins,
)
from scoreline.operators.matches import filter_not_null, filter_with_match_id
from scoreline.sources.schemas import EDITION_KEY
from scoreline.sources.workspace import materialize

SIDE_KEY = ["match_id", "team_initials"]
PLAYER_KEY = ["team_initials", "player_name"]
APPEARANCE_KEY = ["match_id", *PLAYER_KEY]

# Deduplication key: a line that is resent with the same values in these columns is a duplicate.
LINE_KEY = [*APPEARANCE_KEY, "event_codes"]


def filter_identified_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null match id, team and player."""
    return filter_not_null(lines, *APPEARANCE_KEY)


def filter_goal_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a match id and at least one goal, including duplicates."""
    return filter_with_match_id(lines).filter(
        events.has_token(F.col("event_codes"), events.GOALS)
    )


def with_goal_counts(lines: DataFrame) -> DataFrame:
    """Add each line's ``goals`` and ``penalty_goals``. Duplicate tokens in ``event_codes`` count once."""
    event_codes = F.col("event_codes")
    return lines.withColumns(
        {
            "goals": events.count_tokens(event_codes, events.GOALS),
            "penalty_goals": events.count_tokens(event_codes, [events.PENALTY_GOAL]),
        }
    )


def get_distinct_goal_lines(lines: DataFrame) -> DataFrame:
    """Return the deduplicated goal lines with their ``goals`` and ``penalty_goals``.

    Tokens are counted without exploding ``event_codes``, so only goal lines are shuffled, once each.
    """
    return with_goal_counts(filter_goal_lines(lines).select(LINE_KEY).distinct())


def with_event_counts(
    lines: DataFrame, kinds_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a column per entry of ``kinds_by_column`` that counts the line's tokens of those kinds.

    Lines with matching tokens are deduplicated, keeping the maximum of each non-key column. Most lines have none,
    so their duplicates cannot affect a count and they skip the shuffle.
    """
    event_codes = F.col("event_codes")
    has_events = events.has_token(
        event_codes,
        sorted({kind for kinds in kinds_by_column.values() for kind in kinds}),
    )
    non_key_aggs = [
        F.max(name).alias(name) for name in lines.columns if name not in LINE_KEY
    ]
    counts = [
        events.count_tokens(event_codes, kinds).alias(name)
        for name, kinds in kinds_by_column.items()
    ]
    unmatched = lines.filter(event_codes.isNull() | ~has_events).withColumns(
        dict.fromkeys(kinds_by_column, F.lit(0))
    )
    return (
        lines.filter(has_events)
        .groupBy(LINE_KEY)
        .agg(*non_key_aggs, *counts)
        .unionByName(unmatched)
    )


def decode_events(lines: DataFrame) -> DataFrame:
    """Explode the deduplicated lines into one typed row per distinct token.

    Kind, minute and added minutes are null for a malformed token. It may still count as a goal,
    since that depends only on its first letter.
    """
    token = F.col("token")
    return (
        filter_not_null(lines, "match_id", "event_codes")
        .select(LINE_KEY)
        .distinct()
        .withColumn("token", F.explode(events.distinct_tokens(F.col("event_codes"))))
        .withColumns(
            {
                **events.parse_token(token),
                "goal": events.has_token(token, events.GOALS).cast("int"),
                "goal_penalty": events.has_token(token, [events.PENALTY_GOAL]).cast(
                    "int"
                ),
            }
        )
    )


def with_editions(
    df: DataFrame, matches: DataFrame, key: Sequence[str] = tuple(EDITION_KEY)
) -> DataFrame:
    """Join each row to every edition reported for its match, dropping rows that have none."""
    return df.join(
        filter_not_null(matches, "match_id", *key).select("match_id", *key).distinct(),
        "match_id",
    )


def get_goal_lines_with_edition(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the distinct goal lines of identified players, joined to their editions."""
    return with_editions(
        get_distinct_goal_lines(filter_identified_lines(lines)), matches
    )


def squad_members(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per edition, team and player name listed on a team sheet in that edition."""

    def get_distinct_members(
        appearances: DataFrame, team_sheets: DataFrame
    ) -> DataFrame:
        members = (
            appearances.join(team_sheets, SIDE_KEY)
            .select(*EDITION_KEY, *PLAYER_KEY)
            .distinct()
        )
        return members.sortWithinPartitions(
            "team_initials", *EDITION_KEY, "player_name"
        )

    appearances = filter_identified_lines(lines).select(APPEARANCE_KEY)
    team_sheets = materialize(
        with_editions(appearances.select(SIDE_KEY).distinct(), matches), "sheets"
    )
    with allow_copartitioned_joins(lines.sparkSession):
        return materialize(
            apply_with_skew_handling(
                get_distinct_members, ["team_initials"], appearances, team_sheets
            ),
            "members",
        )
