"""Player-level reports. There is no player ID, so players are keyed by team initials and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions import events
from scoreline.operators.joins import null_safe_join
from scoreline.operators.lines import (
    APPEARANCE_KEY,
    LINE_KEY,
    PLAYER_KEY,
    SIDE_KEY,
    get_goal_lines_with_edition,
    filter_identified_lines,
    with_event_counts,
)
from scoreline.operators.matches import filter_with_match_id
from scoreline.operators.periods import yearly_window
from scoreline.operators.ranking import rank_by_scores
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import EDITION_KEY
from scoreline.sources.workspace import materialize

FULL_TIME = 90


def top_scorers(
    lines: DataFrame, matches: DataFrame, rules: Rulebook, max_rank: int = 3
) -> DataFrame:
    """Return each edition's top scorers. Players with equal goals share a rank, and ties at the cutoff are kept."""
    totals = (
        rules.unify_player_names(get_goal_lines_with_edition(lines, matches))
        .groupBy(*EDITION_KEY, *PLAYER_KEY)
        .agg(F.sum("goals").alias("total_goals"))
    )
    return rank_by_scores(totals, EDITION_KEY, ["total_goals"], "place").filter(
        F.col("place") <= max_rank
    )


def careers(lines: DataFrame, matches: DataFrame, rules: Rulebook) -> DataFrame:
    """Aggregate each player's matches, starts, goals, hat-tricks, cards and active years by canonical name."""
    event_types_by_metric = {
        "goals": events.GOALS,
        "yellow_cards": [events.YELLOW_CARD],
        "red_cards": [events.RED_CARD],
    }
    lines = filter_identified_lines(lines).selectExpr(
        *LINE_KEY, "line_up = 'S' AS started"
    )
    appearances = (
        rules.unify_player_names(with_event_counts(lines, event_types_by_metric))
        .groupBy(APPEARANCE_KEY)
        .agg(
            F.bool_or("started").alias("started"),
            *(F.sum(name).alias(name) for name in event_types_by_metric),
        )
    )
    match_years = (
        filter_with_match_id(matches)
        .groupBy("match_id")
        .agg(
            F.min("edition_year").alias("first_year"),
            F.max("edition_year").alias("last_year"),
        )
    )
    return (
        null_safe_join(appearances, match_years, ["match_id"], "left")
        .groupBy(PLAYER_KEY)
        .agg(
            F.count("*").alias("n_matches"),
            F.count_if("started").alias("n_starts"),
            F.sum("goals").alias("goals"),
            F.expr("count_if(goals >= 3) AS hat_tricks"),
            F.sum("yellow_cards").alias("yellow_cards"),
            F.sum("red_cards").alias("red_cards"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )


def pitch_time(lines: DataFrame) -> DataFrame:
    """Count each player's playing intervals and minutes in normal time, and the team's goals in those intervals.

    Each side's goals are pre-aggregated by minute into an array of at most 90 entries to avoid join fan-out.
    """
    lines = filter_identified_lines(lines)
    event_codes = F.col("event_codes")
    start_minute = F.when(F.col("line_up") == "S", 0).otherwise(
        events.first_minute(event_codes, [events.SUBSTITUTED_IN])
    )
    end_minute = events.first_minute(
        event_codes, [events.SUBSTITUTED_OUT, events.RED_CARD]
    )
    playing_intervals = (
        lines.filter("line_up = 'S' OR event_codes IS NOT NULL")
        .groupBy(APPEARANCE_KEY)
        .agg(
            F.min(start_minute).alias("since"),
            F.least(F.min(end_minute), F.lit(FULL_TIME)).alias("until"),
        )
        .filter("until > since")
    )
    goal_minutes = (
        lines.filter(events.has_token(event_codes, events.GOALS))
        .select(
            *APPEARANCE_KEY,
            F.explode(events.extract_timed_tokens(event_codes, events.GOALS)).alias(
                "token"
            ),
        )
        .distinct()
        .groupBy(
            *SIDE_KEY,
            events.extract_minute(F.col("token"), events.GOALS).alias("minute"),
        )
        .count()
        .filter(F.col("minute").between(1, FULL_TIME))
        .groupBy(SIDE_KEY)
        .agg(F.collect_list(F.struct("minute", "count")).alias("goals"))
    )
    goals_in_interval = F.expr(
        "aggregate(goals, 0L, (n, g) -> n + IF(g.minute > since AND g.minute <= until, g.count, 0))"
    )
    return (
        null_safe_join(playing_intervals, goal_minutes, SIDE_KEY, "left")
        .groupBy(PLAYER_KEY)
        .agg(
            F.count("*").alias("n_spells"),
            F.expr("sum(until - since) AS minutes_played"),
            F.zeroifnull(F.sum(goals_in_interval)).alias("team_goals"),
        )
    )


def record_progression(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each competition's all-time scoring record holders after every year with a goal, including ties.

    A holder's running total reached exactly the record in that year or earlier. Joining records to running totals
    on the goal count therefore avoids forward-filling totals through years in which a player did not score.
    """
    running_totals = materialize(
        get_goal_lines_with_edition(lines, matches)
        .groupBy(*EDITION_KEY, *PLAYER_KEY)
        .agg(
            F.sum(F.sum("goals")).over(yearly_window(*PLAYER_KEY)).alias("career_goals")
        ),
        "careers",
    )
    previous_max = F.max("best").over(
        yearly_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    scoring_records = (
        running_totals.groupBy(EDITION_KEY)
        .agg(F.max("career_goals").alias("best"))
        .select(
            *EDITION_KEY,
            F.greatest("best", previous_max).alias("career_goals"),
            (F.col("best") > F.zeroifnull(previous_max)).alias("is_new_record"),
        )
    )
    return (
        running_totals.withColumnRenamed("edition_year", "reached_in")
        .join(scoring_records, ["competition_id", "career_goals"])
        .filter("reached_in <= edition_year")
        .select(*EDITION_KEY, *PLAYER_KEY, "career_goals", "is_new_record")
    )
