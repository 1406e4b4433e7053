"""Cross-table consistency checks between editions, match reports and player lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions import events, outcomes
from scoreline.operators.joins import null_safe_join
from scoreline.operators.lines import SIDE_KEY
from scoreline.operators.matches import (
    TEAM_GOALS_COLUMNS,
    TEAM_INITIALS_COLUMNS,
    filter_different_teams,
    filter_not_null,
    filter_with_match_id,
    knockout_result,
    get_latest_reports,
    sides,
    filter_with_score,
)
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import EDITION_KEY, PLACING_COLUMNS

# Maps each organiser-stated total to the corresponding column computed from the reports.
_STATED_TOTALS = {
    "matches_played": "counted_matches",
    "goals_scored": "counted_goals",
    "qualified_teams": "counted_teams",
}


def unmatched_sides(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """Find sides present only in the player lines (``unknown_match``, ``unknown_team``) or only in the reports."""
    lineup_sides = filter_with_match_id(lines).selectExpr(
        *SIDE_KEY, "false AS reported"
    )
    reported_sides = filter_not_null(
        sides(filter_with_match_id(matches)), "team_initials"
    ).selectExpr(*SIDE_KEY, "true AS reported")
    unmatched = (
        lineup_sides.union(reported_sides)
        .groupBy(SIDE_KEY)
        .agg(
            F.expr("count_if(NOT reported) AS n_lines"),
            F.expr("bool_or(reported) AS has_side"),
        )
        .filter("n_lines = 0 OR NOT has_side")
    )
    known_matches = (
        filter_with_match_id(matches)
        .select("match_id")
        .distinct()
        .withColumn("match_known", F.lit(True))
    )
    problem = (
        F.when(F.col("has_side"), "no_lines")
        .when(F.col("match_known"), "unknown_team")
        .otherwise("unknown_match")
    )
    return null_safe_join(unmatched, known_matches, ["match_id"], "left").select(
        *SIDE_KEY, problem.alias("problem"), "n_lines"
    )


def _count_lineup_goals(lines: DataFrame) -> DataFrame:
    """Count goals and own goals for each match and team with at least one player line."""
    event_codes = F.col("event_codes")
    has_goal = events.has_token(event_codes, [*events.GOALS, events.OWN_GOAL])
    # Lines without a goal only show that the lineup exists. Null their details so they deduplicate before the shuffle.
    masked_lines = filter_with_match_id(lines).select(
        *SIDE_KEY,
        *(
            F.when(has_goal, F.col(name)).alias(name)
            for name in ("player_name", "event_codes")
        ),
    )
    return (
        masked_lines.distinct()
        .groupBy("match_id", F.col("team_initials").alias("sheet_initials"))
        .agg(
            F.sum(events.count_tokens(event_codes, events.GOALS)).alias("scored"),
            F.sum(events.count_tokens(event_codes, [events.OWN_GOAL])).alias("gifted"),
        )
    )


def find_goal_mismatches(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """Find sides whose latest reported score differs from their players' goals plus the opponent's own goals.

    Matches without player lines are skipped, since there is nothing to reconcile against.
    """

    def build_side_struct(side: str, opponent: str) -> Column:
        return F.struct(
            F.col(f"{side}_team_initials").alias("team_initials"),
            F.col(f"{side}_team_goals").alias("reported_goals"),
            F.expr(f"sum(IF(sheet_initials = {side}_team_initials, scored, 0))").alias(
                "player_goals"
            ),
            F.expr(
                f"sum(IF(sheet_initials = {opponent}_team_initials, gifted, 0))"
            ).alias("own_goals"),
        )

    reports = filter_different_teams(filter_with_score(get_latest_reports(matches)))
    return (
        null_safe_join(_count_lineup_goals(lines), reports, ["match_id"])
        .groupBy("match_id", *TEAM_INITIALS_COLUMNS, *TEAM_GOALS_COLUMNS)
        .agg(
            F.array(
                build_side_struct("home", "away"), build_side_struct("away", "home")
            ).alias("sides")
        )
        .select("match_id", F.inline("sides"))
        .withColumn("difference", F.expr("reported_goals - player_goals - own_goals"))
        .filter("difference != 0")
    )


def reconcile_edition_totals(editions: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare each edition's stated match, goal and team totals with those computed from its latest reports.

    Preliminary matches are excluded because organisers omit them from their totals.
    """
    main_draw = get_latest_reports(matches).filter(
        "startswith(stage, 'Preliminary') IS NOT TRUE"
    )
    computed_totals = (
        sides(main_draw)
        .groupBy(EDITION_KEY)
        .agg(
            F.count_if("at_home").alias("counted_matches"),
            F.sum("team_goals").alias("counted_goals"),
            F.count_distinct("team_initials").alias("counted_teams"),
        )
    )
    mismatch_sql = " OR ".join(
        f"{stated} != {computed}" for stated, computed in _STATED_TOTALS.items()
    )
    incomplete_sql = " OR ".join(f"{stated} IS NULL" for stated in _STATED_TOTALS)
    status = (
        F.when(F.expr(mismatch_sql), "differs")
        .when(F.expr(incomplete_sql), "incomplete")
        .otherwise("ok")
    )
    return (
        editions.join(computed_totals, EDITION_KEY, "left")
        .fillna(0, list(_STATED_TOTALS.values()))
        .select(
            *EDITION_KEY,
            *(name for pair in _STATED_TOTALS.items() for name in pair),
            status.alias("status"),
        )
    )


def reconcile_placings(
    editions: DataFrame, matches: DataFrame, rules: Rulebook
) -> DataFrame:
    """Compare each edition's four stated placings with the results of its final and third-place match.

    The team table identifies champions by exact name match, so even a ``spelling`` difference limited to
    case or leading and trailing spaces drops a title from the dashboard.
    """
    ordinal = F.col("stage_ordinal")
    winner_place = F.when(ordinal == outcomes.FINAL, 1).when(
        ordinal == outcomes.THIRD_PLACE, 3
    )
    computed_placings = (
        sides(rules.with_stage_ordinal(get_latest_reports(matches)))
        .withColumn(
            "place", winner_place + (knockout_result() == outcomes.LOSS).cast("int")
        )
        .filter("place IS NOT NULL")
        .groupBy(*EDITION_KEY, "place")
        .agg(
            F.min("team_name").alias("played_team"),
            F.expr("min(team_name) != max(team_name) AS contested"),
        )
    )
    status = (
        F.when(F.isnull("played_team"), "not_decided")
        .when(F.col("contested"), "contested")
        .when(F.isnull("stated_team"), "not_stated")
        .when(F.expr("stated_team = played_team"), "ok")
        .when(F.expr("lower(trim(stated_team)) = lower(trim(played_team))"), "spelling")
        .otherwise("differs")
    )
    return (
        editions.select(
            *EDITION_KEY,
            F.posexplode(F.array(*PLACING_COLUMNS)).alias("place", "stated_team"),
        )
        .withColumn("place", F.col("place") + 1)
        .join(computed_placings, [*EDITION_KEY, "place"], "left")
        .select(
            *EDITION_KEY, "place", "stated_team", "played_team", status.alias("status")
        )
    )
