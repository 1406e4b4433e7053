"""Reports on goal counts and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions import events
from scoreline.operators.joins import null_safe_join
from scoreline.operators.lines import (
    APPEARANCE_KEY,
    SIDE_KEY,
    filter_identified_lines,
    get_distinct_goal_lines,
    with_editions,
)
from scoreline.operators.matches import (
    filter_different_teams,
    filter_not_null,
    get_latest_reports,
    get_scored_reports,
    sides,
)
from scoreline.sources.schemas import EDITION_KEY

# Inclusive bounds of each 15-minute bucket, plus one bucket for extra time.
MINUTE_BUCKETS = [(1, 15), (16, 30), (31, 45), (46, 60), (61, 75), (76, 90), (91, 120)]


def rollup(matches: DataFrame) -> DataFrame:
    """Aggregate matches, teams and goals overall (``detail_level`` 0) and by competition, edition and stage (3)."""
    dimensions = [*EDITION_KEY, "stage"]
    aggregates = (
        sides(get_scored_reports(matches))
        .rollup(dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("detail_level"),
            F.count_if("at_home").alias("n_matches"),
            F.count_distinct("team_initials").alias("n_teams"),
            F.sum("team_goals").alias("goals"),
            F.expr("count_if(at_home AND team_goals > opponent_goals) AS home_wins"),
            F.expr("count_if(at_home AND team_goals = opponent_goals) AS draws"),
        )
    )
    measures = [
        "n_matches",
        "n_teams",
        "goals",
        "home_wins",
        "draws",
        "goals / n_matches AS goals_per_match",
    ]
    return aggregates.selectExpr("detail_level", *dimensions, *measures)


def minute_profile(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Count each competition's goals per 15-minute bucket. Stoppage-time goals are assigned to their base minute."""
    token, minute = F.col("token"), F.col("minute")
    bucket = F.coalesce(
        *(
            F.when(minute.between(start, end), f"{start}-{end}")
            for start, end in MINUTE_BUCKETS
        ),
        F.lit("unknown"),
    )
    return (
        with_editions(
            get_distinct_goal_lines(filter_identified_lines(lines)),
            matches,
            ["competition_id"],
        )
        .withColumn(
            "token",
            F.explode(
                F.array_distinct(
                    events.extract_tokens(F.col("event_codes"), events.GOALS)
                )
            ),
        )
        .withColumn("minute", events.extract_minute(token, events.GOALS))
        .groupBy("competition_id", bucket.alias("band"))
        .agg(
            F.count("*").alias("goals"),
            F.count_if(token.startswith(events.PENALTY_GOAL)).alias("penalty_goals"),
        )
        .withColumn(
            "goal_share",
            F.col("goals") / F.sum("goals").over(Window.partitionBy("competition_id")),
        )
    )


def comeback_wins(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """Find comeback wins among matches whose timed goals reconcile with the latest reported score.

    Goals in the same minute are aggregated, which also limits a match's running score to 1,000 rows.
    """
    goal_types = [*events.GOALS, events.OWN_GOAL]
    event_codes = F.col("event_codes")
    goals = (
        filter_not_null(lines, *SIDE_KEY)
        .filter(events.has_token(event_codes, goal_types))
        .select(
            *APPEARANCE_KEY,
            F.explode(events.extract_timed_tokens(event_codes, goal_types)).alias(
                "token"
            ),
        )
        .distinct()
        .withColumnRenamed("team_initials", "scorer_initials")
    )
    winners = sides(filter_different_teams(get_latest_reports(matches))).filter(
        "team_goals > opponent_goals"
    )
    is_goal_for_winner = F.expr("scorer_initials = team_initials") != F.col(
        "token"
    ).startswith(events.OWN_GOAL)
    group_columns = [*SIDE_KEY, "team_goals", "opponent_goals"]
    goals_by_minute = (
        null_safe_join(goals, winners.filter("opponent_goals > 0"), ["match_id"])
        .filter("scorer_initials IN (team_initials, opponent_initials)")
        .groupBy(
            *group_columns,
            events.extract_minute(F.col("token"), goal_types).alias("minute"),
        )
        .agg(
            F.count_if(is_goal_for_winner).alias("scored"),
            F.count_if(~is_goal_for_winner).alias("conceded"),
        )
    )
    net_goals = F.expr("scored - conceded")
    lead = F.col("lead")
    return (
        goals_by_minute.withColumn(
            "lead",
            F.sum(net_goals).over(Window.partitionBy("match_id").orderBy("minute")),
        )
        .groupBy(group_columns)
        .agg(
            F.expr(
                "sum(scored) = team_goals AND sum(conceded) = opponent_goals AS adds_up"
            ),
            F.max(-lead).cast("int").alias("largest_deficit"),
            F.max(F.when((lead > 0) & (lead - net_goals <= 0), F.col("minute"))).alias(
                "lead_minute"
            ),
        )
        .filter("adds_up AND largest_deficit > 0")
        .select(*SIDE_KEY, "largest_deficit", "lead_minute")
    )
