"""Build per-edition scorer rankings from encoded player events."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.blocks import dense_rank, with_window_columns
from scoreline.operators.groups import (
    apply_with_skew_handling,
    allow_copartitioned_joins,
)
from scoreline.operators.lines import (
    LINE_KEY,
    PLAYER_KEY,
    SIDE_KEY,
    filter_goal_lines,
    get_distinct_goal_lines,
)
from scoreline.operators.matches import filter_with_match_id, sides
from scoreline.plans.editions import build_edition_lookup
from scoreline.session import SHUFFLE_PARTITIONS_KEY, configured, estimate_partitions
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import EDITION_KEY, TRANSFORMED_LAYER

_EDITION_NAME_KEY = ["competition_id", "wc_name"]


@contextmanager
def goal_lines_at_hand(lines: DataFrame) -> Iterator[DataFrame]:
    """Persist and yield the player lines with goals, with shuffle partitions sized for the unfiltered row count.

    The scorer table scans its input up to three times but needs only this small subset, so the source is read
    once. The subset is cached on executor disk with its input partitioning, so it uses no memory and no task
    receives more rows than it originally read.
    """
    spark = lines.sparkSession
    # Avoid an Observation object: it makes the session unserializable, and Spark ML serializes it with some models.
    goal_lines_df = filter_goal_lines(
        lines.select(LINE_KEY).observe("n_lines", F.count("*"))
    )
    try:
        goal_lines_df.persist(StorageLevel.DISK_ONLY).write.format("noop").mode(
            "append"
        ).save()
        n_lines = (
            goal_lines_df._jdf.queryExecution()
            .observedMetrics()
            .apply("n_lines")
            .getLong(0)
        )
        with configured(
            spark, {SHUFFLE_PARTITIONS_KEY: str(estimate_partitions(spark, n_lines))}
        ):
            yield goal_lines_df
    finally:
        goal_lines_df.unpersist()


def compute_scorer_totals(
    lines: DataFrame, matches: DataFrame, editions: DataFrame, rules: Rulebook
) -> DataFrame:
    """Sum goals and penalty goals per edition, team and player, using normalized team and player names.

    Goals for a side with no matching report are kept with a null edition and team name. If the reports of a
    match conflict on the edition or team name, its goals are counted under each version.
    """

    def aggregate_goals(goal_lines: DataFrame, team_sides: DataFrame) -> DataFrame:
        teams_df = team_sides.select(
            *SIDE_KEY, *EDITION_KEY, "wc_name", "team_name"
        ).distinct()
        goals_df = get_distinct_goal_lines(goal_lines).join(teams_df, SIDE_KEY, "left")
        return (
            rules.unify_player_names(rules.repair_team_names(goals_df))
            .groupBy(*_EDITION_NAME_KEY, "team_name", *PLAYER_KEY)
            .agg(
                F.sum("goals").alias("total_goals"),
                F.sum("penalty_goals").alias("total_penalty_goals"),
            )
        )

    reports_df = filter_with_match_id(matches).join(
        build_edition_lookup(editions), EDITION_KEY, "left"
    )
    return apply_with_skew_handling(
        aggregate_goals, ["team_initials"], filter_goal_lines(lines), sides(reports_df)
    )


def edition_scorers(
    lines: DataFrame, matches: DataFrame, editions: DataFrame, rules: Rulebook
) -> DataFrame:
    """Build the scorer table: ``compute_scorer_totals`` dense-ranked per edition by goals, then team initials.

    Only teammates with equal goals share a rank. A skewed window partition (one large edition, or the goals
    with a null edition) is ranked in blocks.
    """
    totals_df = compute_scorer_totals(lines, matches, editions, rules).withColumn(
        "fewer_goals", F.negative("total_goals")
    )
    rank_keys = ["fewer_goals", "team_initials"]
    with allow_copartitioned_joins(lines.sparkSession):
        ranked_df = with_window_columns(
            totals_df,
            _EDITION_NAME_KEY,
            [*rank_keys, "player_name"],
            ranking=dense_rank(rank_keys),
        )
    return ranked_df.withColumn("ranking", F.col("ranking").cast("int")).select(
        TRANSFORMED_LAYER["scorers"].names
    )
