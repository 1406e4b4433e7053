"""Build the dashboard tables using only the transformed layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.outcomes import CHAMPION
from scoreline.operators.periods import get_next_editions
from scoreline.operators.ranking import dense_rank_by_count
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.workspace import materialize

# Dashboard labels for a champion with no result in the next edition.
NO_NEXT_EDITION = "No WC Available"
ABSENT_FROM_NEXT_EDITION = "Not Qualified"


def champions(teams: DataFrame, editions: DataFrame, rules: Rulebook) -> DataFrame:
    """Return each champion with the stage it or its successor state reached in the competition's next edition.

    A null final stage is preserved if the team participated. If the next edition has a null name, the
    team is treated as absent.
    """
    merged_df = rules.merge_successors(teams)
    next_editions_df = get_next_editions(editions).withColumnRenamed(
        "edition_year", "wc_year"
    )
    next_results_df = merged_df.select(
        "competition_id",
        F.col("wc_year").alias("next_year"),
        "team_name",
        F.struct("wc_name", "final_stage").alias("defence"),
    )
    next_stage = (
        F.when(F.isnotnull("defence.wc_name"), F.col("defence.final_stage"))
        .when(F.isnull("next_year"), NO_NEXT_EDITION)
        .otherwise(ABSENT_FROM_NEXT_EDITION)
    )
    return (
        merged_df.filter(F.col("final_stage") == CHAMPION)
        .join(next_editions_df, ["competition_id", "wc_year"], "left")
        .join(next_results_df, ["competition_id", "next_year", "team_name"], "left")
        .select(
            "competition_id",
            "team_name",
            "wt",
            "team_goals",
            "wc_name",
            "wc_year",
            "final_stage",
            next_stage.alias("final_stage_next_wc"),
        )
    )


def rank_alltime_scorers(scorers: DataFrame) -> DataFrame:
    """Sum goals per player and team name across all editions, and dense-rank by total goals."""
    totals_df = scorers.groupBy("player_name", "team_name").agg(
        *(
            F.sum(measure).alias(measure)
            for measure in ("total_goals", "total_penalty_goals")
        )
    )
    return dense_rank_by_count(
        materialize(totals_df, "totals"), "total_goals", "ranking"
    )


def count_titles_per_country(editions: DataFrame) -> DataFrame:
    """Count editions per winner. Editions with an unknown winner are grouped under null."""
    return editions.groupBy("winner").agg(F.count("*").alias("total_titles"))
