"""Reports that compare the editions of a competition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions import outcomes
from scoreline.functions.text import parse_dotted_number
from scoreline.operators.matches import (
    filter_not_null,
    filter_with_match_id,
    get_scored_reports,
    sides,
)
from scoreline.operators.periods import get_next_editions, yearly_window
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import EDITION_KEY, PLACING_COLUMNS

_PLACING_COUNT_COLUMNS = ["n_first", "n_second", "n_third", "n_fourth"]


def compute_trends(editions: DataFrame) -> DataFrame:
    """Compute each edition's attendance and goals per match, and compare its attendance with earlier editions."""

    def average_per_match(total_column: str) -> Column:
        return F.when(
            F.col("matches_played") > 0, F.try_divide(total_column, "matches_played")
        )

    spectators = F.col("spectators")
    previous_max = F.max(spectators).over(
        yearly_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return editions.withColumn(
        "spectators", parse_dotted_number(F.col("attendance"))
    ).select(
        *EDITION_KEY,
        spectators,
        average_per_match("spectators").alias("spectators_per_match"),
        average_per_match("goals_scored").alias("goals_per_match"),
        (spectators - F.lag(spectators).over(yearly_window())).alias(
            "spectators_change"
        ),
        F.coalesce(spectators > previous_max, spectators.isNotNull()).alias(
            "is_record"
        ),
    )


def medal_table(editions: DataFrame, rules: Rulebook) -> DataFrame:
    """Rank each competition's teams by their top-four finishes, with the longest gap between titles.

    Each edition has only four placings, so a competition is small enough for one shuffle and plain window functions.
    """
    placings = rules.merge_placings(editions).select(
        *EDITION_KEY,
        F.posexplode(F.array(*PLACING_COLUMNS)).alias("medal", "team_name"),
    )
    title_year = F.when(F.col("medal") == 0, F.col("edition_year"))
    ranking_window = Window.partitionBy("competition_id").orderBy(
        *(F.desc(column) for column in _PLACING_COUNT_COLUMNS)
    )
    return (
        filter_not_null(placings, "team_name")
        .repartition("competition_id")
        .withColumn(
            "wait",
            F.try_subtract(
                title_year, F.lag(title_year).over(yearly_window("team_name", "medal"))
            ),
        )
        .groupBy("competition_id", "team_name")
        .agg(
            *(
                F.count_if(F.col("medal") == index).alias(column)
                for index, column in enumerate(_PLACING_COUNT_COLUMNS)
            ),
            F.max(title_year).alias("last_title_year"),
            F.max("wait").alias("longest_wait"),
        )
        .withColumn("ranking", F.dense_rank().over(ranking_window))
    )


def host_performance(editions: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare each host's or co-host's results in the hosted edition with those in the competition's other years."""
    hosts = editions.selectExpr(
        "*",
        "explode(array_remove(array_distinct(split(country, '/')), '')) AS host_name",
    )
    host_placings = hosts.select(
        *EDITION_KEY,
        "host_name",
        F.lit(True).alias("hosted"),
        outcomes.get_placing(F.col("host_name"), PLACING_COLUMNS).alias("place"),
    )
    results = sides(
        get_scored_reports(filter_not_null(matches, *EDITION_KEY))
    ).selectExpr(
        *EDITION_KEY, "team_name AS host_name", "team_goals > opponent_goals AS won"
    )
    host_window = Window.partitionBy("competition_id", "host_name")
    return (
        host_placings.unionByName(results, allowMissingColumns=True)
        .groupBy(*EDITION_KEY, "host_name")
        .agg(
            F.max("hosted").alias("hosted"),
            F.max("place").alias("place"),
            F.count("won").alias("played"),
            F.count_if("won").alias("wins"),
        )
        .withColumns(
            {
                f"other_{name}": F.sum(name).over(host_window) - F.col(name)
                for name in ("played", "wins")
            }
        )
        .filter("hosted")
        .drop("hosted")
    )


def stage_transitions(
    editions: DataFrame, matches: DataFrame, rules: Rulebook
) -> DataFrame:
    """Compute transition frequencies between the stages a team reached in consecutive editions."""
    team_entries = (
        filter_not_null(
            sides(rules.with_stage_ordinal(filter_with_match_id(matches))),
            "team_initials",
        )
        .groupBy(*EDITION_KEY, "team_initials")
        .agg(F.max("stage_ordinal").alias("reach"))
        .join(get_next_editions(editions), EDITION_KEY)
    )
    team_window = yearly_window("team_initials")
    is_in_next_edition = F.lead("edition_year").over(team_window) == F.col("next_year")
    status = (
        F.when(F.isnull("next_year"), "no_edition")
        .when(is_in_next_edition, "played")
        .otherwise("absent")
    )
    return (
        team_entries.select(
            "reach",
            status.alias("next_status"),
            F.when(is_in_next_edition, F.lead("reach").over(team_window)).alias(
                "next_reach"
            ),
        )
        .groupBy("reach", "next_status", "next_reach")
        .agg(F.count("*").alias("n_entries"))
        .withColumn(
            "entry_share",
            F.col("n_entries") / F.sum("n_entries").over(Window.partitionBy("reach")),
        )
    )
