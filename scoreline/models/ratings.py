"""Team ratings adjusted for opponent strength.

Matches are first aggregated per pair of teams. Ratings are kept in a DataFrame, so the number of teams
is not limited by one machine's memory.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.graph import page_rank
from scoreline.operators.joins import null_safe_join
from scoreline.operators.matches import (
    filter_different_teams,
    filter_not_null,
    get_scored_reports,
    sides,
    aggregate_results,
)
from scoreline.session import fixed_shuffle_partitions
from scoreline.sources.workspace import materialize

ELO_START = 1500
ELO_SCALE = 400
# The yearly rating change is this weight times the mean of (actual - expected) score, over at least this many matches.
ELO_YEAR_WEIGHT, ELO_MIN_MATCHES = 320, 10

# Smoothing prior added to observed and expected goals. It shrinks the factors of teams with few matches towards 1.
PRIOR_GOALS = 5


def compute_win_pagerank(
    matches: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score teams by PageRank over loser-to-winner edges, so that wins against strong teams count more."""
    edges = (
        get_scored_reports(filter_different_teams(matches))
        .selectExpr(
            "IF(home_team_goals < away_team_goals, home_team_initials, away_team_initials) AS source",
            "IF(home_team_goals < away_team_goals, away_team_initials, home_team_initials) AS target",
            "home_team_goals != away_team_goals AS decided",
        )
        .groupBy("source", "target")
        .agg(F.count_if("decided").alias("weight"))
    )
    return page_rank(edges, damping, iterations).selectExpr(
        "node AS team_initials",
        "weight_in AS n_wins",
        "weight_out AS n_losses",
        "score",
    )


def _update_ratings_for_year(
    ratings: DataFrame, matchups: DataFrame, snapshot_col: str
) -> DataFrame:
    """Update each ``team``'s ``rating`` from one year's matchups and copy it to the new column ``snapshot_col``.

    The previous ratings are read only once, so several years can be chained in one query plan.
    """
    pair_window = Window.partitionBy(
        F.least("team", "opponent"), F.greatest("team", "opponent")
    ).orderBy("team")
    rating_diff = F.col("rating") - F.coalesce(
        F.lag("rating").over(pair_window), F.lead("rating").over(pair_window)
    )
    residual = F.col("earned") - F.col("played") / (
        1 + 10 ** (-rating_diff / ELO_SCALE)
    )
    delta_sql = f"{ELO_YEAR_WEIGHT} * nvl(sum(surprise), 0) / greatest({ELO_MIN_MATCHES}, sum(played))"
    agg_exprs = {name: f"max({name})" for name in ratings.columns if name != "team"}
    agg_exprs["rating"] = agg_exprs[snapshot_col] = f"max(rating) + {delta_sql}"
    joined = ratings.join(matchups, "team", "left").withColumn("surprise", residual)
    return joined.groupBy("team").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )


def compute_elo_ratings(matches: DataFrame, checkpoint_interval: int = 4) -> DataFrame:
    """Compute each team's Elo rating after every year in which it played.

    All matches in a year use the ratings from the start of that year, so each year is one parallel step. Each batch of
    ``checkpoint_interval`` years runs as one job. Shuffle partitions are sized up front from the busiest year, since
    adaptive query execution would replan the whole chain after every shuffle.
    """
    reports = get_scored_reports(
        filter_different_teams(filter_not_null(matches, "edition_year"))
    )
    pairs = aggregate_results(
        sides(reports), ["edition_year", "team_initials", "opponent_initials"]
    ).selectExpr(
        "team_initials AS team",
        "opponent_initials AS opponent",
        "played",
        "w + d / 2 AS earned",
        "edition_year",
    )
    matchups = materialize(
        pairs.repartitionByRange("edition_year", "team", "opponent"),
        "meetings",
        "edition_year",
    )
    seasons = materialize(
        matchups.groupBy("team", "edition_year").agg(F.sum("played").alias("played")),
        "seasons",
    )
    ratings = materialize(
        seasons.select("team").distinct().withColumn("rating", F.lit(float(ELO_START))),
        "ratings",
    )
    matchup_counts = dict(matchups.groupBy("edition_year").count().collect())
    years = sorted(matchup_counts)

    history = [ratings.selectExpr("team", "0 AS edition_year", "rating").limit(0)]
    with fixed_shuffle_partitions(
        matches.sparkSession, ratings.count() + max(matchup_counts.values(), default=0)
    ):
        for start in range(0, len(years), checkpoint_interval):
            snapshot_years = {
                f"after_{step}": year
                for step, year in enumerate(years[start : start + checkpoint_interval])
            }
            ratings = ratings.select("team", "rating")
            for snapshot_col, year in snapshot_years.items():
                ratings = _update_ratings_for_year(
                    ratings, matchups.filter(f"edition_year = {year}"), snapshot_col
                )
            ratings = materialize(ratings, "ratings")
            stack_args = ", ".join(
                f"int({year}), {snapshot_col}"
                for snapshot_col, year in snapshot_years.items()
            )
            history.append(
                ratings.selectExpr(
                    "team", f"stack({len(snapshot_years)}, {stack_args})"
                )
            )
    season_ratings = seasons.join(
        reduce(DataFrame.union, history), ["team", "edition_year"]
    )
    return season_ratings.withColumnRenamed("team", "team_initials")


def _fit_factor(
    fixtures: DataFrame, role: str, other_role: str, other_factors: DataFrame
) -> DataFrame:
    """Fit each team's factor as attacker or defender, holding the factors of the other role fixed."""
    return (
        null_safe_join(fixtures, other_factors.toDF(other_role, "factor"), [other_role])
        .groupBy(F.col(role).alias("team_initials"))
        .agg(
            F.expr(
                f"(sum(goals) + {PRIOR_GOALS}) / (sum(base_goals * factor) + {PRIOR_GOALS}) AS factor"
            )
        )
    )


def _combine_team_factors(**factors: DataFrame) -> DataFrame:
    """Join per-team factor DataFrames into one DataFrame with a column per factor."""
    renamed = (factor.toDF("team_initials", name) for name, factor in factors.items())
    return reduce(lambda left, right: left.join(right, "team_initials"), renamed)


def fit_goal_strengths(
    matches: DataFrame, tolerance: float = 0.005, max_iterations: int = 200
) -> DataFrame:
    """Fit each team's ``attack`` and ``leakiness`` (defensive weakness) in a Poisson model of goals.

    A side's expected goals are the home or away mean, times its own attack, times the opponent's leakiness.
    The two factors are fitted alternately until the largest relative change in leakiness is within ``tolerance``.
    """
    reports = get_scored_reports(
        filter_different_teams(matches).filter(
            "least(home_team_goals, away_team_goals) >= 0"
        )
    )
    pairs = materialize(
        aggregate_results(
            sides(reports), ["team_initials", "opponent_initials", "at_home"]
        ),
        "pairs",
    )
    home_mean, away_mean = (
        pairs.filter("at_home")
        .selectExpr("sum(goals_for) / sum(played)", "sum(goals_against) / sum(played)")
        .first()
    )
    fixtures = pairs.select(
        F.col("team_initials").alias("attacker"),
        F.col("opponent_initials").alias("defender"),
        F.col("goals_for").alias("goals"),
        (
            F.col("played") * F.when(F.col("at_home"), home_mean).otherwise(away_mean)
        ).alias("base_goals"),
    )
    team_totals = pairs.groupBy("team_initials").agg(
        *(F.sum(name).alias(name) for name in ("played", "goals_for", "goals_against"))
    )

    leakiness = team_totals.select("team_initials", F.lit(1.0).alias("factor"))
    for _ in range(max_iterations):
        attack = _fit_factor(fixtures, "attacker", "defender", leakiness)
        refitted = _fit_factor(fixtures, "defender", "attacker", attack)
        factors = materialize(
            _combine_team_factors(
                attack=attack, leakiness=leakiness, refitted=refitted
            ),
            "strengths",
        )
        max_change, scale_ratio = factors.selectExpr(
            "max(abs(refitted / leakiness - 1))", "sum(attack) / sum(refitted)"
        ).first()
        if max_change is None or max_change <= tolerance:
            return team_totals.join(factors.drop("refitted"), "team_initials")
        # Both factors have the same sum at convergence. Rescale, since alternating updates alone approach that slowly.
        leakiness = factors.select(
            "team_initials", F.col("refitted") * math.sqrt(scale_ratio)
        )
    raise RuntimeError(
        f"Team strengths did not settle within {max_iterations} iterations"
    )
