"""Predict home win, draw and away win probabilities using only data from before the match day."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions import outcomes
from scoreline.operators.matches import (
    TEAM_GOALS_COLUMNS,
    TEAM_INITIALS_COLUMNS,
    TEAM_NAME_COLUMNS,
    get_dated_results,
    sides,
)
from scoreline.sources.workspace import materialize

# Outcome labels in model class order, mapped to their probability columns.
OUTCOMES = {"H": "p_home", "D": "p_draw", "A": "p_away"}

# Clip goal margins, since an extreme margin carries little more signal than a clear win.
MAX_MARGIN = 3
# Each team starts with a prior of this many draws, to avoid extreme estimates from small samples.
PRIOR_MATCHES = 10
RECENT_DAYS = 4 * 365
# Probability floor, so that no outcome is assigned zero probability.
MIN_PROBABILITY = 1e-4

_STRENGTH_FEATURES = ["alltime", "recent", "experience"]


def _compute_prematch_strength(results: DataFrame) -> DataFrame:
    """Compute each team's all-time mean margin, recent mean margin and experience before each match day.

    Matches are pre-aggregated by day, so each team's window partition has at most one row per day.
    """
    margin = outcomes.margin(F.col("team_goals"), F.col("opponent_goals"))
    clipped_margin = F.greatest(F.least(margin, F.lit(MAX_MARGIN)), F.lit(-MAX_MARGIN))
    daily_totals = (
        sides(results)
        .groupBy("team_initials", "day")
        .agg(F.count("*").alias("n"), F.sum(clipped_margin).alias("margin"))
    )

    team_window = Window.partitionBy("team_initials").orderBy("day")

    def cumulative_sum(lag_days: int, column: str) -> Column:
        return F.zeroifnull(
            F.sum(column).over(
                team_window.rangeBetween(Window.unboundedPreceding, -lag_days)
            )
        )

    n_matches = cumulative_sum(1, "n")
    total_margin = cumulative_sum(1, "margin")
    n_recent = n_matches - cumulative_sum(RECENT_DAYS, "n")
    recent_margin = total_margin - cumulative_sum(RECENT_DAYS, "margin")
    strength = F.struct(
        (total_margin / (n_matches + PRIOR_MATCHES)).alias("alltime"),
        (recent_margin / (n_recent + PRIOR_MATCHES)).alias("recent"),
        F.log1p(n_matches).alias("experience"),
    )
    return daily_totals.select("team_initials", "day", strength.alias("strength"))


def _build_examples(matches: DataFrame) -> DataFrame:
    """Build one example per match, with the outcome as ``label`` and home-minus-away strengths as ``features``."""
    day = F.unix_date(F.col("kickoff").cast("date")).alias("day")
    results = materialize(
        get_dated_results(matches).select(
            "match_id",
            day,
            *TEAM_NAME_COLUMNS,
            *TEAM_INITIALS_COLUMNS,
            *TEAM_GOALS_COLUMNS,
        ),
        "results",
    )
    strengths = _compute_prematch_strength(results)
    home_margin = outcomes.margin(*map(F.col, TEAM_GOALS_COLUMNS))
    return (
        results.join(
            strengths.toDF("home_team_initials", "day", "home"),
            ["home_team_initials", "day"],
        )
        .join(
            strengths.toDF("away_team_initials", "day", "away"),
            ["away_team_initials", "day"],
        )
        .select(
            "match_id",
            "day",
            (1 - F.signum(home_margin)).cast("int").alias("label"),
            F.array(
                *(F.expr(f"home.{name} - away.{name}") for name in _STRENGTH_FEATURES)
            ).alias("features"),
        )
    )


def predict_outcomes(matches: DataFrame, train_before: str = "2016-01-01") -> DataFrame:
    """Fit a multinomial logistic regression on matches before ``train_before``; predict probabilities for the rest."""
    examples = materialize(_build_examples(matches), "examples")
    is_training = F.col("day") < F.unix_date(F.lit(train_before).cast("date"))

    # Laplace prior: add one all-zero example per outcome, so a model can be fitted with little or no history.
    prior = matches.sparkSession.range(len(OUTCOMES), numPartitions=1).select(
        F.col("id").cast("int").alias("label"),
        F.array_repeat(F.lit(0.0), len(_STRENGTH_FEATURES)).alias("features"),
    )
    training = examples.filter(is_training).select(prior.columns).union(prior)
    vector_cols = {"features": array_to_vector("features")}
    model = LogisticRegression(family="multinomial", regParam=1e-3, tol=1e-4).fit(
        training.withColumns(vector_cols)
    )

    probabilities = vector_to_array("probability")
    smoothed = (
        MIN_PROBABILITY + (1 - len(OUTCOMES) * MIN_PROBABILITY) * probabilities[i]
        for i in range(len(OUTCOMES))
    )
    return model.transform(
        examples.filter(~is_training).withColumns(vector_cols)
    ).select(
        "match_id",
        F.get(F.lit(list(OUTCOMES)), "label").alias("outcome"),
        *(
            probability.alias(name)
            for probability, name in zip(smoothed, OUTCOMES.values())
        ),
    )
