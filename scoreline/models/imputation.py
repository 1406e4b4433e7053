"""Imputation of match attendance and player positions.

A row's own value is always held out from its prediction. This avoids target leakage, so predictions are comparable
for known and missing values, and a large gap between a known value and its prediction flags a suspect value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions import events
from scoreline.operators.joins import null_safe_join
from scoreline.operators.lines import PLAYER_KEY, filter_identified_lines
from scoreline.operators.matches import get_latest_reports
from scoreline.sources.schemas import EDITION_KEY
from scoreline.sources.workspace import materialize

FOLDS = 5

# Attendance factors as (grouping keys, prior weight), in fitting order. The prior weight is the number of
# matches at which the observed effect is shrunk by half.
ATTENDANCE_FACTORS = [
    (["competition_id"], 1),
    (["stage"], 5),
    (EDITION_KEY, 5),
    (["home_team_initials"], 30),
]

POSITIONS = ["DF", "FW", "GK", "MF"]


def predict_attendance(matches: DataFrame) -> DataFrame:
    """Return the known attendance and an out-of-fold prediction for each match.

    Log attendance is modelled as the global mean plus one shrunken effect per factor, each fitted on the residuals
    of the preceding factors. Matches are assigned to folds by id hash. Each fold has its own model, trained only
    on the other folds, and all models are fitted together as separate columns.
    """
    fit_cols = [f"fit_{fold}" for fold in range(FOLDS)]
    attendance = materialize(
        get_latest_reports(matches).selectExpr(
            "match_id",
            *dict.fromkeys(key for keys, _ in ATTENDANCE_FACTORS for key in keys),
            "IF(attendance > 0, attendance, NULL) AS known_attendance",
            f"int(pmod(xxhash64(match_id), {FOLDS})) AS fold",
        ),
        "crowds",
    )
    targets = [
        f"IF(fold != {fold}, ln(known_attendance), NULL)" for fold in range(FOLDS)
    ]
    means = attendance.selectExpr(
        *(f"zeroifnull(avg({target}))" for target in targets)
    ).first()
    attendance = attendance.withColumns(
        {fit_col: F.lit(mean) for fit_col, mean in zip(fit_cols, means)}
    )

    for keys, prior_weight in ATTENDANCE_FACTORS:
        shrunken_means = (
            F.expr(
                f"zeroifnull(sum({target} - {fit_col})) / (count({target}) + {prior_weight}) AS {fit_col}_effect"
            )
            for fit_col, target in zip(fit_cols, targets)
        )
        updated = null_safe_join(
            attendance, attendance.groupBy(keys).agg(*shrunken_means), keys
        ).withColumns(
            {fit_col: F.expr(f"{fit_col} + {fit_col}_effect") for fit_col in fit_cols}
        )
        attendance = materialize(updated.select(attendance.columns), "crowds")

    out_of_fold_fit = F.get(F.array(*fit_cols), "fold")
    return attendance.select(
        "match_id",
        "known_attendance",
        F.exp(out_of_fold_fit).alias("predicted_attendance"),
    )


def _best_position(scores: list[Column]) -> Column:
    """Return the position with the highest score, breaking ties alphabetically."""
    return F.get(
        F.lit(POSITIONS),
        F.array_position(F.array(*scores), F.greatest(*scores)).cast("int") - 1,
    )


def _build_player_features(lines: DataFrame) -> DataFrame:
    """Compute each player's ``known_position``, most frequent shirt number, and binned start, goal and card rates."""
    event_codes = F.col("event_codes")
    rate_conditions = {
        "starts": F.col("line_up") == "S",
        "goals": events.has_token(event_codes, events.GOALS),
        "cards": events.has_token(event_codes, [events.YELLOW_CARD, events.RED_CARD]),
    }
    count_conditions = {
        **rate_conditions,
        **{position: F.col("player_position") == position for position in POSITIONS},
    }
    players = (
        filter_identified_lines(lines)
        .groupBy(
            *PLAYER_KEY, F.expr("IF(shirt_number > 0, shirt_number, NULL) AS shirt")
        )
        .agg(
            F.count("*").alias("n"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .groupBy(PLAYER_KEY)
        .agg(
            # The fraction breaks ties in favour of the lower shirt number, and is null if the number is missing.
            F.expr("max_by(shirt, n + 0.5 / double(shirt)) AS shirt"),
            *(F.sum(name).alias(name) for name in ["n", *count_conditions]),
        )
    )
    position_counts = [F.col(position) for position in POSITIONS]
    return players.select(
        *PLAYER_KEY,
        F.when(F.greatest(*position_counts) > 0, _best_position(position_counts)).alias(
            "known_position"
        ),
        "shirt",
        F.concat_ws(
            " ", *(F.expr(f"string(ceil(3 * {name} / n))") for name in rate_conditions)
        ).alias("habits"),
    )


def predict_positions(lines: DataFrame) -> DataFrame:
    """Return the known and predicted position for each player.

    Uses naive Bayes over the most frequent shirt number and the binned start, goal and card rates. The model consists
    of player counts, so subtracting the player's own contribution gives an exact leave-one-out prediction.
    """
    players = materialize(_build_player_features(lines), "players")
    indicators = {
        position: F.col("known_position").eqNullSafe(position).cast("int")
        for position in POSITIONS
    }
    counts = F.struct(
        *(
            F.sum(indicator).alias(position)
            for position, indicator in indicators.items()
        )
    )

    with_counts = players.withColumn("overall", players.agg(counts).scalar())
    for feature in ("shirt", "habits"):
        with_counts = null_safe_join(
            with_counts,
            players.groupBy(feature).agg(counts.alias(f"same_{feature}")),
            [feature],
        )

    def get_smoothed_count(counts_col: str, position: str) -> Column:
        return F.col(counts_col)[position] - indicators[position] + 1.0

    scores = [
        get_smoothed_count("same_shirt", p)
        * get_smoothed_count("same_habits", p)
        / get_smoothed_count("overall", p)
        for p in POSITIONS
    ]
    return with_counts.select(
        *PLAYER_KEY,
        "known_position",
        _best_position(scores).alias("predicted_position"),
    )
