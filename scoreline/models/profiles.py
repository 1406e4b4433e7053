"""Cluster teams by goals scored, goals conceded and draw rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.matches import get_scored_reports, sides, aggregate_results
from scoreline.sources.workspace import materialize

_FEATURE_EXPRESSIONS = {
    "scored": "goals_for / played",
    "conceded": "goals_against / played",
    "draw_share": "d / played",
}


def cluster_teams(
    matches: DataFrame, n_clusters: int = 5, min_matches: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster teams with at least ``min_matches`` matches using k-means on standardised goal and draw rates."""
    teams = materialize(
        aggregate_results(sides(get_scored_reports(matches)), ["team_initials"])
        .filter(F.col("played") >= min_matches)
        .selectExpr(
            "team_initials",
            *(
                f"{expression} AS {feature}"
                for feature, expression in _FEATURE_EXPRESSIONS.items()
            ),
        ),
        "profiles",
    )
    feature_stats = teams.agg(
        *(
            F.struct(F.avg(feature), F.stddev_pop(feature))
            for feature in _FEATURE_EXPRESSIONS
        )
    ).first()
    scaled_features = [
        (F.col(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(_FEATURE_EXPRESSIONS, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return teams.withColumn("cluster_no", F.lit(0))

    team_vectors = teams.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=n_clusters, seed=seed, tol=0.02, maxIter=50, predictionCol="cluster_no"
    ).fit(team_vectors)
    return model.transform(team_vectors).drop("features")
