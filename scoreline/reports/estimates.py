"""Approximate monitoring metrics that trade a small error for a much smaller shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions import events
from scoreline.operators.lines import PLAYER_KEY, filter_identified_lines, with_editions
from scoreline.operators.matches import deduplicate_reports
from scoreline.sources.schemas import EDITION_KEY

# 2^14 registers give a standard error of 0.8%. The sketch of a small group stays sparse and nearly exact.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_players(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate distinct player counts overall (``detail_level`` 0), per competition (1) and per edition (2).

    Builds one HyperLogLog sketch per edition and merges the sketches for the coarser rollup levels.
    """
    player_hashes = filter_identified_lines(lines).select(
        "match_id", F.xxhash64(*PLAYER_KEY).alias("player")
    )
    return (
        with_editions(player_hashes, matches)
        .groupBy(EDITION_KEY)
        .agg(F.hll_sketch_agg("player", SKETCH_BITS).alias("sketch"))
        .rollup(EDITION_KEY)
        .agg(
            (len(EDITION_KEY) - F.bit_count(F.grouping_id())).alias("detail_level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_players"),
        )
        .select("detail_level", *EDITION_KEY, "approx_players")
    )


def estimate_attendance_quantiles(
    matches: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate attendance quantiles per competition and overall, within a relative rank error of 1 / ``accuracy``."""
    quantile_exprs = (f"crowds[{i}] AS {name}" for i, name in enumerate(QUANTILES))
    return (
        deduplicate_reports(matches.filter("attendance > 0"))
        .rollup("competition_id")
        .agg(
            (F.grouping_id() > 0).alias("is_total"),
            F.count("*").alias("n_matches"),
            F.percentile_approx("attendance", list(QUANTILES.values()), accuracy).alias(
                "crowds"
            ),
        )
        .selectExpr("is_total", "competition_id", "n_matches", *quantile_exprs)
    )


def frequent_scorers(lines: DataFrame, inverse_support: int = 2000) -> DataFrame:
    """Find raw player names with at least 1 / ``inverse_support`` of the feed's goal tokens, including duplicates.

    Map-side partial aggregation keeps the shuffle cheap enough to compute exact counts.
    """
    event_codes = F.col("event_codes")
    counts = (
        filter_identified_lines(lines)
        .filter(events.has_token(event_codes, events.GOALS))
        .groupBy(PLAYER_KEY)
        .agg(
            F.sum(F.size(events.extract_tokens(event_codes, events.GOALS))).alias(
                "approx_tokens"
            )
        )
    )
    total = counts.agg(F.sum("approx_tokens")).scalar()
    return counts.withColumn("total_tokens", total).filter(
        F.col("approx_tokens") * inverse_support >= F.col("total_tokens")
    )
