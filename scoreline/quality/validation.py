"""Match report validation: invalid rows, conflicting versions, unknown stages and misclassified results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.outcomes import LEAGUE_STAGES
from scoreline.functions.text import first_word
from scoreline.operators.joins import null_safe_join
from scoreline.operators.matches import (
    TEAM_GOALS_COLUMNS,
    TEAM_INITIALS_COLUMNS,
    TEAM_NAME_COLUMNS,
    deduplicate_reports,
    filter_with_match_id,
)
from scoreline.plans.standings import get_sides_with_results, build_result_columns
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import EDITION_KEY

VALID = "valid"


def with_verdict(matches: DataFrame, editions: DataFrame, rules: Rulebook) -> DataFrame:
    """Add a ``verdict`` column holding each report's first failed check, or ``valid``."""
    failure_conditions = {
        "no_id": "match_id IS NULL",
        "no_edition": "edition_known IS NULL",
        "no_team": " OR ".join(
            f"{column} IS NULL"
            for column in [*TEAM_NAME_COLUMNS, *TEAM_INITIALS_COLUMNS]
        ),
        "same_team": "home_team_initials = away_team_initials",
        "bad_score": "(home_team_goals >= 0 AND away_team_goals >= 0) IS NOT TRUE",
        "unknown_stage": "stage_ordinal IS NULL",
    }
    verdict = F.coalesce(
        *(
            F.when(F.expr(condition), reason)
            for reason, condition in failure_conditions.items()
        ),
        F.lit(VALID),
    )
    known_editions = editions.select(*EDITION_KEY, F.lit(True).alias("edition_known"))
    enriched_reports = rules.with_stage_ordinal(matches).join(
        known_editions, EDITION_KEY, "left"
    )
    return enriched_reports.select(*matches.columns, verdict.alias("verdict"))


def split_by_verdict(validated_reports: DataFrame, output_path: str) -> DataFrame:
    """Write the reports to the ``split=valid`` and ``split=quarantine`` partitions in one pass and return both.

    Fails if ``output_path`` already exists.
    """
    labelled_reports = validated_reports.withColumn(
        "split", F.when(F.col("verdict") == VALID, VALID).otherwise("quarantine")
    )
    labelled_reports.write.partitionBy("split").parquet(output_path)
    return validated_reports.sparkSession.read.schema(labelled_reports.schema).parquet(
        output_path
    )


def count_verdicts(validated_reports: DataFrame) -> DataFrame:
    """Count rows and distinct matches per competition and verdict."""
    return validated_reports.groupBy("competition_id", "verdict").agg(
        F.count("*").alias("n_rows"), F.count_distinct("match_id").alias("n_matches")
    )


def find_conflicting_reports(matches: DataFrame) -> DataFrame:
    """Find matches with conflicting versions, which the standings double-count, and list the differing columns."""
    value_columns = [column for column in matches.columns if column != "match_id"]
    # Wrap each value in a struct so that min and max do not skip nulls.
    has_conflict = {
        column: F.expr(f"min(struct(`{column}`)) != max(struct(`{column}`))")
        for column in value_columns
    }
    # Most matches have only one row, so pre-filter to duplicate IDs.
    duplicate_ids = (
        filter_with_match_id(matches).groupBy("match_id").count().filter("count > 1")
    )
    return (
        null_safe_join(
            filter_with_match_id(matches), duplicate_ids, ["match_id"], "left_semi"
        )
        .groupBy(matches.columns)
        .count()
        .groupBy("match_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.concat_ws(
                ",", *(F.when(has_conflict[column], column) for column in value_columns)
            ).alias("differing_columns"),
            F.greatest(*(has_conflict[column] for column in TEAM_GOALS_COLUMNS)).alias(
                "score_differs"
            ),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter("n_versions > 1")
    )


def stage_coverage(matches: DataFrame, rules: Rulebook) -> DataFrame:
    """Return each stage label's usage counts, rule and ordinal. Rule and ordinal are null if no rule matches."""
    label_counts = (
        deduplicate_reports(matches)
        .groupBy("stage")
        .agg(
            F.count("*").alias("n_reports"),
            F.count_distinct("competition_id").alias("n_competitions"),
        )
    )
    coverage = rules.stage_rules.with_rule_id(
        rules.with_stage_ordinal(label_counts), "stage"
    )
    return coverage.select(
        "stage", "rule_id", "stage_ordinal", "n_reports", "n_competitions"
    )


def misjudged_sides(matches: DataFrame, rules: Rulebook) -> DataFrame:
    """Find sides whose published result would change under the repaired result logic, with the ``cause``."""
    repaired_columns = build_result_columns(repaired=True)
    is_decided_by_goals = F.col("stage_ordinal").isin(LEAGUE_STAGES) | (
        first_word(F.col("win_conditions")) == ""
    )
    cause = (
        F.when(is_decided_by_goals, "incomplete_score")
        .when(F.isnull("win_conditions"), "missing_text")
        .when(repaired_columns["result_tiebreak"].isNotNull(), "name_of_several_words")
        .otherwise("no_winner_named")
    )
    return (
        get_sides_with_results(matches, rules)
        .withColumns({"repaired_result": repaired_columns["result"], "cause": cause})
        .filter("result IS DISTINCT FROM repaired_result")
        .selectExpr(
            "match_id",
            *EDITION_KEY,
            "team_name",
            "team_initials",
            "win_conditions",
            "result AS published_result",
            "repaired_result",
            "cause",
        )
    )
