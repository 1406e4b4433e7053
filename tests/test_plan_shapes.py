"""Physical plan tests for performance at scale: scan pruning, shuffle counts and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from scoreline.operators.joins import with_group_aggregates
from scoreline.operators.matches import get_latest_reports
from scoreline.plans import editions, scorers, standings
from scoreline.sources.archive import Archive
from scoreline.sources.rulebook import Rulebook
from tests.support import collect_row_counts


@pytest.fixture
def archive(spark, sample_archive, configure, as_on_a_cluster) -> Archive:
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return Archive(spark, sample_archive)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def find_table_scans(table: str, plan: str) -> list[str]:
    return [
        node
        for node in plan.splitlines()
        if "FileScan" in node and f"{table}.parquet" in node
    ]


def test_team_standings_scans_reports_once_without_forcing_broadcast(archive, plan_of):
    plan = plan_of(
        standings.team_standings(archive.matches, archive.editions, archive.rules)
    )
    (scan,) = find_table_scans("match_results", plan)
    assert "IsNotNull(match_id)" in scan
    assert not re.search("Broadcast|SinglePartition|Cartesian|Python", plan)


def test_team_standings_drops_report_metadata_before_shuffle(archive, plan_of):
    plan = plan_of(
        standings.team_standings(archive.matches, archive.editions, archive.rules)
    )
    after_shuffle, shuffle, _ = plan.partition("REPARTITION_BY_NUM")
    assert shuffle and "home_team_goals" in after_shuffle
    assert not re.search(
        "round_id|kickoff|stadium|attendance|received_at", after_shuffle
    )


def test_scorer_totals_prunes_unused_columns(archive, plan_of):
    plan = plan_of(
        scorers.compute_scorer_totals(
            archive.lines, archive.matches, archive.editions, archive.rules
        )
    )
    (lines_scan,), (reports_scan,) = find_table_scans(
        "player_lines", plan
    ), find_table_scans("match_results", plan)
    assert lines_scan.endswith(
        "struct<match_id:bigint,team_initials:string,player_name:string,event_codes:string>"
    )
    assert not re.search("stadium|goals|win_conditions", reports_scan)
    assert not re.search("Broadcast|SinglePartition|Cartesian|Python", plan)


def test_large_player_rule_set_adds_no_extra_scans(spark, archive, plan_of):
    unused_rules_df = spark.range(10_000, 15_000).selectExpr(
        "id",
        "'player'",
        "'exact'",
        "concat('NOBODY ', id)",
        "IF(id % 2 = 0, 'VLD', NULL)",
        "'SOMEBODY'",
    )
    rules = Rulebook(lambda _: archive.table("name_rules").union(unused_rules_df))
    inputs = archive.lines, archive.matches, archive.editions

    totals_df = scorers.compute_scorer_totals(*inputs, rules)
    editions_df = editions.edition_table(archive.editions, rules)
    assert (
        len(find_table_scans("player_lines", plan_of(totals_df)))
        == len(find_table_scans("editions", plan_of(editions_df)))
        == 1
    )
    assert plan_of(editions_df).count("Exchange") == 1
    assert collect_row_counts(totals_df) == collect_row_counts(
        scorers.compute_scorer_totals(*inputs, archive.rules)
    )
    assert collect_row_counts(editions_df) == collect_row_counts(
        editions.edition_table(archive.editions, archive.rules)
    )


def test_latest_reports_uses_single_shuffle_after_partial_aggregation(archive, plan_of):
    plan = plan_of(get_latest_reports(archive.matches))
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]


def test_group_aggregate_join_splits_skewed_partition(
    spark, configure, as_on_a_cluster, plan_of
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 20 = 0, id, NULL) AS key", "id"
    )
    result_df = with_group_aggregates(skewed_df, ["key"], size=F.count("*"))
    assert sum(row.size == 19_000 for row in result_df.collect()) == 19_000
    assert "skew=true" in plan_of(result_df)
