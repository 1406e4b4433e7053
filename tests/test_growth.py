"""Tests that jobs avoid unnecessary shuffling and scale partition counts with input size to prevent spills."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from scoreline.operators.groups import apply_with_skew_handling
from scoreline.session import SHUFFLE_PARTITIONS_KEY
from tests.support import assert_rows, edition, make_player_line, make_report

TEAMS = ["AAA", "BBB"]
NAMES = [letter * 5 for letter in "CDEFGHIJKLMN"]
MATCHES = range(1, 11)

# 240 player lines require three partitions at a limit of 100 rows each.
TABLES = {
    "editions": [edition(1, 2000, "Host")],
    "match_results": [make_report(match, *TEAMS, 12, 12) for match in MATCHES],
    "player_lines": [
        make_player_line(match, team, name, "G1'")
        for match in MATCHES
        for team in TEAMS
        for name in NAMES
    ],
}


@pytest.fixture(autouse=True)
def small_tasks(configure, monkeypatch):
    configure({SHUFFLE_PARTITIONS_KEY: "1"})
    for module in ("scoreline.session", "scoreline.operators.groups"):
        monkeypatch.setattr(f"{module}.MAX_ROWS_PER_TASK", 100)


@pytest.fixture
def stored(spark, monkeypatch) -> dict[str, SimpleNamespace]:
    """Record the ``path`` and configured shuffle ``partitions`` of the latest Parquet write for each table label."""
    writes = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        label = re.sub("-[0-9a-f]{32}", "", Path(path).name)
        writes[label] = SimpleNamespace(
            path=path, partitions=int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


@pytest.mark.parametrize("n_rows", [400, 1600])
def test_partition_size_stays_bounded_as_input_grows(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id div 2 AS team", "id")
    partition_ids = apply_with_skew_handling(
        lambda group: group, ["team"], df
    ).selectExpr("spark_partition_id() AS task")
    total_rows, max_partition_rows = (
        partition_ids.groupBy("task")
        .count()
        .selectExpr("sum(count)", "max(count)")
        .first()
    )
    assert total_rows == n_rows
    assert max_partition_rows < 200


def test_oversized_group_stays_distributed_across_partitions(spark):
    df = spark.range(800, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS team", "id"
    )
    partition_ids = apply_with_skew_handling(
        lambda group: group, ["team"], df
    ).selectExpr("spark_partition_id() AS task")
    total_rows, max_partition_rows = (
        partition_ids.groupBy("task")
        .count()
        .selectExpr("sum(count)", "max(count)")
        .first()
    )
    assert total_rows == 800
    assert max_partition_rows < 200


def test_player_linking_scales_partitions_with_player_line_count(spark, run, stored):
    people = run("link_players_across_teams", **TABLES).select(
        "team_initials", "person_name", "person_goals"
    )
    assert_rows(people, [(team, name, 10) for team in TEAMS for name in NAMES])
    assert stored["stints"].partitions == people.rdd.getNumPartitions() == 3
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "1"


def test_mart_build_scales_partitions_with_player_line_count(run, stored):
    facts = run("build_appearance_mart", **TABLES).select(
        "match_id", "team_initials", "player_name", "wc_name"
    )
    assert_rows(
        facts,
        [
            (match, team, name, "Host 2000")
            for match in MATCHES
            for team in TEAMS
            for name in NAMES
        ],
    )
    assert stored["appearances"].partitions == stored["facts"].partitions == 3


def test_squad_similarity_scales_partitions_with_player_line_count(run, stored):
    assert_rows(
        run("similar_squads", **TABLES), [(1, 2000, "AAA", 1, 2000, "BBB", 1.0)]
    )
    assert stored["members"].partitions == stored["placed"].partitions == 3


def test_release_scales_partitions_with_scorer_count(run, stored):
    names = [f"PLAYER {i}" for i in range(240)]
    late_report = make_report(8000, *TEAMS, 240, 0)
    lines = [
        make_player_line(
            8000, "AAA", name, "G1'", received_at=late_report["received_at"]
        )
        for name in names
    ]
    changes = run(
        "dashboard_release_diff",
        editions=TABLES["editions"],
        match_results=[late_report],
        player_lines=lines,
    )
    assert_rows(
        changes.select("player_name", "change_kind"),
        [(name, "added") for name in names],
    )
    assert stored["totals"].partitions == 3


def test_spelling_grouping_writes_sorted_names_and_scales_partitions(
    spark, run, stored
):
    names = ["A. ORT", "Al ORT", "Al ORX"]
    lines = [
        make_player_line(1, "AAA", name, shirt_number=shirt)
        for name in names
        for shirt in range(80, 0, -1)
    ]
    groups = run("player_spelling_groups", player_lines=lines)
    assert_rows(
        groups,
        [("AAA", shirt, name, "A. ORT", 3) for name in names for shirt in range(1, 81)],
    )
    spellings = spark.read.parquet(stored["names"].path).collect()
    assert spellings == sorted(spellings)
    assert stored["patterns"].partitions == 3


def test_transform_scales_partitions_with_largest_input(spark, run, stored):
    run("run_transform_stage", **TABLES)
    scorers = spark.read.parquet(stored["scorers"].path).select(
        "team_initials", "player_name", "total_goals"
    )
    assert_rows(scorers, [(team, name, 10) for team in TEAMS for name in NAMES])
    assert stored["scorers"].partitions == stored["teams"].partitions == 3


@pytest.mark.parametrize("n_goals", [0, 1])
def test_transform_partition_sizing_counts_lines_without_goal_or_match(
    run, stored, n_goals
):
    lines = [
        make_player_line(1, "AAA", "KAL"),
        make_player_line(None, None, None),
    ] * 120 + [make_player_line(1, "AAA", "ORT", "G1'")] * n_goals
    assert (
        run("transform_edition_scorers", **TABLES | {"player_lines": lines}).count()
        == n_goals
    )
    assert stored["scorers"].partitions == 3


def test_players_below_min_starts_are_filtered_out_before_pairing(spark, run, stored):
    starts = {
        "KAL": MATCHES,
        "ORT": [*MATCHES, 11],
        "VEN": [*MATCHES[1:], *MATCHES[1:]],
    }
    lines = [
        make_player_line(match, "AAA", name)
        for name, matches in starts.items()
        for match in matches
    ]
    assert_rows(
        run("teammate_pairs", player_lines=lines),
        [("AAA", "KAL", "ORT", 10, 10, 11, 10 / 11)],
    )
    retained_start_counts = (
        spark.read.parquet(stored["starts"].path).groupBy("player_name").count()
    )
    assert_rows(retained_start_counts, [("KAL", 10), ("ORT", 11)])
