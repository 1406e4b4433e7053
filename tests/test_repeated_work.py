"""Tests that the main pipeline avoids redundant table scans and stage recomputation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scoreline.operators.groups import apply_with_skew_handling
from scoreline.operators.ranking import with_row_number
from scoreline.plans import scorers, transform
from scoreline.session import SHUFFLE_PARTITIONS_KEY, scaled_shuffle_partitions
from scoreline.sources.archive import Archive
from scoreline.sources.layers import Layer
from tests.support import (
    assert_rows,
    edition,
    make_player_line,
    make_report,
    collect_row_counts,
    make_df,
    write_archive,
)


@contextmanager
def metered(spark) -> Iterator[SimpleNamespace]:
    """Yield metrics for the block: executed ``stages`` and input ``rows``. Both counts are set only on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    planned_stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    executed_stages = [
        stage
        for stage in planned_stages
        if (info := tracker.getStageInfo(stage)) and info.numCompletedTasks
    ]
    metrics.stages = len(executed_stages)
    metrics.rows = sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in executed_stages
    )


@pytest.fixture
def transformed(spark, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path / "transformed"))


@pytest.fixture(params=[10_000, 1], ids=["small teams", "a large team"])
def any_team_size(request, monkeypatch):
    monkeypatch.setattr("scoreline.operators.groups.ROWS_PER_TASK", request.param)


def test_transform_scans_player_lines_once(spark, tmp_path, transformed, any_team_size):
    lines = [
        make_player_line(1, "AAA", f"PLAYER {number}") for number in range(1000)
    ] + [make_player_line(1, "AAA", "ORT", "G1' P2'")] * 2
    tables = {
        "editions": [edition(1, 2000, "Host")],
        "match_results": [make_report(1, "AAA", "BBB", 2, 0)],
    }
    archive = Archive(
        spark, write_archive(tmp_path / "archive", **tables, player_lines=lines)
    )
    with metered(spark) as metrics:
        outputs = transform.transform(archive.raw_layer, transformed, archive.rules)
    assert len(lines) <= metrics.rows < 2 * len(lines)
    assert_rows(outputs["scorers"], [(1, "Host 2000", "Aaa", "AAA", "ORT", 2, 1, 1)])


@pytest.mark.parametrize("root", ["hostile_archive", "empty_archive"])
def test_scorers_from_persisted_lines_match_direct_computation(
    request, spark, transformed, root
):
    archive = Archive(spark, request.getfixturevalue(root))
    outputs = transform.transform(
        archive.raw_layer, transformed, archive.rules, ["scorers"]
    )
    expected_df = scorers.edition_scorers(
        archive.lines, archive.matches, archive.editions, archive.rules
    )
    assert collect_row_counts(outputs["scorers"]) == collect_row_counts(expected_df)


@pytest.mark.parametrize("condition", ["true", "false"])
def test_goal_lines_use_disk_only_storage_and_are_unpersisted_on_failure(
    spark, hostile_archive, condition
):
    lines_df = Archive(spark, hostile_archive).lines.filter(condition)
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    with pytest.raises(OSError, match="outage"), scorers.goal_lines_at_hand(
        lines_df
    ) as persisted_df:
        assert (
            persisted_df.storageLevel.useDisk
            and not persisted_df.storageLevel.useMemory
        )
        raise OSError("outage")
    assert not persisted_df.storageLevel.useDisk
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == original_partitions


def test_session_remains_serializable_after_persisting_lines(spark, hostile_archive):
    java_io = spark._jvm.java.io
    with scorers.goal_lines_at_hand(Archive(spark, hostile_archive).lines):
        java_io.ObjectOutputStream(java_io.ByteArrayOutputStream()).writeObject(
            spark._jsparkSession
        )


@pytest.mark.parametrize("n_rows, team", [(1000, "id"), (1000, "NULL"), (0, "id")])
def test_group_sizes_are_computed_in_single_aggregation(
    spark, any_team_size, n_rows, team
):
    df = spark.range(n_rows, numPartitions=2).selectExpr(f"bigint({team}) AS team")
    with metered(spark) as metrics:
        counts_df = apply_with_skew_handling(
            lambda group_df: group_df.groupBy("team").count(), ["team"], df
        )
    assert metrics.stages <= 3
    assert metrics.rows == n_rows
    assert collect_row_counts(counts_df) == collect_row_counts(
        df.groupBy("team").count()
    )


def test_large_groups_stay_distributed_when_they_outnumber_shuffle_partitions(
    spark, configure, monkeypatch
):
    configure({SHUFFLE_PARTITIONS_KEY: "2"})
    for module in ("scoreline.session", "scoreline.operators.groups"):
        monkeypatch.setattr(f"{module}.MAX_ROWS_PER_TASK", 100)
    df = spark.range(1000, numPartitions=10).selectExpr("id % 5 AS team")
    partition_sizes = collect_row_counts(
        apply_with_skew_handling(lambda group_df: group_df, ["team"], df),
        F.spark_partition_id(),
    )
    assert list(partition_sizes.values()) == [100] * 10


def test_row_number_computes_group_sizes_once_on_skewed_data(spark):
    df = spark.range(1000).selectExpr("IF(id % 2 = 0, NULL, id) AS team", "id")
    with metered(spark) as metrics:
        actual = collect_row_counts(with_row_number(df, ["team"], ["id"], "n"))
    # One pass each for materialization, group sizing, sampling and the two windows, plus two over the skewed half.
    assert metrics.rows <= 6 * 1000
    assert actual == collect_row_counts(
        df.withColumn(
            "n", F.row_number().over(Window.partitionBy("team").orderBy("id"))
        )
    )


@pytest.mark.parametrize("n_rows", [0, 1, 60])
def test_row_number_distinguishes_partition_keys_by_null_position(spark, n_rows):
    keys = [("a", None)] * 50 + [
        (None, "a"),
        (None, None),
        ("a", "a"),
        ("", None),
        ("b", "c"),
    ] * 2
    df = make_df(
        spark, "x string, y string, position int", [(*key, 1) for key in keys[:n_rows]]
    )
    expected_df = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("x", "y").orderBy("position"))
    )
    assert collect_row_counts(
        with_row_number(df, ["x", "y"], ["position"], "n")
    ) == collect_row_counts(expected_df)


@pytest.mark.parametrize(
    "sizes, partitions", [((150, 250, 0), 3), ((250, 250), 3), ((0, 0), 1)]
)
def test_shuffle_scaling_counts_tables_in_one_pass_including_nulls_and_duplicates(
    spark, configure, monkeypatch, sizes, partitions
):
    configure({SHUFFLE_PARTITIONS_KEY: "1"})
    monkeypatch.setattr("scoreline.session.MAX_ROWS_PER_TASK", 100)
    tables = [spark.range(size).selectExpr(f"NULL AS column_{size}") for size in sizes]
    with metered(spark) as metrics, scaled_shuffle_partitions(*tables):
        assert int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)) == partitions
    assert metrics.stages <= 2
