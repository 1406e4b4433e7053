"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries, failures and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from scoreline import sql
from scoreline.sources.archive import Archive
from scoreline.sources.keyed_table import CommitLog
from scoreline.streaming import replay
from scoreline.streaming.goals import GoalAttribution, LiveScorers, find_skewed_matches
from scoreline.streaming.job import STATE_DEFAULTS
from scoreline.streaming.matches import (
    LateReports,
    LiveStandings,
    MatchStates,
    ReportLanding,
)
from tests import hostile
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_rows,
    day,
    make_archive_df,
    make_player_line,
    make_report,
    write_archive,
)

TABLES = hostile.generate_tables(seed=2, n_matches=150)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(
        spark, write_archive(tmp_path / "archive", name_rules=TABLES["name_rules"])
    )


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


def inject_failure_after(patch, target, method_name: str) -> None:
    """Patch a method to raise after it completes, simulating a crash before Spark commits the micro-batch."""
    original_method = getattr(target, method_name)

    def call_then_raise(*args):
        original_method(*args)
        raise OSError("outage")

    patch.setattr(target, method_name, call_then_raise)


@pytest.mark.parametrize(
    "job_class, table, statement, first_write",
    [
        (ReportLanding, "match_results", "clean_matches", (ReportLanding, "_land")),
        (
            LiveStandings,
            "match_results",
            "stream_team_standings",
            (CommitLog, "commit"),
        ),
        (LateReports, "match_results", "stream_late_reports", (CommitLog, "commit")),
        (
            MatchStates,
            "match_corrections",
            "stream_apply_corrections",
            (CommitLog, "commit"),
        ),
        (LiveScorers, "player_lines", "stream_scorer_totals", (CommitLog, "commit")),
    ],
)
def test_job_resumes_without_losing_or_duplicating_rows(
    archive, root, job_class, table, statement, first_write
):
    def run_job():
        rules = [archive.rules] if job_class is LiveScorers else []
        return job_class(archive.stream(table), root, *rules).catch_up()

    rows = TABLES[table]
    add_file(archive.root, table, rows[0::3])
    run_job()

    add_file(archive.root, table, rows[1::3])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="outage"
    ):
        inject_failure_after(patch, *first_write)
        run_job()

    add_file(archive.root, table, rows[2::3] + rows[:30])
    assert (
        assert_matches_sql(run_job(), archive.root, sql.load_statement(statement)) > 0
    )


def test_live_standings_use_latest_report_and_exclude_conflicting_reports(
    archive, root
):
    def ingest_and_get_standings(*reports):
        add_file(archive.root, "match_results", reports)
        return (
            LiveStandings(archive.stream("match_results"), root)
            .catch_up()
            .select("team_initials", "w", "l")
        )

    original_report = make_report(1, "ALB", "BOR", 1, 0)
    conflicting_report = make_report(1, "ALB", "BOR", 0, 1)
    assert_rows(
        ingest_and_get_standings(original_report), [("ALB", 1, 0), ("BOR", 0, 1)]
    )
    assert_rows(ingest_and_get_standings(conflicting_report), [])
    assert_rows(ingest_and_get_standings(original_report), [])
    assert_rows(
        ingest_and_get_standings(
            make_report(1, "ALB", "CEL", 0, 2, received_at=day(9))
        ),
        [("ALB", 0, 1), ("CEL", 1, 0)],
    )


def test_running_job_processes_new_files_and_restores_session_config(
    spark, archive, root
):
    job = LateReports(archive.stream("match_results"), root)
    query = job.start("100 milliseconds")
    try:
        add_file(
            archive.root,
            "match_results",
            [make_report(3, "ALB", "BOR", 0, 0, received_at=day(5))],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result(), [(day(2), 1, 1, 2 * 86_400)])
    assert not any(spark.conf.get(key, None) for key in STATE_DEFAULTS)


def attribution(archive: Archive, root: str) -> GoalAttribution:
    return GoalAttribution(
        archive.stream("player_lines"), archive.stream("match_results"), root
    )


def test_goal_attribution_matches_batch_result_across_restarts(archive, root):
    boundaries = [
        datetime.min,
        datetime(1994, 6, 7),
        datetime(2018, 6, 9),
        datetime.max,
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        for table in ("player_lines", "match_results"):
            batch_rows = [
                row
                for row in TABLES[table]
                if start <= (row.get("received_at") or start) < end
            ]
            add_file(archive.root, table, batch_rows)
        job = attribution(archive, root)
        result_df = job.finish() if end == datetime.max else job.catch_up()
    assert (
        assert_matches_sql(
            result_df, archive.root, sql.load_statement("stream_goal_attribution")
        )
        > 0
    )


def test_player_line_joins_only_reports_received_within_48_hours(archive, root):
    def run_attribution_at(now: datetime):
        job = attribution(archive, root)
        job.advance_clock(now)
        return job.catch_up().select("match_id", "team_name", "paired")

    add_file(
        archive.root,
        "player_lines",
        [
            make_player_line(match_id, "ALB", "KOVAR", "G5'", received_at=day(0))
            for match_id in (1, 2)
        ],
    )
    assert_rows(run_attribution_at(day(1)), [])

    at_cutoff = day(2)
    after_cutoff = day(2) + timedelta(microseconds=1)
    reports = [make_report(1, "ALB", "BOR", 1, 0, received_at=at_cutoff)]
    reports += [make_report(2, "ALB", "BOR", 1, 0, received_at=after_cutoff)]
    add_file(archive.root, "match_results", reports)
    assert_rows(run_attribution_at(day(3)), [(1, "Alb", True), (2, None, False)])


def test_bursty_reports_match_exactly_the_lines_within_join_window(archive, root):
    """Player lines arrive every 20 minutes to cover all burst, time interval and micro-batch boundaries."""
    minutes = [
        start + offset
        for start in range(0, 60_000, 7_300)
        for offset in range(0, 500, 7)
    ]
    rows_by_table = {
        "match_results": [
            make_report(1, "ALB", "BOR", 1, 0, received_at=day(minute / 1440))
            for minute in minutes
        ],
        "player_lines": [
            make_player_line(1, "BOR", "ZORN", "G5'", received_at=day(step / 72))
            for step in range(3_200)
        ],
    }
    for start in range(0, 45, 9):
        for table, rows in rows_by_table.items():
            add_file(
                archive.root,
                table,
                [
                    row
                    for row in rows
                    if day(start) <= row["received_at"] < day(start + 9)
                ],
            )
    job = GoalAttribution(
        *(
            archive.stream(table, files_per_batch=1)
            for table in reversed(rows_by_table)
        ),
        root,
        {1: 3},
    )
    result_df = job.finish()
    assert job.n_late == 0
    assert_matches_sql(
        result_df, archive.root, sql.load_statement("stream_goal_attribution")
    )
    assert_rows(result_df.select("paired").distinct(), [(True,), (False,)])


def test_line_dropped_by_watermark_is_counted_and_logged(archive, root, caplog):
    for match_id, arrival_day in enumerate([20, 30, 1]):
        add_file(
            archive.root,
            "player_lines",
            [
                make_player_line(
                    match_id, "ALB", "KOVAR", "G5'", received_at=day(arrival_day)
                )
            ],
        )
        add_file(
            archive.root,
            "match_results",
            [make_report(match_id, "ALB", "BOR", 1, 0, received_at=day(20 + match_id))],
        )
        job = attribution(archive, root)
        job.catch_up()
    assert job.n_late == 1
    assert "dropped 1 rows that came too late" in caplog.text


def test_only_skewed_matches_are_salted_in_proportion_to_row_count(spark, configure):
    configure({"spark.sql.shuffle.partitions": "10"})
    lines = [
        make_player_line(match_id, "ALB", "KOVAR", "G5'")
        for match_id in [1] * 45 + [2] * 15 + list(range(10, 50))
    ]
    assert find_skewed_matches(make_archive_df(spark, "player_lines", lines)) == {
        1: 5,
        2: 2,
    }


def test_restart_reuses_salts_of_checkpointed_state(archive, root):
    def make_job(salts):
        return GoalAttribution(
            archive.stream("player_lines"), archive.stream("match_results"), root, salts
        )

    add_file(
        archive.root,
        "player_lines",
        [
            make_player_line(1, "ALB", name, "G5'", received_at=day(0))
            for name in "ABCDEFGH"
        ],
    )
    job = make_job({1: 4})
    job.advance_clock(day(0.5))
    job.catch_up()
    add_file(archive.root, "match_results", [make_report(1, "ALB", "BOR", 1, 0)])
    assert_rows(make_job({}).finish().select("paired"), [(True,)] * 8)


def test_replay_caps_state_partitions_at_core_count(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "6"})
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(replay, "MIN_LINES_PER_TASK", 1)
    monkeypatch.setattr(replay, "new_folder", lambda *_: str(tmp_path))
    lines_df = make_archive_df(
        spark,
        "player_lines",
        [
            make_player_line(i, "AAA", "ORT", "G1'", received_at=day(i))
            for i in range(1, 13)
        ],
    )
    reports_df = make_archive_df(
        spark,
        "match_results",
        [make_report(i, "AAA", "BBB", 1, 0) for i in range(1, 12)],
    )

    result_df = replay.replay_attribution(lines_df, reports_df, min_periods=1)
    assert_rows(
        result_df.select("match_id", "paired"), [(i, i < 12) for i in range(1, 13)]
    )
    assert {
        folder.name for folder in tmp_path.glob("job/checkpoint/state/*/[0-9]*")
    } == {"0", "1"}


@pytest.mark.parametrize(("n_lines", "n_partitions"), [(4, 4), (16, 8)])
def test_state_partitions_scale_with_square_root_of_line_count_on_large_cluster(
    spark, configure, monkeypatch, tmp_path, n_lines, n_partitions
):
    configure({"spark.sql.shuffle.partitions": "20"})
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 20)
    monkeypatch.setattr(replay, "MIN_LINES_PER_TASK", 1)
    monkeypatch.setattr(replay, "new_folder", lambda *_: str(tmp_path))
    lines_df = make_archive_df(
        spark,
        "player_lines",
        [
            make_player_line(i, "AAA", "ORT", "G1'", received_at=day(i))
            for i in range(n_lines)
        ],
    )
    reports_df = make_archive_df(
        spark,
        "match_results",
        [make_report(i, "AAA", "BBB", 1, 0) for i in range(1, n_lines)],
    )

    result_df = replay.replay_attribution(lines_df, reports_df, min_periods=1)
    assert_rows(
        result_df.select("match_id", "paired"), [(i, i > 0) for i in range(n_lines)]
    )
    assert (
        len({folder.name for folder in tmp_path.glob("job/checkpoint/state/*/[0-9]*")})
        == n_partitions
    )
