"""Tests for CLI commands other than the ETL pipeline commands, which the worked example covers."""

from __future__ import annotations

import pytest

from scoreline import cli, sql
from scoreline.catalog import all_queries
from scoreline.sources.archive import Archive
from scoreline.updates.corrections import StoredMatches, StoredStandings
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_rows,
    day,
    make_player_line,
    make_report,
    write_archive,
)


def test_list_shows_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_query_output_is_written_overwritten_only_with_flag_and_audited(
    spark, hostile_archive, tmp_path, capsys
):
    output_path = str(tmp_path / "pairs")
    command = ["query", "head_to_head", hostile_archive, "--output", output_path]
    cli.main(command)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(command)
    cli.main([*command, "--overwrite"])
    assert_matches_sql(
        spark.read.parquet(output_path),
        hostile_archive,
        sql.load_statement("head_to_head"),
    )

    cli.main(["audit", str(tmp_path)])
    assert "last_kickoff" in capsys.readouterr().out


def test_land_ingests_valid_rows_and_quarantines_invalid_rows(
    spark, hostile_archive, tmp_path
):
    cli.main(["land", hostile_archive, str(tmp_path)])
    for dataset, statement in {
        "match_results": "land_csv_deliveries",
        "quarantine": "csv_quarantine",
    }.items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / dataset)),
            hostile_archive,
            sql.load_statement(statement),
        )

    lineage_df = spark.read.schema("file_id bigint, line_no int").parquet(
        str(tmp_path / "*")
    )
    data_lines_sql = "SELECT file_id, line_no FROM ${delivered_lines} WHERE is_data AND dataset <> 'venues'"
    assert_matches_sql(
        lineage_df, hostile_archive, sql.expand_references(data_lines_sql)
    )


def test_corrections_are_persisted(spark, hostile_archive, tmp_path):
    cli.main(["correct", hostile_archive, str(tmp_path)])
    stored_df = StoredMatches(spark, str(tmp_path / "matches")).read()
    assert_matches_sql(
        stored_df, hostile_archive, sql.load_statement("merge_match_corrections")
    )


def test_rebuild_preserves_earlier_corrections_in_both_tables(spark, tmp_path):
    reports = [make_report(1, "ALB", "BOR", 1, 0), make_report(2, "CEL", "DUN", 2, 2)]
    changes = [
        {
            **reports[0],
            "away_team_goals": 5,
            "change_id": 1,
            "change_kind": "upsert",
            "changed_at": day(9),
        },
        {"match_id": 2, "change_id": 2, "change_kind": "delete", "changed_at": day(9)},
    ]
    initial_root = write_archive(
        tmp_path / "first", match_results=reports, match_corrections=changes
    )
    new_archive = Archive(
        spark,
        write_archive(
            tmp_path / "later",
            match_results=[*reports, make_report(3, "ALB", "ELM", 3, 4)],
        ),
    )
    cli.main(["correct", initial_root, str(tmp_path)])
    cli.main(["correct", new_archive.root, str(tmp_path), "--rebuild"])

    matches = StoredMatches(spark, str(tmp_path / "matches")).read()
    standings = StoredStandings(
        str(tmp_path / "teams"),
        new_archive.matches,
        new_archive.editions,
        new_archive.rules,
    ).read()
    assert_rows(
        matches.select("match_id", "home_team_goals", "away_team_goals"),
        [(1, 1, 5), (3, 3, 4)],
    )
    assert_rows(
        standings.select("team_initials", "team_goals"),
        [("ALB", 4), ("BOR", 5), ("ELM", 4)],
    )


def test_scorers_are_counted_in_batch_and_streaming_modes(spark, tmp_path, capsys):
    archive = write_archive(
        tmp_path / "archive", player_lines=[make_player_line(1, "ALB", "KOVAR", "G5'")]
    )
    cli.main(
        [
            "add-load",
            f"{archive}/player_lines.parquet",
            str(tmp_path / "totals"),
            "--load-id",
            "first",
        ]
    )
    cli.main(["stream", "scorers", archive, str(tmp_path / "live")])
    assert capsys.readouterr().out.count("KOVAR") == 2


def test_ended_flag_flushes_player_lines_with_no_match_report(spark, tmp_path, capsys):
    archive = write_archive(
        tmp_path / "archive",
        player_lines=[make_player_line(1, "ALB", "KOVAR", "G5'", received_at=day(0))],
    )
    cli.main(["stream", "attribution", archive, str(tmp_path / "live"), "--ended"])
    assert "KOVAR" in capsys.readouterr().out


def test_ended_flag_drains_multi_batch_backlog_without_data_loss(spark, tmp_path):
    archive = write_archive(tmp_path / "archive")
    for match_id in range(5):
        add_file(
            archive,
            "player_lines",
            [
                make_player_line(
                    match_id, "ALB", "KOVAR", "G5'", received_at=day(10 * match_id)
                )
            ],
        )
    cli.main(
        [
            "stream",
            "attribution",
            archive,
            str(tmp_path / "live"),
            "--files-per-batch",
            "1",
            "--ended",
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "live" / "rows")).select("match_id"),
        zip(range(5)),
    )


@pytest.mark.parametrize(
    "arguments",
    [["query", "no_such_query", "."], ["audit", ".", "--conf", "no-value"], []],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "usage: scoreline" in capsys.readouterr().err
