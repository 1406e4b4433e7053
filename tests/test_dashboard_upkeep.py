"""Tests for incremental dashboard loads, releases and their change logs, and the appearance mart."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from scoreline import cli, sql
from scoreline.plans import audit, load
from scoreline.sources.archive import Archive
from scoreline.sources.layers import Lake, Layer
from scoreline.updates import queries
from scoreline.updates.intake import DeliveryIntake
from scoreline.updates.mart import AppearanceMart
from scoreline.updates.releases import TABLE_KEYS, find_changed_keys
from tests import hostile
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    edition,
    get_file_mtimes,
    make_player_line,
    make_report,
    collect_row_counts,
    make_df,
    write_archive,
)


class TestDeliveryIntake:
    FINAL = (
        "match_id,competition_id,edition_year,stage,home_team_name,home_team_initials,home_team_goals,"
        "away_team_name,away_team_initials,away_team_goals,win_conditions\n2,1,2004,Final,Alb,ALB,2,Cel,CEL,1, \n"
    )
    EDITIONS = "competition_id,edition_year,country,winner\n"
    FILES = [
        (
            1,
            "editions",
            f"{EDITIONS}1,2004,Celia,Cel\n1,2000,Alba,Bor\n,2008,Alba,Bor\n",
        ),
        (2, "match_results", FINAL),
        (
            3,
            "player_lines",
            "match_id,team_initials,player_name,event_codes\n2,ALB,KOVAR,G1' G2'\n2,CEL,ZORN,G3'\nx",
        ),
        (4, "editions", f"{EDITIONS}1,2004,Celia,Alb\n2,2004,Dunia,\n"),
        (5, "match_results", FINAL),
    ]
    TOTALS = [
        ("Alb", 2, 2, 1, 3, 1, 3, 1),
        ("Cel", 0, 0, 0, 0, 1, 1, 2),
        (None, 1, 0, 0, 0, 0, 0, None),
    ]

    @pytest.fixture
    def archive(self, spark, tmp_path) -> Archive:
        tables = {
            "editions": [edition(1, 2000, "Alba", "Alb")],
            "match_results": [make_report(1, "ALB", "BOR", 1, 0, stage="Final")],
            "player_lines": [make_player_line(1, "ALB", "KOVAR", "G5'")],
            "stage_rules": [
                {
                    "rule_id": 1,
                    "fit_kind": "exact",
                    "fit_text": "Final",
                    "stage_ordinal": 8,
                }
            ],
            "csv_files": [
                dict(zip(["file_id", "dataset", "csv_text"], file))
                for file in self.FILES
            ],
        }
        return Archive(spark, write_archive(tmp_path / "archive", **tables))

    def test_delivered_rows_are_merged_with_existing_rows_without_double_counting(
        self, spark, archive
    ):
        assert_rows(queries.etl_add_deliveries(spark, archive.root), self.TOTALS)

    def test_incremental_loads_recover_from_failure_and_are_idempotent(
        self, spark, archive, tmp_path
    ):
        lake = Lake.at(spark, str(tmp_path / "lake"))
        intake = DeliveryIntake(lake, archive.rules)
        intake.start(archive.raw_layer)
        intake.add(archive.deliveries.filter("file_id <= 2"))
        with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(load, "publish", lambda *_: 1 / 0)
            intake.add(archive.deliveries.filter("file_id = 3"))

        cli.main(["add-deliveries", archive.root, lake.root])
        assert_rows(audit.compute_team_totals(lake.outputs), self.TOTALS)
        assert intake.raw.read("player_lines").count() == 3
        quarantine_columns = "file_id", "line_no", "reason"
        assert_rows(
            intake.quarantine.read("lines/*").select(*quarantine_columns),
            [(3, 4, "field_count")],
        )
        rejected_rows = [
            (1, 2, "delivered_again"),
            (1, 3, "already_stored"),
            (1, 4, "missing_key"),
        ]
        assert_rows(
            intake.quarantine.read("editions").select(*quarantine_columns),
            rejected_rows,
        )

        mtimes_before = get_file_mtimes(lake.root)
        cli.main(["add-deliveries", archive.root, lake.root])
        assert get_file_mtimes(lake.root) == mtimes_before


def test_find_changed_keys_compares_rows_and_column_values_as_multisets(spark):
    old = [
        (1, "a", 1),
        (2, "a", 1),
        (None, None, 1),
        (4, "a", 1),
        (5, "a", 1),
        (5, "b", 2),
        (6, "a", None),
    ]
    new = [
        (1, "a", 1),
        (3, "a", 1),
        (None, "", 1),
        (4, "a", 1),
        (4, "a", 1),
        (5, "a", 2),
        (5, "b", 1),
        (6, "a", None),
    ]
    changes = find_changed_keys(
        *(
            make_df(spark, "id int, name string, goals int", rows)
            for rows in (old, new)
        ),
        ["id"],
    )
    expected = [
        (2, "removed", 1, 0, None),
        (3, "added", 0, 1, None),
        (None, "changed", 1, 1, "name"),
        (4, "changed", 1, 2, "name,goals"),
        (5, "changed", 2, 2, ""),
    ]
    assert_rows(changes, expected)


def test_change_log_matches_diff_of_independently_built_releases(
    spark, hostile_archive, tmp_path
):
    old_tables = hostile.generate_tables(seed=1)
    old_tables["editions"] = [
        row for row in old_tables["editions"] if row["edition_year"] < 2020
    ]
    for table in ("match_results", "player_lines"):
        old_tables[table] = [
            row
            for row in old_tables[table]
            if (row.get("received_at") or datetime.min).year < 2020
        ]
    statements = dict(
        zip(
            TABLE_KEYS,
            [
                "transform_edition_table",
                "load_champion_next_edition",
                "load_alltime_scorers",
            ],
        )
    )

    counts_by_key = defaultdict(lambda: (Counter(), Counter()))
    for release_index, root in enumerate(
        [write_archive(tmp_path, **old_tables), hostile_archive]
    ):
        for dataset, statement in statements.items():
            for row in (
                connect_duckdb(root)
                .sql(sql.load_statement(statement))
                .to_arrow_table()
                .to_pylist()
            ):
                key = {
                    name.replace("wc_", "edition_"): row[name]
                    for name in TABLE_KEYS[dataset]
                }
                counts_by_key[
                    (
                        dataset,
                        *map(key.get, TABLE_KEYS["general"] + TABLE_KEYS["scorers"]),
                    )
                ][release_index][tuple(row.values())] += 1
    expected = [
        (*key, old.total(), new.total())
        for key, (old, new) in counts_by_key.items()
        if old != new
    ]
    assert {row[0] for row in expected} == set(TABLE_KEYS)
    assert_rows(
        queries.dashboard_release_diff(spark, hostile_archive).drop(
            "change_kind", "changed_columns"
        ),
        expected,
    )


def test_release_is_published_and_rerun_preserves_change_log(spark, tmp_path):
    published, staged, logs = (
        Layer(spark, str(tmp_path / name)) for name in ("published", "staged", "logs")
    )
    schema = "competition_id bigint, edition_year int, wc_year int, team_name string, player_name string, goals int"
    for goals, layer in enumerate([published, staged]):
        layer.write_all(
            TABLE_KEYS,
            lambda _: make_df(spark, schema, [(1, 2000, 2000, "Alb", "KOVAR", goals)]),
        )
    for _ in range(2):
        cli.main(
            ["release", staged.root, published.root, logs.root, "--name", "spring"]
        )
        assert_rows(
            logs.read("spring").select("dataset", "changed_columns"),
            [(dataset, "goals") for dataset in TABLE_KEYS],
        )
        assert all(
            collect_row_counts(published.read(dataset))
            == collect_row_counts(staged.read(dataset))
            for dataset in TABLE_KEYS
        )


def test_mart_deduplicates_appearances_and_keeps_surrogate_keys_stable(spark, tmp_path):
    rule = {
        "rule_id": 1,
        "rule_set": "player",
        "fit_kind": "exact",
        "fit_text": "J. KOVAC",
        "new_name": "KOVAC",
    }
    match_years = [(1, 2000), (1, 1999), (2, 2000), (2, 2004)]
    tables = {
        "name_rules": [rule],
        "editions": [edition(1, 2000, None), edition(1, 2004, "Celia")],
        "match_results": [
            make_report(match_id, "BOR", "CEL", 1, 0, edition_year=year)
            for match_id, year in match_years
        ],
        "player_lines": [
            *[make_player_line(1, "BOR", "KOVA?", "G5' G5' P9'", line_up="N")] * 2,
            make_player_line(1, "BOR", "J. KOVAC", "G5'"),
            make_player_line(2, "BOR", "KOVAC", line_up=None),
            make_player_line(3, "CEL", "ZORN", "OG1'"),
            make_player_line(1, None, "NOBODY", "G5'"),
        ],
    }

    def build_mart(archive_name: str):
        cli.main(
            [
                "mart",
                write_archive(tmp_path / archive_name, **tables),
                str(tmp_path / "mart"),
            ]
        )
        return AppearanceMart(spark, str(tmp_path / "mart")).read()

    unknown_edition_rows = [
        (2, 1, 1, 1, "BOR", "KOVAC", None, None, None, False, 0, 0),
        (3, 2, 2, 1, "CEL", "ZORN", None, None, None, True, 0, 0),
    ]
    assert_rows(
        build_mart("first"),
        [
            (1, 1, 1, 2, "BOR", "KOVAC", 1, 2000, None, True, 3, 1),
            *unknown_edition_rows,
        ],
    )

    tables["editions"] = [
        edition(0, 1990, "Alba"),
        edition(1, 2000, "Boria"),
        edition(1, 2004, "Celia"),
    ]
    tables["match_results"].append(
        make_report(4, "ALB", "CEL", 0, 0, competition_id=0, edition_year=1990)
    )
    tables["player_lines"].append(make_player_line(4, "ALB", "ABEL"))
    new_row = (4, 3, 3, 4, "ALB", "ABEL", 0, 1990, "Alba 1990", True, 0, 0)
    assert_rows(
        build_mart("second"),
        [
            (1, 1, 1, 2, "BOR", "KOVAC", 1, 2000, "Boria 2000", True, 3, 1),
            *unknown_edition_rows,
            new_row,
        ],
    )


def test_mart_matches_reference_sql(spark, hostile_archive):
    facts = queries.build_appearance_mart(spark, hostile_archive).drop(
        "team_key", "player_key", "edition_key"
    )
    assert (
        assert_matches_sql(facts, hostile_archive, sql.load_statement("appearances"))
        > 0
    )


@pytest.mark.parametrize(
    "name", ["etl_add_deliveries", "dashboard_release_diff", "build_appearance_mart"]
)
def test_empty_archive_returns_no_rows(spark, empty_archive, name):
    assert getattr(queries, name)(spark, empty_archive).count() == 0
