"""Tests that stored tables reach the same state after bulk, incremental, replayed or retried updates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scoreline import sql
from scoreline.sources.archive import Archive
from scoreline.sources.keyed_table import KeyedTable
from scoreline.updates.corrections import StoredMatches, StoredStandings
from scoreline.updates.scorer_totals import ScorerTotals
from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    make_archive_df,
    make_player_line,
    make_report,
    make_rulebook,
)


@pytest.fixture
def archive(spark, hostile_archive) -> Archive:
    return Archive(spark, hostile_archive)


@pytest.fixture
def feeds(archive):
    """Return the corrections as two out-of-order batches, followed by a replay of the first."""
    return [
        archive.corrections.filter(F.col("change_id") % 2 == parity)
        for parity in (0, 1, 0)
    ]


def test_incremental_match_corrections_equal_single_batch_result(
    spark, archive, feeds, tmp_path
):
    StoredMatches(spark, str(tmp_path)).rebuild(archive.matches)
    for batch_df in feeds:
        StoredMatches(spark, str(tmp_path)).correct(batch_df)
    assert_matches_sql(
        StoredMatches(spark, str(tmp_path)).read(),
        archive.root,
        sql.load_statement("merge_match_corrections"),
    )


def test_incremental_standings_refresh_equals_single_batch_result(
    archive, feeds, tmp_path
):
    def open_standings() -> StoredStandings:
        return StoredStandings(
            str(tmp_path), archive.matches, archive.editions, archive.rules
        )

    open_standings().rebuild()
    for batch_df in feeds:
        open_standings().refresh(batch_df)
    expected_sql = sql.expand_references(
        "SELECT * EXCLUDE (refreshed) FROM ${refresh_changed_standings}"
    )
    assert_matches_sql(
        open_standings().read().drop("refreshed"), archive.root, expected_sql
    )


def test_changing_match_edition_twice_leaves_no_stale_rows_and_skips_unaffected_editions(
    spark, tmp_path
):
    matches = [
        make_report(1, "ALB", "BOR", 1, 0, edition_year=1990),
        make_report(2, "ALB", "CEL", 1, 0, edition_year=1994),
    ]
    standings = StoredStandings(
        str(tmp_path),
        make_archive_df(spark, "match_results", matches),
        make_archive_df(spark, "editions", []),
        make_rulebook(spark),
    )
    standings.rebuild()
    for change_id, year in enumerate([None, 2002]):
        change = {
            "change_id": change_id,
            "change_kind": "upsert",
            "changed_at": day(0),
            "edition_year": year,
        }
        standings.refresh(
            make_archive_df(spark, "match_corrections", [{**matches[1], **change}])
        )

    expected = [
        (1990, "ALB", False),
        (1990, "BOR", False),
        (2002, "ALB", True),
        (2002, "CEL", True),
    ]
    assert_rows(
        standings.read().select("wc_year", "team_initials", "refreshed"), expected
    )
    assert (
        standings.table.log.read(standings.table.log.commits[1:])
        .filter("wc_year = 1990")
        .isEmpty()
    )


class TestScorerTotals:
    FIRST = [
        make_player_line(1, "ALB", "KOVAR", "G5' P9'"),
        make_player_line(1, None, None, "G7'"),
    ]
    SECOND = [
        *FIRST,
        make_player_line(2, None, None, "G1' G2' G2'"),
        make_player_line(2, "BOR", "ZORN", "G3'"),
    ]
    MOVEMENT = [
        (None, None, 1, 3, 2, 1),
        ("ALB", "KOVAR", 2, 2, 1, 2),
        ("BOR", "ZORN", 0, 1, None, 3),
    ]

    @pytest.fixture
    def load(self, spark, tmp_path):
        def add_load(lines, load_id) -> ScorerTotals:
            totals = ScorerTotals(spark, str(tmp_path))
            totals.add_load(make_archive_df(spark, "player_lines", lines), load_id)
            return totals

        add_load(self.FIRST, "first")
        return add_load

    def test_load_is_idempotent_regardless_of_load_id(self, load):
        load(self.SECOND, "second")
        assert_rows(load(self.SECOND, "second").movement(), self.MOVEMENT)
        expected_totals = [
            (team, player, total) for team, player, _, total, _, _ in self.MOVEMENT
        ]
        assert_rows(load(self.SECOND, "resent").totals.read(), expected_totals)

    def test_partially_failed_load_completes_on_retry(self, load):
        def simulate_outage(*_):
            raise OSError("outage")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
            patch.setattr(KeyedTable, "add", simulate_outage)
            load(self.SECOND, "second")
        assert_rows(load(self.SECOND, "second").movement(), self.MOVEMENT)
