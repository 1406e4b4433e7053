"""Tests for storage layers, schema validation, audits, keyed tables and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scoreline.plans.audit import audit_layer, profile_columns
from scoreline.plans.queries import stage_audit
from scoreline.session import configured
from scoreline.sources import storage, workspace
from scoreline.sources.keyed_table import KeyedTable
from scoreline.sources.layers import Layer
from scoreline.sources.schemas import (
    BIGINT,
    INT,
    RAW_LAYER,
    TEXT,
    SchemaError,
    conform_to_schema,
    build_schema,
)
from tests.support import assert_rows, get_file_mtimes, query, make_df


def test_conform_to_schema_ignores_case_widens_integers_and_keeps_extra_columns(spark):
    source_df = make_df(
        spark, "`a.note` string, STAGE string, Match_ID int", [("x", "Final", 1)]
    )
    conformed_df = conform_to_schema(
        source_df, build_schema(match_id=BIGINT, stage=TEXT), "matches"
    )
    assert conformed_df.dtypes == [
        ("match_id", "bigint"),
        ("stage", "string"),
        ("a.note", "string"),
    ]


def test_conform_to_schema_reports_all_errors_at_once(spark):
    with pytest.raises(
        SchemaError, match="matches: goals is double, not int; stage is missing"
    ):
        conform_to_schema(
            make_df(spark, "goals double", []),
            build_schema(goals=INT, stage=TEXT),
            "matches",
        )


def test_layer_reads_dataset_from_glob_pattern(spark, tmp_path):
    for year in (1990, 1994, 2002):
        make_df(spark, "year int", [(year,)]).write.parquet(
            str(tmp_path / f"load-{year}")
        )
    layer = Layer(
        spark, "unused", {"editions": str(tmp_path / "load-19*" / "*.parquet")}
    )
    assert_rows(layer.read("editions"), [(1990,), (1994,)])


def test_audit_discovers_datasets_under_root_without_modifying_files(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    layer.write(
        "teams",
        make_df(
            spark, "name string, `no.` int", [("a", 1), ("a", None), (None, None)]
        ).coalesce(1),
    )
    layer.write("_hidden", spark.range(1))
    mtimes_before = get_file_mtimes(tmp_path)
    size = next((tmp_path / "teams").glob("*.parquet")).stat().st_size

    expected = [
        ("teams", "name", 1, "string", 3, 1, 1, size),
        ("teams", "no.", 2, "int", 3, 2, 1, size),
    ]
    assert_rows(audit_layer(layer), expected)
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("archive", ["hostile_archive", "empty_archive"])
def test_raw_layer_audit_counts_all_rows_and_nulls(request, spark, archive):
    root = request.getfixturevalue(archive)
    expected = [
        (table, field.name, position, field.dataType.simpleString(), *counts)
        for table, schema in RAW_LAYER.items()
        for position, field in enumerate(schema, start=1)
        for counts in query(
            root, f"SELECT count(*), count(*) - count({field.name}) FROM {table}"
        )
    ]
    assert_rows(
        stage_audit(spark, root)
        .filter("n_files > 0 AND n_bytes > 0")
        .drop("n_files", "n_bytes"),
        expected,
    )


def test_tables_support_any_hadoop_file_system(spark, configure, tmp_path):
    configure({"fs.viewfs.mounttable.football.link./lake": tmp_path.as_uri()})
    layer = Layer(spark, "viewfs://football/lake/raw")
    KeyedTable(spark, "viewfs://football/lake/table", ["id"]).merge(
        layer.write("numbers", spark.range(2))
    )
    assert layer.holds(["numbers"])
    assert_rows(audit_layer(layer).select("dataset", "n_rows"), [("numbers", 2)])
    assert_rows(
        KeyedTable(spark, "viewfs://football/lake/table", ["id"]).read(), [(0,), (1,)]
    )


def test_audit_raises_on_empty_root(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No datasets"):
        audit_layer(Layer(spark, str(tmp_path)))


def test_profile_columns_returns_exact_counts(spark):
    rows = [
        ("é\U0001d538", None, 1, 1),
        ("é\U0001d538", None, 1, 2),
        (" ", None, None, 3),
    ]
    profile_df = profile_columns(
        {"t": make_df(spark, "a string, b string, c int, d int", rows)}
    ).drop("dataset")
    assert_rows(
        profile_df,
        [
            ("a", 3, 0, 2, 5),
            ("b", 3, 3, 0, 0),
            ("c", 3, 1, 1, None),
            ("d", 3, 0, 3, None),
        ],
    )


def test_redact_path_removes_credentials():
    # The login and signature are dummy values.
    assert storage.redact_path("s3a://user:pass/word@bucket/raw") == "s3a://bucket/raw"
    assert (
        storage.redact_path("wasbs://lake@account/raw?sig=abc")
        == "wasbs://lake@account/raw"
    )


class TestKeyedTable:
    @pytest.fixture
    def goals(self, spark):
        return lambda *rows: make_df(spark, "team string, goals bigint", rows)

    @pytest.fixture
    def reopen(self, spark, tmp_path):
        return lambda: KeyedTable(spark, str(tmp_path), ["team"], max_changes=2)

    def test_merge_upserts_and_deletes_all_rows_per_key(self, goals, reopen):
        reopen().replace_all(goals(("a", 1), ("a", 2), ("b", 3), (None, 4), ("d", 5)))
        reopen().merge(
            goals(("a", 6), ("b", 0), (None, 7), ("c", 8), ("c", 9)),
            removes=F.col("goals") == 0,
        )
        assert_rows(
            reopen().read(), [("a", 6), (None, 7), ("c", 8), ("c", 9), ("d", 5)]
        )

    def test_compaction_writes_new_snapshot_without_affecting_existing_readers(
        self, goals, reopen
    ):
        table = reopen()
        table.add(goals(("a", 1), ("b", 1)))
        initial_df = table.read()
        for total in range(2, 6):
            table.add(goals(("a", 1)))
            assert_rows(table.read(), [("a", total), ("b", 1)])

        assert [(commit.version, commit.kind) for commit in table.log.commits] == [
            (4, "snapshot"),
            (5, "changes"),
        ]
        first_file, *folders = (Path(path) for path in table.superseded())
        assert [first_file.as_uri()] == initial_df.inputFiles()
        assert [folder.name[9:] for folder in folders] == [
            "0-snapshot-",
            "1-changes-",
            "2-changes-",
            "3-changes-",
        ]
        assert_rows(initial_df, [("a", 1), ("b", 1)])

    def test_small_batch_reads_and_rewrites_only_affected_files(
        self, goals, reopen, as_on_a_cluster
    ):
        totals = {f"team {i:03d}": 1 for i in range(400)} | {None: 1}
        reopen().replace_all(goals(*totals.items()))
        initial_files = set(reopen().read().inputFiles())
        assert len(initial_files) == 8
        for teams, n_files in (
            [["team 200"], 1],
            [[None, "team 399"], 2],
            [["unknown"], 0],
        ):
            matched_df = reopen().rows_for(goals(*((team, 0) for team in teams)))
            assert len(matched_df.inputFiles()) == n_files
            assert_rows(matched_df, [(team, 1) for team in teams if team in totals])

        for _ in range(3):
            reopen().add(goals(("team 200", 1)))
        assert (
            len(reopen().log.commits) == 1
            and len(initial_files.intersection(reopen().read().inputFiles())) >= 6
        )
        assert_rows(reopen().read(), (totals | {"team 200": 4}).items())

    def test_open_checks_only_commits_since_latest_snapshot(
        self, goals, reopen, monkeypatch
    ):
        for i in range(5):
            reopen().merge(goals(("a", i)), f"load{i}")
        probed, is_complete = [], storage.is_complete
        monkeypatch.setattr(
            storage,
            "is_complete",
            lambda spark, path: probed.append(path) or is_complete(spark, path),
        )
        table = reopen()
        assert [path[-5:] for path in probed] == ["load4", "load3"]
        assert table.log.has("load1") and not table.log.has("load5")

    def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
        self, goals, reopen
    ):
        reopen().replace_all(goals(("a", 1)))
        with pytest.raises(Exception, match="outage"):
            reopen().merge(
                goals(("a", 2)).repartition(2).filter(F.raise_error("outage").isNull()),
                "load",
            )
        assert not reopen().log.has("load")
        assert_rows(reopen().read(), [("a", 1)])

        reopen().merge(goals(("a", 2)), "load")
        assert_rows(reopen().read(), [("a", 2)])

    def test_rejects_path_traversal_in_commit_label(self, goals, reopen):
        with pytest.raises(ValueError, match="label"):
            reopen().replace_all(goals(), "../elsewhere")

    def test_read_raises_when_table_has_no_commits(self, reopen):
        with pytest.raises(FileNotFoundError):
            reopen().read()


def test_materialize_writes_to_configured_checkpoint_dir(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        Path(file.removeprefix("file://")).is_relative_to(tmp_path)
        for file in materialized_df.inputFiles()
    )
    assert_rows(materialized_df, [(0,), (1,), (2,)])


def test_cluster_session_never_falls_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_session_config_is_restored_when_contexts_exit_in_entry_order(spark):
    first_context, second_context = (
        configured(spark, {"scoreline.option": "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("scoreline.option") == "on"
    assert spark.conf.get("scoreline.option", None) is None
