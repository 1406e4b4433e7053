"""Tests for retrying, aborting and resuming the ETL pipeline."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scoreline.plans import chain, extract, transform
from scoreline.sources.archive import Archive
from scoreline.sources.csv_files import write_csv
from scoreline.sources.layers import Lake
from scoreline.sources.schemas import SchemaError
from scoreline.sources.storage import SUCCESS_MARKER
from tests.support import get_file_mtimes, collect_row_counts

STAGES = ["extract", "transform", "load"]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def run(lake):
    """Run stub stages that fail a given number of times before writing a success marker, and return the attempts."""

    def run_stubs(run_id: str, **failure_counts: int) -> list[str]:
        attempts = []

        def make_stub_stage(name: str) -> chain.Stage:
            def run_stage() -> None:
                attempts.append(name)
                if attempts.count(name) <= failure_counts.get(name, 0):
                    raise OSError("outage")
                Path(lake.raw.path(name)).mkdir(parents=True, exist_ok=True)
                Path(lake.raw.path(name), SUCCESS_MARKER).touch()

            return chain.Stage(name, lake.raw, [name], run_stage)

        try:
            chain.run_stages(lake, [make_stub_stage(name) for name in STAGES], run_id)
        except chain.StageFailedError:
            attempts.append("stopped")
        return attempts

    return run_stubs


def test_failed_stage_is_retried_once(run):
    assert run("a", transform=1) == ["extract", "transform", "transform", "load"]


def test_second_failure_aborts_pipeline_and_rerun_resumes_at_failed_stage(run):
    assert run("a", transform=2) == ["extract", "transform", "transform", "stopped"]
    assert run("a") == ["transform", "load"]
    assert run("a") == []


def test_stages_completed_by_another_run_are_not_skipped(run):
    run("older")
    assert run("newer", extract=2) == ["extract", "extract", "stopped"]
    assert run("newer") == STAGES
    assert run("older") == STAGES


def test_partial_write_reruns_stage_and_downstream_stages(spark, lake, run):
    run("a")
    with pytest.raises(Exception, match="outage"):
        lake.raw.write(
            "transform", spark.range(1).filter(F.raise_error("outage").isNull())
        )
    assert run("a") == ["transform", "load"]


def test_truncated_progress_file_is_ignored(lake, run):
    Path(lake.root).mkdir()
    Path(lake.root, chain.PROGRESS_FILE).write_text(
        '{"run_id": "a", "finished": ["extr'
    )
    assert run("a") == STAGES


def test_invalid_raw_schema_fails_before_any_table_is_overwritten(
    spark, lake, hostile_archive
):
    archive = Archive(spark, hostile_archive)
    lake.raw.write_all(
        extract.DATASETS, lambda dataset: archive.table(dataset).drop("event_codes")
    )
    with pytest.raises(SchemaError, match="player_lines: event_codes is missing"):
        transform.transform(lake.raw, lake.transformed, archive.rules)
    assert lake.transformed.datasets() == []


def test_resumed_run_over_stale_data_matches_clean_run(
    spark, lake, hostile_archive, tmp_path
):
    archive = Archive(spark, hostile_archive)

    def make_csv_source(name: str, fraction: float) -> extract.CsvSource:
        for dataset in extract.DATASETS:
            write_csv(
                archive.table(dataset).sample(fraction, seed=1),
                str(tmp_path / name / dataset),
            )
        return extract.CsvSource(str(tmp_path / name))

    def fail_after_first_table() -> None:
        transform.transform(lake.raw, lake.transformed, archive.rules, ["main"])
        raise OSError("outage")

    chain.run_stages(
        lake, chain.stages(make_csv_source("older", 0.5), lake, archive.rules), "older"
    )
    mtimes_before = get_file_mtimes(lake.outputs.root)

    source = make_csv_source("newer", 1.0)
    extract_stage, transform_stage, load_stage = stages = chain.stages(
        source, lake, archive.rules
    )
    with pytest.raises(chain.StageFailedError):
        chain.run_stages(
            lake,
            [
                extract_stage,
                replace(transform_stage, run=fail_after_first_table),
                load_stage,
            ],
            "newer",
        )
    assert get_file_mtimes(lake.outputs.root) == mtimes_before
    assert chain.run_stages(lake, stages, "newer") == ["transform", "load"]

    clean_lake = Lake.at(spark, str(tmp_path / "fresh"))
    clean_stages = chain.stages(source, clean_lake, archive.rules)
    chain.run_stages(clean_lake, clean_stages, "undisturbed")
    for resumed, expected in zip(stages, clean_stages):
        for dataset in expected.datasets:
            assert collect_row_counts(
                resumed.layer.read(dataset)
            ) == collect_row_counts(expected.layer.read(dataset))
