"""Run the extract, transform and load stages as a resumable pipeline."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from scoreline.plans import extract, load, transform
from scoreline.plans.audit import log_layer
from scoreline.sources import storage
from scoreline.sources.layers import Lake, Layer
from scoreline.sources.rulebook import Rulebook

log = logging.getLogger(__name__)

PROGRESS_FILE = "_progress.json"
MAX_RETRIES = 1


class StageFailedError(RuntimeError):
    """Raised when a stage exhausts its retries. Downstream stages are not started."""


@dataclass(frozen=True)
class Stage:
    """An idempotent pipeline stage: ``run`` overwrites ``datasets`` in ``layer``."""

    name: str
    layer: Layer
    datasets: Sequence[str]
    run: Callable[[], object]


def stages(
    source: extract.CsvSource, lake: Lake, rules: Rulebook, *, repaired: bool = False
) -> list[Stage]:
    """Build the extract, transform and load stages. The first two log file statistics for their output."""

    def extract_and_log() -> None:
        extract.extract(source, lake.raw)
        log_layer(lake.raw)

    def transform_and_log() -> None:
        transform.transform(lake.raw, lake.transformed, rules, repaired=repaired)
        log_layer(lake.transformed)

    return [
        Stage("extract", lake.raw, extract.DATASETS, extract_and_log),
        Stage("transform", lake.transformed, transform.DATASETS, transform_and_log),
        Stage(
            "load",
            lake.outputs,
            load.DATASETS,
            lambda: load.load(lake.transformed, lake.outputs, rules),
        ),
    ]


class RunProgress:
    """A checkpoint in the lake that records the latest run's id and its completed stages."""

    def __init__(self, lake: Lake, run_id: str):
        self._spark = lake.raw.spark
        self._path = storage.child(lake.root, PROGRESS_FILE)
        self._run_id = run_id

    def finished(self) -> list[str]:
        """Return the completed stage names, or [] if the checkpoint is missing, truncated or from another run."""
        try:
            checkpoint = json.loads(storage.read_text(self._spark, self._path) or "{}")
        except json.JSONDecodeError:
            return []
        return (
            checkpoint["finished"] if checkpoint.get("run_id") == self._run_id else []
        )

    def record(self, completed_stages: Sequence[Stage]) -> None:
        """Overwrite the checkpoint with the given completed stages."""
        checkpoint = {
            "run_id": self._run_id,
            "finished": [stage.name for stage in completed_stages],
        }
        storage.write_text(self._spark, self._path, json.dumps(checkpoint))


def _run_with_retries(stage: Stage, max_retries: int) -> None:
    for retries_left in range(max_retries, -1, -1):
        try:
            stage.run()
            return
        except Exception as error:
            if not retries_left:
                raise StageFailedError(
                    f"Stage {stage.name} failed {max_retries + 1} times"
                ) from error
            log.warning(
                "Stage %s failed with %s and is tried again",
                stage.name,
                type(error).__name__,
            )


def run_stages(
    lake: Lake, pipeline: Sequence[Stage], run_id: str, max_retries: int = MAX_RETRIES
) -> list[str]:
    """Run the stages in order and return the names of those executed.

    Calling again with the same ``run_id`` resumes the run. A stage is skipped only if this run completed it
    and all upstream stages, and its datasets are still complete. Existing directories are not sufficient,
    since an earlier run may have written them.
    """
    progress = RunProgress(lake, run_id)
    completed_names = progress.finished()
    can_skip = [
        stage.name in completed_names and stage.layer.holds(stage.datasets)
        for stage in pipeline
    ]
    resume_index = [*can_skip, False].index(False)

    progress.record(pipeline[:resume_index])
    for index in range(resume_index, len(pipeline)):
        log.info("Run %s: starting %s", run_id, pipeline[index].name)
        _run_with_retries(pipeline[index], max_retries)
        progress.record(pipeline[: index + 1])
    return [stage.name for stage in pipeline[resume_index:]]
