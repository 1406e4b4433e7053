"""Merge-on-read Parquet tables that support atomic updates without a full rewrite.

Every write goes to a new versioned directory and becomes visible only once that directory is marked complete. Nothing
is modified in place or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from scoreline.operators.joins import null_safe_join
from scoreline.sources import storage
from scoreline.sources.ranged_files import KeyRange, RangePartitionedFiles

SNAPSHOT, CHANGES = "snapshot", "changes"

_COMMIT_FOLDER_PATTERN = re.compile(rf"(\d+)-({SNAPSHOT}|{CHANGES})-([\w.-]*)")
_REMOVED, _VERSION = "_removed", "_version"
_MANIFEST_FILE = "files.json"


@dataclass(frozen=True)
class Commit:
    """A completed write. Jobs can use its ``label`` as an idempotency key to detect work already committed."""

    version: int
    kind: str
    label: str
    path: str


class CommitLog:
    """The log of completed writes under ``root``. Without snapshots, the commits form an append-only table.

    ``commits`` starts at the latest snapshot; older directories are only checked when their label is looked up.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        matches = filter(
            None,
            map(_COMMIT_FOLDER_PATTERN.fullmatch, storage.list_subfolders(spark, root)),
        )
        self.older = [
            Commit(int(match[1]), match[2], match[3], storage.child(root, match[0]))
            for match in matches
        ]
        self.commits: list[Commit] = []
        while self.older and not (self.commits and self.commits[0].kind == SNAPSHOT):
            commit = self.older.pop()
            if storage.is_complete(spark, commit.path):
                self.commits.insert(0, commit)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        matching_commits = (
            commit for commit in [*self.commits, *self.older] if commit.label == label
        )
        return any(
            storage.is_complete(self.spark, commit.path) for commit in matching_commits
        )

    def commit(self, write_fn: Callable[[str], None], label: str, kind: str) -> None:
        """Write the next commit with ``write_fn``, which must overwrite any partial output, and mark it complete."""
        version = self.commits[-1].version + 1 if self.commits else 0
        folder = f"{version:010d}-{kind}-{label}"
        if not _COMMIT_FOLDER_PATTERN.fullmatch(folder):
            raise ValueError(
                f"A label may hold only letters, digits, dots, dashes and underscores: {label!r}"
            )
        commit = Commit(version, kind, label, storage.child(self.root, folder))
        write_fn(commit.path)
        if not storage.is_complete(self.spark, commit.path):
            storage.write_text(
                self.spark, storage.child(commit.path, storage.SUCCESS_MARKER), ""
            )
        if kind == SNAPSHOT:
            self.older, self.commits = [*self.older, *self.commits], []
        self.commits.append(commit)

    def append(self, df: DataFrame, label: str) -> None:
        """Write ``df`` as the next commit."""
        self.commit(df.write.mode("overwrite").parquet, label, CHANGES)

    def read(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of the given commits."""
        return self.spark.read.parquet(*(commit.path for commit in commits))


class KeyedTable:
    """A table in which all rows of a key are upserted or deleted together. Key matching is null-safe.

    A snapshot lists files that are range-partitioned by key. A merge writes only the changed keys, which readers apply
    to the latest snapshot. After ``max_changes`` merges, the next one also compacts them into the affected files.
    Lookups and merges therefore avoid reading or rewriting the rest of the table.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], max_changes: int = 16
    ):
        self.log = CommitLog(spark, root)
        self.keys = list(keys)
        self.max_changes = max_changes

    @property
    def exists(self) -> bool:
        """Whether the table has any commits."""
        return bool(self.log.commits)

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned DataFrame."""
        snapshot = self._snapshot()
        return self._overlay(snapshot.read(), self._stored_changes(snapshot))

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys occur in ``lookup_df``, which is evaluated twice."""
        snapshot = self._snapshot()
        keys = lookup_df.select(self.keys).distinct()
        candidates = self._overlay(
            snapshot.touched_by(keys).read(), self._stored_changes(snapshot)
        )
        return null_safe_join(candidates, keys, self.keys, "left_semi")

    def replace_all(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``. Range partitioning evaluates it twice."""
        self._commit_snapshot(df, [], label)

    def merge(
        self, df: DataFrame, label: str = "", removes: Column | None = None
    ) -> None:
        """Upsert ``df``, replacing all stored rows for each of its keys. Rows matching ``removes`` are tombstones."""
        changes = df.withColumn(_REMOVED, F.coalesce(F.lit(removes), F.lit(False)))
        if not self.exists:
            self.replace_all(changes.filter(~F.col(_REMOVED)).drop(_REMOVED), label)
            return
        self.log.append(changes, label)
        if len(self.log.commits[1:]) > self.max_changes:
            self._fold(label)

    def add(
        self, increments: DataFrame, label: str = "", removes: Column | None = None
    ) -> None:
        """Add increments to a table whose non-key columns are totals. ``removes`` is evaluated on the new totals."""
        totals = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        combined = (
            self.rows_for(increments).unionByName(increments)
            if self.exists
            else increments
        )
        self.merge(combined.groupBy(self.keys).agg(*totals), label, removes)

    def superseded(self) -> list[str]:
        """List the files and directories new readers no longer need, in the order a retention job should expire them."""
        spark, older = self.log.spark, self.log.older
        snapshots = (
            commit
            for commit in older
            if commit.kind == SNAPSHOT and storage.is_complete(spark, commit.path)
        )
        old_paths = {
            path for commit in snapshots for path in self._snapshot(commit).paths
        }
        return [
            *sorted(old_paths.difference(self._snapshot().paths)),
            *(commit.path for commit in older),
        ]

    def _snapshot(self, commit: Commit | None = None) -> RangePartitionedFiles:
        if not self.exists:
            raise FileNotFoundError(
                f"Nothing has been stored in {storage.redact_path(self.log.root)} yet"
            )
        manifest = storage.read_text(
            self.log.spark,
            storage.child((commit or self.log.commits[0]).path, _MANIFEST_FILE),
        )
        return RangePartitionedFiles.from_json(self.log.spark, self.log.root, manifest)

    def _commit_snapshot(
        self, df: DataFrame, retained_files: Sequence[KeyRange], label: str
    ) -> None:
        def write_snapshot(folder: str) -> None:
            written = RangePartitionedFiles.write(df, self.log.root, self.keys)
            manifest = replace(
                written, files=[*retained_files, *written.files]
            ).to_json()
            storage.write_text(
                self.log.spark, storage.child(folder, _MANIFEST_FILE), manifest
            )

        self.log.commit(write_snapshot, label, SNAPSHOT)

    def _fold(self, label: str) -> None:
        """Compact all changes into the affected files. Include the smallest file so small files do not accumulate."""
        snapshot = self._snapshot()
        changes = self._stored_changes(snapshot)
        affected = snapshot.touched_by(
            reduce(DataFrame.union, (df.select(self.keys) for df in changes))
        )
        files_to_rewrite = {
            *affected.files,
            *sorted(snapshot.files, key=lambda file: file.n_rows)[:1],
        }
        compacted = self._overlay(
            replace(snapshot, files=list(files_to_rewrite)).read(), changes
        )
        self._commit_snapshot(
            compacted,
            [file for file in snapshot.files if file not in files_to_rewrite],
            label,
        )

    def _stored_changes(self, snapshot: RangePartitionedFiles) -> list[DataFrame]:
        reader = self.log.spark.read.schema(
            StructType([*snapshot.schema, StructField(_REMOVED, BooleanType())])
        )
        return [reader.parquet(commit.path) for commit in self.log.commits[1:]]

    def _overlay(self, base: DataFrame, changes: Sequence[DataFrame]) -> DataFrame:
        """Apply ``changes`` to ``base``, keeping only the latest version of each key and dropping tombstones."""
        if not changes:
            return base
        updates = reduce(
            DataFrame.unionByName,
            (df.withColumn(_VERSION, F.lit(i)) for i, df in enumerate(changes)),
        )
        latest_versions = updates.groupBy(self.keys).agg(
            F.max(_VERSION).alias(_VERSION)
        )
        if len(changes) > 1:
            updates = null_safe_join(
                updates, latest_versions, [*self.keys, _VERSION], "left_semi"
            )
        unchanged = null_safe_join(
            base, latest_versions.select(self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(
            updates.filter(~F.col(_REMOVED)).drop(_REMOVED, _VERSION)
        )
