"""The archive: a directory with one Parquet file or directory, ``<table>.parquet``, per input table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scoreline.sources import schemas, storage
from scoreline.sources.layers import Layer
from scoreline.sources.rulebook import Rulebook

# A backlog is processed in micro-batches of this many files, so an interruption loses at most one batch of work.
FILES_PER_BATCH = 10_000


class Archive:
    """Reads the input tables on demand, using their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        """Return the table's path."""
        return storage.child(self.root, f"{table}.parquet")

    def table(self, table: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.spark.read.schema(schemas.ARCHIVE[table]).parquet(self.path(table))

    def stream(
        self, table: str, files_per_batch: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a file stream, oldest file first, including files that arrive later."""
        reader = self.spark.readStream.schema(schemas.ARCHIVE[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A literal streaming path must be a directory, whereas a glob can also match a single file.
        return reader.parquet(storage.child(self.root, f"{{{table}.parquet}}"))

    @property
    def raw_layer(self) -> Layer:
        """Editions, match reports and player lines as the raw layer of the main pipeline."""
        return Layer(
            self.spark,
            self.root,
            {table: self.path(table) for table in schemas.RAW_LAYER},
        )

    @property
    def editions(self) -> DataFrame:
        """One row per competition and year."""
        return self.table("editions")

    @property
    def matches(self) -> DataFrame:
        """One row per match report."""
        return self.table("match_results")

    @property
    def lines(self) -> DataFrame:
        """One row per player on a team sheet."""
        return self.table("player_lines")

    @property
    def corrections(self) -> DataFrame:
        """The change feed of match upserts and deletes."""
        return self.table("match_corrections")

    @property
    def deliveries(self) -> DataFrame:
        """One row per delivered CSV file, with its full text."""
        return self.table("csv_files")

    @cached_property
    def rules(self) -> Rulebook:
        """The stage and name rules stored in the archive."""
        return Rulebook(self.table)
