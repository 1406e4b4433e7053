"""Incremental ingestion of delivered CSV files, from the raw layer through to the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.joins import with_group_aggregates
from scoreline.plans import load, transform
from scoreline.quality import deliveries
from scoreline.sources import storage
from scoreline.sources.keyed_table import CommitLog
from scoreline.sources.layers import Lake, Layer, process_in_parallel
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import EDITION_KEY, RAW_LAYER, TIME
from scoreline.sources.workspace import materialize

_LINEAGE_COLUMNS = ["file_id", "line_no"]


def validate_delivered_editions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming editions with a rejection ``reason`` column, which is null for accepted rows."""
    source_position = F.struct(_LINEAGE_COLUMNS)
    reason = (
        F.when(F.isnull("competition_id") | F.isnull("edition_year"), "missing_key")
        .when(F.col("is_known"), "already_stored")
        .when(source_position < F.col("latest"), "delivered_again")
    )
    with_latest = with_group_aggregates(
        incoming, EDITION_KEY, latest=F.max(source_position)
    )
    flagged = with_latest.join(
        existing.select(*EDITION_KEY, F.lit(True).alias("is_known")),
        EDITION_KEY,
        "left",
    )
    return flagged.select(*incoming.columns, reason.alias("reason"))


class DeliveryIntake:
    """Ingests each delivered file into the lake's raw layer exactly once.

    Raw datasets and the quarantine have one directory per load. A load's files are recorded in the commit log only
    after the dashboard is updated, so an interrupted load is retried into the same directories.
    """

    def __init__(self, lake: Lake, rules: Rulebook):
        spark = lake.raw.spark
        self.lake = lake
        self.raw = Layer(
            spark,
            lake.raw.root,
            {dataset: lake.raw.path(f"{dataset}/*") for dataset in RAW_LAYER},
        )
        self.quarantine = Layer(spark, storage.child(lake.root, "quarantine"))
        self._offered_editions = Layer(
            spark, storage.child(lake.root, "offered-editions")
        )
        self._ledger = CommitLog(spark, storage.child(lake.root, "ledger"))
        self._rules = rules

    @property
    def has_started(self) -> bool:
        """Whether the initial load of the raw layer has been written."""
        return self.lake.raw.holds(f"{dataset}/start" for dataset in RAW_LAYER)

    def start(self, source: Layer) -> None:
        """Write the initial load of the raw layer, which later deliveries append to."""
        datasets = {
            f"{dataset}/start": df
            for dataset, df in source.read_all(RAW_LAYER, RAW_LAYER).items()
        }
        self.lake.raw.write_all(datasets, datasets.get)

    def add(self, files: DataFrame) -> None:
        """Ingest valid lines from files with new IDs, quarantine invalid lines, and refresh all downstream tables."""
        if self._ledger.commits:
            files = materialize(
                files.join(
                    self._ledger.read(self._ledger.commits), "file_id", "left_anti"
                ),
                "files",
            )
            if files.isEmpty():
                return
        load_id = f"load-{len(self._ledger.commits):06d}"
        process_in_parallel(
            self.raw.spark,
            [*RAW_LAYER, "faulty"],
            lambda dataset: self._store(dataset, files, load_id),
        )
        self._settle_editions()
        transform.transform(self.raw, self.lake.transformed, self._rules)
        load.publish(self.lake.transformed, self.lake.outputs, self._rules)
        self._ledger.append(files.select("file_id"), load_id)

    def _store(self, dataset: str, files: DataFrame, load_id: str) -> DataFrame:
        if dataset == "faulty":
            return self.quarantine.write(
                f"lines/{load_id}", deliveries.find_invalid_lines(files)
            )
        valid_rows = deliveries.parse_valid_rows(files, dataset)
        if dataset == "editions":
            return self._offered_editions.write(load_id, valid_rows)
        raw_rows = valid_rows.drop(*_LINEAGE_COLUMNS).withColumn(
            "received_at", F.lit(None).cast(TIME)
        )
        return self.lake.raw.write(f"{dataset}/{load_id}", raw_rows)

    def _settle_editions(self) -> None:
        """Revalidate and deduplicate editions across all loads so the result is independent of load order."""
        validated = validate_delivered_editions(
            self._offered_editions.read("*"), self.lake.raw.read("editions/start")
        )
        self.lake.raw.write(
            "editions/delivered",
            validated.filter("reason IS NULL").drop("reason", *_LINEAGE_COLUMNS),
        )
        self.quarantine.write("editions", validated.filter("reason IS NOT NULL"))
