"""Extract stage: ingest the source CSV files into the raw layer, typed but not cleaned."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from scoreline.sources import storage
from scoreline.sources.csv_files import CsvOptions, read_csv
from scoreline.sources.layers import Layer, process_in_parallel
from scoreline.sources.schemas import ARCHIVE, RAW_LAYER, build_schema

DATASETS = tuple(RAW_LAYER)


@dataclass(frozen=True)
class CsvSource:
    """Source CSV files under ``root``, a directory or object store URI.

    A dataset resolves to the file ``<dataset>.csv`` or the directory ``<dataset>``, unless ``files`` maps it to
    another name or a glob pattern relative to the root.
    """

    root: str
    files: Mapping[str, str] = field(default_factory=dict)
    options: CsvOptions = CsvOptions()

    def path(self, spark: SparkSession, dataset: str) -> str:
        """Resolve the path to the dataset's files."""
        if dataset in self.files:
            return storage.child(self.root, self.files[dataset])
        file_path = storage.child(self.root, f"{dataset}.csv")
        return (
            file_path
            if storage.exists(spark, file_path)
            else storage.child(self.root, dataset)
        )

    def read(self, spark: SparkSession, dataset: str) -> DataFrame:
        """Read a dataset with its declared schema, falling back to the header columns if it has none."""
        return read_csv(
            spark,
            self.path(spark, dataset),
            ARCHIVE.get(dataset, build_schema()),
            self.options,
        )


def extract(
    source: CsvSource, raw: Layer, datasets: Iterable[str] = DATASETS
) -> dict[str, DataFrame]:
    """Overwrite each raw dataset from its source files and return DataFrames that read the written data.

    No cleaning is applied: duplicate rows, empty rows and extra whitespace are preserved.
    All headers are validated before any dataset is overwritten.
    """
    source_dfs = process_in_parallel(
        raw.spark, datasets, lambda dataset: source.read(raw.spark, dataset)
    )
    return raw.write_all(source_dfs, source_dfs.get)
