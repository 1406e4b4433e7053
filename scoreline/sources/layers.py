"""Data lake layers, each a root with one Parquet directory per dataset. Stages exchange data only through layers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreline.session import parquet_codec
from scoreline.sources import storage
from scoreline.sources.schemas import conform_to_schema

log = logging.getLogger(__name__)


def process_in_parallel(
    spark: SparkSession, datasets: Iterable[str], process_fn: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Process datasets concurrently, so that straggler tasks in one Spark job do not leave executors idle.

    Waits for all calls to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            dataset: pool.submit(inheritable_thread_target(spark)(process_fn), dataset)
            for dataset in datasets
        }
    return {dataset: future.result() for dataset, future in futures.items()}


@dataclass(frozen=True)
class Layer:
    """The datasets under ``root``, which is a directory or an object-store URI.

    ``paths`` provides a path or glob for datasets that are not stored at ``root/<dataset>``.
    """

    spark: SparkSession
    root: str
    paths: Mapping[str, str] = field(default_factory=dict)

    def path(self, dataset: str) -> str:
        """Return the dataset's path."""
        return self.paths.get(dataset) or storage.child(self.root, dataset)

    def datasets(self) -> list[str]:
        """List the names of the dataset directories under the root."""
        return storage.list_subfolders(self.spark, self.root)

    def holds(self, datasets: Iterable[str]) -> bool:
        """Return whether all the given datasets have been completely written."""
        return all(
            storage.is_complete(self.spark, self.path(dataset)) for dataset in datasets
        )

    def read(
        self, dataset: str, expected_schema: StructType | None = None
    ) -> DataFrame:
        """Read a dataset, validating its stored schema against ``expected_schema`` if given."""
        df = self.spark.read.parquet(self.path(dataset))
        return (
            df
            if expected_schema is None
            else conform_to_schema(df, expected_schema, dataset)
        )

    def read_all(
        self, datasets: Iterable[str], expected_schemas: Mapping[str, StructType]
    ) -> dict[str, DataFrame]:
        """Read datasets in parallel, validating each against its entry in ``expected_schemas``."""
        return process_in_parallel(
            self.spark,
            datasets,
            lambda dataset: self.read(dataset, expected_schemas[dataset]),
        )

    def write(self, dataset: str, rows: DataFrame) -> DataFrame:
        """Overwrite a dataset and return a DataFrame that reads the written files."""
        path = self.path(dataset)
        rows.write.mode("overwrite").parquet(
            path, compression=parquet_codec(self.spark)
        )
        log.info("Wrote %s", storage.redact_path(path))
        return self.spark.read.schema(rows.schema).parquet(path)

    def write_all(
        self, datasets: Iterable[str], build_fn: Callable[[str], DataFrame]
    ) -> dict[str, DataFrame]:
        """Build and write datasets in parallel, and return DataFrames that read the written files."""
        return process_in_parallel(
            self.spark, datasets, lambda dataset: self.write(dataset, build_fn(dataset))
        )


@dataclass(frozen=True)
class Lake:
    """The three layers of the main pipeline."""

    root: str
    raw: Layer
    transformed: Layer
    outputs: Layer

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, outputs_root: str | None = None
    ) -> Lake:
        """Return a lake with its layers under ``root``. ``outputs_root`` overrides the location of the outputs."""
        return cls(
            root=root,
            raw=Layer(spark, storage.child(root, "raw")),
            transformed=Layer(spark, storage.child(root, "transformed")),
            outputs=Layer(spark, outputs_root or storage.child(root, "outputs")),
        )
