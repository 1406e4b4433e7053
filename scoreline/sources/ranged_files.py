"""Range-partitioned Parquet files with min/max key statistics, so that key lookups can skip irrelevant files."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreline.sources import storage
from scoreline.sources.schemas import BIGINT, INT, TEXT


class KeyRange(NamedTuple):
    """A file's path relative to the root, its min and max keys, and its row count."""

    name: str
    low: tuple
    high: tuple
    n_rows: int


def _nulls_first_key(key: Sequence) -> tuple:
    """Return a Python sort key that matches Spark's nulls-first ordering."""
    return tuple((value is not None, value) for value in key)


@dataclass(frozen=True)
class RangePartitionedFiles:
    """A set of ``files`` under ``root``, range-partitioned by the ``keys`` columns."""

    spark: SparkSession
    root: str
    schema: StructType
    keys: list[str]
    files: list[KeyRange]

    @classmethod
    def write(
        cls, rows: DataFrame, root: str, keys: Sequence[str]
    ) -> RangePartitionedFiles:
        """Write the rows to new files, recording min/max statistics for the leading integer or string keys."""
        spark = rows.sparkSession
        folder = f"data/{uuid4().hex}"
        rows.repartitionByRange(*keys).write.parquet(storage.child(root, folder))
        keys = list(
            takewhile(
                lambda key: rows.schema[key].dataType in (INT, BIGINT, TEXT), keys
            )
        )
        by_file = (
            spark.read.schema(rows.schema)
            .parquet(storage.child(root, folder))
            .groupBy("_metadata.file_name")
        )
        stats = by_file.agg(
            F.min(F.struct(*keys)), F.max(F.struct(*keys)), F.count("*")
        ).collect()
        files = [
            KeyRange(f"{folder}/{name}", tuple(low), tuple(high), n_rows)
            for name, low, high, n_rows in stats
        ]
        return cls(spark, root, rows.schema, keys, files)

    @classmethod
    def from_json(
        cls, spark: SparkSession, root: str, manifest_json: str
    ) -> RangePartitionedFiles:
        """Deserialize a manifest produced by ``to_json``."""
        manifest = json.loads(manifest_json)
        files = [
            KeyRange(name, tuple(low), tuple(high), n_rows)
            for name, low, high, n_rows in manifest["files"]
        ]
        return cls(
            spark,
            root,
            StructType.fromJson(manifest["schema"]),
            manifest["keys"],
            files,
        )

    def to_json(self) -> str:
        """Serialize the manifest. Paths are relative, so it stays valid if the root is moved."""
        return json.dumps(
            {"schema": self.schema.jsonValue(), "keys": self.keys, "files": self.files}
        )

    @property
    def paths(self) -> list[str]:
        """The full paths of the files."""
        return [storage.child(self.root, file.name) for file in self.files]

    def read(self) -> DataFrame:
        """Read the files as a DataFrame."""
        return self.spark.read.schema(self.schema).parquet(*self.paths)

    def touched_by(self, lookup_df: DataFrame) -> RangePartitionedFiles:
        """Prune to the files that may contain keys in ``lookup_df``, using one key range per shuffle partition."""
        if len(self.files) <= 1 or not self.keys:
            return self
        key = F.struct(*self.keys)
        n_ranges = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        grouped = (
            lookup_df.select(self.keys)
            .repartitionByRange(n_ranges, *self.keys)
            .groupBy(F.spark_partition_id())
        )
        bounds = grouped.agg(F.min(key), F.max(key)).collect()
        lower_bounds, upper_bounds = (
            sorted(_nulls_first_key(row[i]) for row in bounds) for i in (1, 2)
        )

        def overlaps_lookup_range(file: KeyRange) -> bool:
            range_index = bisect_left(upper_bounds, _nulls_first_key(file.low))
            return range_index < len(lower_bounds) and lower_bounds[
                range_index
            ] <= _nulls_first_key(file.high)

        return replace(self, files=list(filter(overlaps_lookup_range, self.files)))
