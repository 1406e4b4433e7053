"""CSV source and sink that share one dialect, so values round-trip through a write and a read."""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from scoreline.sources import storage
from scoreline.sources.csv_records import read_records
from scoreline.sources.schemas import TEXT, SchemaError, column_named

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip files are not splittable, so limit each to about one task's worth of rows.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 500_000,
}

# Maps the short header names used by single-competition exports to the declared column names.
HEADER_ALIASES = {
    "year": "edition_year",
    "event": "event_codes",
    "position": "player_position",
}

# Columns that the main pipeline does not require. They are null if missing from a source.
OPTIONAL_COLUMNS = {
    "round_id",
    "kickoff",
    "stadium",
    "attendance",
    "received_at",
    "line_up",
    "shirt_number",
    "player_position",
    "coach_name",
}


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading CSV source files.

    infer_types: infer column types from the data, which costs an extra pass over the files.
    encoding: the character encoding. Invalid bytes are replaced with U+FFFD.
    competition_id: the default for files that have no such column.
    lenient: read malformed values and missing trailing fields as null (PERMISSIVE mode).
    """

    infer_types: bool = False
    encoding: str = "UTF-8"
    competition_id: int | None = None
    lenient: bool = False


def normalize_header_name(name: str) -> str:
    """Normalize a header name for matching by keeping only its ASCII letters, in lowercase."""
    return re.sub("[^A-Za-z]", "", name).lower()


def _match_header(header: Sequence[str], schema: StructType) -> dict[str, str]:
    """Map each declared column found in the header to its first matching header name, trying aliases last."""
    declared = {normalize_header_name(name): name for name in schema.names}
    aliases = {
        alias: name for alias, name in HEADER_ALIASES.items() if name in schema.names
    }
    source_names: dict[str, str] = {}
    for lookup in (declared, aliases):
        for name in header:
            if normalize_header_name(name) in lookup:
                source_names.setdefault(lookup[normalize_header_name(name)], name)
    return source_names


def _parse_column_names(header: str) -> list[str]:
    """Parse a header line into column names, disambiguating empty and duplicate names by position."""
    names = next(csv.reader([header]))
    lowercase_names = [name.lower() for name in names]
    return [
        (
            name
            if name and lowercase_names.count(name.lower()) == 1
            else f"{name or '_c'}{position}"
        )
        for position, name in enumerate(names)
    ]


def _infer_types(header: str, records: DataFrame) -> list[DataType]:
    """Run Spark's schema inference on the records. Only the JVM reader accepts a Dataset of strings directly."""
    spark = records.sparkSession
    csv_lines = spark.range(1, numPartitions=1).select(F.lit(header)).union(records)
    reader = spark.read.options(**DIALECT, header=True, inferSchema=True)._jreader
    inferred = reader.csv(
        getattr(csv_lines._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    )
    return [field.dataType for field in DataFrame(inferred, spark).schema]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Read a file, directory or glob of CSV files that share one header, using the declared column names.

    Columns are matched by header name, never by position. Undeclared columns are kept after the declared ones.
    The read fails on a mismatched header and, by default, on a value that cannot be parsed as its type;
    use ``scoreline.quality.deliveries`` to ingest untrusted files.
    """
    header, records = read_records(spark, path, options.encoding)
    names = _parse_column_names(header)
    source_names = _match_header(names, schema)

    defaults: dict[str, int | None] = dict.fromkeys(OPTIONAL_COLUMNS)
    if options.competition_id is not None:
        defaults["competition_id"] = options.competition_id
    missing = [
        name
        for name in schema.names
        if name not in source_names and name not in defaults
    ]
    if missing:
        raise SchemaError(
            f"{storage.redact_path(path)}: the header lacks {', '.join(missing)}"
        )

    declared_types = {
        source_name: schema[name].dataType for name, source_name in source_names.items()
    }
    file_fields = map(
        StructField,
        names,
        _infer_types(header, records) if options.infer_types else [TEXT] * len(names),
    )
    file_schema = StructType(
        [
            _resolve_field_type(field, declared_types.get(field.name))
            for field in file_fields
        ]
    )
    dialect = dict(DIALECT, mode="PERMISSIVE" if options.lenient else "FAILFAST")
    parsed = records.select(
        F.from_csv("text", file_schema.toDDL(), dialect).alias("row")
    ).select("row.*")
    return parsed.select(
        *(
            (
                column_named(source_names[field.name]).alias(field.name)
                if field.name in source_names
                else F.lit(defaults[field.name]).cast(field.dataType).alias(field.name)
            )
            for field in schema
        ),
        *(column_named(name) for name in parsed.columns if name not in declared_types),
    )


def _resolve_field_type(
    inferred_field: StructField, declared_type: DataType | None
) -> StructField:
    """Keep the inferred type, unless it would corrupt a string (``81.300``) or inference fell back to string."""
    if declared_type is not None and TEXT in (declared_type, inferred_field.dataType):
        return StructField(inferred_field.name, declared_type)
    return inferred_field


def write_csv(df: DataFrame, path: str, *, compressed: bool = False) -> None:
    """Write UTF-8 CSV files, optionally gzipped, to a new directory. Empty strings and nulls become empty cells."""
    writer = df.write.options(
        **DIALECT,
        header=True,
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    )
    (writer.options(**_GZIP_OPTIONS) if compressed else writer).csv(path)
