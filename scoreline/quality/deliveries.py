"""Validate and ingest delivered CSV files that may have malformed headers or lines.

A delivery is a row of ``file_id``, ``dataset`` and ``csv_text``. Each header is parsed once per file.
Data lines are repartitioned before parsing, so a single large file does not cause a straggler task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from scoreline.functions import csv_text
from scoreline.functions.constants import constant_array
from scoreline.sources.csv_files import normalize_header_name
from scoreline.sources.layers import Layer
from scoreline.sources.schemas import BIGINT, INT, RAW_LAYER, TIME

# received_at is ingestion metadata, so it is not expected in source files.
EXPECTED_FIELDS: dict[str, list[StructField]] = {
    dataset: [field for field in schema if field.name != "received_at"]
    for dataset, schema in RAW_LAYER.items()
}

# Bit flags for the candidate types in type inference, in order of preference.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def _parse_header() -> Column:
    return csv_text.parse_header(F.col("csv_text"))


def _expected_field_array(get_attribute: Callable[[StructField], str]) -> Column:
    """Build an array by applying ``get_attribute`` to each expected field of the row's dataset."""
    return F.coalesce(
        *(
            F.when(
                F.col("dataset") == dataset,
                constant_array([get_attribute(field) for field in fields], "string"),
            )
            for dataset, fields in EXPECTED_FIELDS.items()
        )
    )


def _with_header_positions(files: DataFrame, *datasets: str) -> DataFrame:
    """Filter to the given datasets and add ``n_names`` and the header ``positions`` of the expected columns.

    Positions are 1-based; 0 means the column is missing from the header.
    """
    expected_keys = _expected_field_array(
        lambda field: normalize_header_name(field.name)
    )
    positions = F.transform(
        expected_keys, lambda key: F.array_position("keys", key).cast("int")
    )
    return (
        files.filter(F.col("dataset").isin(*datasets))
        .withColumn("keys", F.transform(_parse_header(), csv_text.header_key))
        .withColumns({"n_names": F.size("keys"), "positions": positions})
    )


def _parse_data_lines(files: DataFrame, *keep_columns: str) -> DataFrame:
    """Parse the non-empty lines after each header into ``fields``, with their line numbers in the file."""
    return (
        files.select(
            *keep_columns,
            F.posexplode(csv_text.split_lines(F.col("csv_text"))).alias(
                "index", "line_text"
            ),
        )
        .filter("index > 0 AND line_text != ''")
        .select(*keep_columns, F.expr("index + 1 AS line_no"), "line_text")
        .repartition("file_id", "line_no")
        # Explode a single-element array to block predicate pushdown, which would re-parse the line for each filter.
        .withColumn(
            "fields", F.explode(F.array(csv_text.parse_fields(F.col("line_text"))))
        )
    )


def _position_if_invalid(position: Column, type_name: Column) -> Column:
    """Return ``position`` if that field is non-empty and cannot be cast to ``type_name``, otherwise null."""
    field = F.get("fields", position - 1)
    cast_failed = F.coalesce(
        *(
            F.when(
                type_name == t.simpleString(), csv_text.strict_cast(field, t).isNull()
            )
            for t in (INT, BIGINT, TIME)
        )
    )
    return F.when((field != "") & cast_failed, position)


def _validate_lines(files: DataFrame, *datasets: str) -> DataFrame:
    """Validate the data lines of the given datasets, adding a rejection ``reason`` and the leftmost ``bad_column``."""
    lines_df = _parse_data_lines(
        _with_header_positions(files, *datasets),
        "file_id",
        "dataset",
        "n_names",
        "positions",
    )
    field_count_matches = F.size("fields") == F.col("n_names")
    bad_positions = F.zip_with(
        "positions",
        _expected_field_array(lambda field: field.dataType.simpleString()),
        _position_if_invalid,
    )
    reason = (
        F.when(F.isnull("fields"), "bad_quotes")
        .when(~field_count_matches, "field_count")
        .when(F.isnotnull("bad_position"), "bad_value")
    )
    column_no = F.array_position("positions", F.col("bad_position")).cast("int")
    return lines_df.withColumn(
        "bad_position", F.when(field_count_matches, F.array_min(bad_positions))
    ).withColumns(
        {
            "reason": reason,
            "bad_column": F.element_at(
                _expected_field_array(lambda field: field.name), column_no
            ),
        }
    )


def parse_valid_rows(files: DataFrame, dataset: str) -> DataFrame:
    """Parse a dataset's valid lines into typed rows, with their source file id and line number."""
    typed_columns = (
        csv_text.strict_cast(
            F.expr(f"get(fields, positions[{i}] - 1)"), field.dataType
        ).alias(field.name)
        for i, field in enumerate(EXPECTED_FIELDS[dataset])
    )
    return (
        _validate_lines(files, dataset)
        .filter("reason IS NULL")
        .select("file_id", "line_no", *typed_columns)
    )


def find_invalid_lines(files: DataFrame) -> DataFrame:
    """Return each invalid line with its first failed check: quoting, field count or value type."""
    invalid_df = _validate_lines(files, *EXPECTED_FIELDS).filter("reason IS NOT NULL")
    return invalid_df.select(
        "file_id", "line_no", "dataset", "reason", "bad_column", "line_text"
    )


def land(files: DataFrame, target: Layer) -> dict[str, DataFrame]:
    """Overwrite the three datasets in ``target`` with the valid rows from the delivered files."""
    return target.write_all(
        EXPECTED_FIELDS, lambda dataset: parse_valid_rows(files, dataset)
    )


def quarantine(files: DataFrame, target: Layer) -> DataFrame:
    """Overwrite the ``quarantine`` dataset in ``target`` with the invalid lines from the delivered files."""
    return target.write("quarantine", find_invalid_lines(files))


def check_headers(files: DataFrame) -> DataFrame:
    """Report each file's missing columns, extra column count and whether its header is reordered."""
    expected_names = _expected_field_array(lambda field: field.name)
    matched_positions = F.array_remove("positions", 0)
    checks = {
        "missing_columns": F.array_join(
            F.filter(expected_names, lambda _, i: F.get("positions", i) == 0), ","
        ),
        "n_extra": F.col("n_names") - F.size(matched_positions),
        "reordered": matched_positions != F.sort_array(matched_positions),
    }
    status = (
        F.when(F.col("n_names") == 0, "empty")
        .when(F.col("missing_columns") != "", "missing")
        .when(F.col("n_extra") > 0, "extra")
        .when(F.col("reordered"), "reordered")
        .otherwise("ok")
    )
    checked_df = _with_header_positions(files, *EXPECTED_FIELDS).withColumns(checks)
    return checked_df.select("file_id", "dataset", *checks, status.alias("status"))


def _compatible_type_mask(value: Column) -> Column:
    int_bit, bigint_bit, double_bit, timestamp_bit = _TYPE_BITS.values()
    return (
        F.when(
            csv_text.strict_cast(value, BIGINT).between(-(2**31), 2**31 - 1),
            int_bit | bigint_bit | double_bit,
        )
        .when(csv_text.strict_cast(value, BIGINT).isNotNull(), bigint_bit | double_bit)
        .when(csv_text.is_decimal(value), double_bit)
        .when(csv_text.strict_cast(value, TIME).isNotNull(), timestamp_bit)
        .otherwise(0)
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column that fits all non-empty values in well-formed lines."""
    type_stats_df = (
        _parse_data_lines(
            files.withColumn("n_names", F.size(_parse_header())), "file_id", "n_names"
        )
        .filter("size(fields) = n_names")
        .select("file_id", F.posexplode("fields").alias("position", "value"))
        .filter("value != ''")
        .groupBy("file_id", "position")
        .agg(
            F.bit_and(_compatible_type_mask(F.col("value"))).alias("types"),
            F.count("*").alias("n_values"),
        )
    )
    inferred_type = F.coalesce(
        *(
            F.when(F.col("types").bitwiseAND(bit) > 0, name)
            for name, bit in _TYPE_BITS.items()
        ),
        F.lit("string"),
    )
    return (
        files.select("file_id", F.posexplode(_parse_header()).alias("position", "name"))
        .join(type_stats_df, ["file_id", "position"], "left")
        .select(
            "file_id",
            F.expr("position + 1 AS column_no"),
            F.replace("name", F.lit("\N{BYTE ORDER MARK}")).alias("header_name"),
            inferred_type.alias("inferred_type"),
            F.zeroifnull("n_values").alias("n_values"),
        )
    )
