"""Column expressions for strict CSV parsing. Spark's CSV reader tolerates malformed quoting, which we need to report.

The patterns use possessive quantifiers, so they run in linear time and constant stack space on any line.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from scoreline.sources.schemas import BIGINT, INT, TEXT, TIME

_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"

_INTEGER = r"\A-?[0-9]++\z"
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_TYPE_PATTERNS = {INT: _INTEGER, BIGINT: _INTEGER, TIME: _TIME}


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF, dropping the line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def parse_header(text: Column) -> Column:
    """Split the first line on every comma. Return an empty array if that line is empty."""
    header = F.regexp_replace(F.regexp_extract(text, r"\A[^\n]*+\n?", 0), r"\r?\n", "")
    return F.when(header == "", F.array()).otherwise(F.split(header, ","))


def header_key(name: Column) -> Column:
    """Normalize a header name for matching by keeping only ASCII letters and lowercasing them."""
    return F.translate(
        F.regexp_replace(name, "[^A-Za-z]", ""), ascii_uppercase, ascii_lowercase
    )


def parse_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if a quote is misplaced or unclosed."""

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    unquoted_fields = F.when(line.rlike(_VALID_LINE), F.transform(raw_fields, unquote))
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def strict_cast(field: Column, data_type: DataType) -> Column:
    """Cast a field without trimming or rounding. Return null if it is empty or not strictly valid for the type."""
    if data_type == TEXT:
        return F.when(field != "", field)
    return F.when(field.rlike(_TYPE_PATTERNS[data_type]), field.try_cast(data_type))


def is_decimal(field: Column) -> Column:
    """Check whether the field consists of digits with an optional minus sign and an optional fractional part."""
    return field.rlike(_DECIMAL)
