"""Split CSV files into records consistently, regardless of file size or the number of input splits.

A record ends at an LF or CRLF outside quotes, which is not part of the record. A quote opens a quoted cell only at the
start of the cell; anywhere else it is literal text. Empty lines are skipped, but whitespace-only lines are records.

Files are always read line by line, which keeps them splittable. A first pass detects the files with multiline cells.
Only the lines of those files are sorted, block by block, and merged into records.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.blocks import (
    apply_block_windows,
    sum_preceding,
    sum_since_reset,
)
from scoreline.operators.joins import with_group_aggregates
from scoreline.sources import storage
from scoreline.sources.schemas import SchemaError
from scoreline.sources.workspace import materialize

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"[^,]*+|[^",][^,]*+|)'
_UNCLOSED_CELL_PATTERN = rf'\A(?:{_CELL},)*+"{_QUOTED_TEXT}\z'
_CELL_CONTINUATION_PATTERN = rf'\A{_QUOTED_TEXT}(?:\z|",|"\r?\z)'

_LINE_ORDER = ["split", "number"]


def _decode_line(line: Column, encoding: str) -> Column:
    """Decode a line, replacing bytes that are invalid in the encoding with U+FFFD."""
    codec_name = codecs.lookup(encoding).name
    if codec_name in ("utf-16", "utf-32"):
        raise ValueError(f"Name the byte order of {encoding}, as in UTF-16LE")
    if codec_name == "utf-8":
        return F.make_valid_utf8(line)
    if codec_name == "ascii":
        return F.regexp_replace(
            _decode_line(line, "ISO-8859-1"),
            r"[^\x00-\x7F]",
            "\N{REPLACEMENT CHARACTER}",
        )
    return F.decode(line.cast("binary"), encoding)


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _has_unclosed_quote(text: Column) -> Column:
    return text.contains('"') & text.rlike(_UNCLOSED_CELL_PATTERN)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one ``text`` per record, skipping headers. A quote that is never closed merges no lines."""
    text = F.col("text")
    continues = text.rlike(_CELL_CONTINUATION_PATTERN)
    open_if_inside = F.when(
        continues, _has_unclosed_quote(F.concat(F.lit('"'), text))
    ).otherwise(_has_unclosed_quote(text))
    # Each line preserves the in-quotes state, toggles it, or resets it regardless of the previous state.
    flips = sum_since_reset(
        F.col("opens").cast("int"), resets=F.col("opens") == F.col("open_if_inside")
    )
    n_nonempty_before = sum_preceding((_strip_carriage_return(text) != "").cast("int"))
    flagged = lines.withColumns(
        {
            "opens": _has_unclosed_quote(text),
            "open_if_inside": open_if_inside,
            "continues": continues,
        }
    )
    numbered_lines = (
        apply_block_windows(
            flagged,
            ["file"],
            _LINE_ORDER,
            flips=flips,
            line_no=sum_preceding(F.lit(1)),
            n_filled=n_nonempty_before,
        )
        .filter("n_filled > 0")
        .withColumn("goes_on", F.expr("flips % 2 = 1 AND continues"))
        .select(
            "file",
            "line_no",
            "text",
            "goes_on",
            F.expr("IF(goes_on, open_if_inside, opens) AS ends_open"),
        )
    )
    is_fragment = F.col("goes_on") | F.col("ends_open")
    starts_record = (~F.col("goes_on")).cast("int")
    fragments = apply_block_windows(
        numbered_lines.filter(is_fragment),
        ["file"],
        ["line_no"],
        record=sum_preceding(starts_record),
    )
    fragments = materialize(
        fragments.withColumn("record", F.col("record") + starts_record), "parts"
    )
    merged_records = (
        with_group_aggregates(
            fragments, ["file", "record"], is_unclosed=F.bool_and("ends_open")
        )
        .groupBy("file", "record", F.when(F.col("is_unclosed"), F.col("line_no")))
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "\n"
            ).alias("text")
        )
    )
    return (
        numbered_lines.filter(~is_fragment)
        .select("text")
        .union(merged_records.select("text"))
    )


def read_records(
    spark: SparkSession, path: str, encoding: str
) -> tuple[str, DataFrame]:
    """Return the header line, which all files at the path must share, and the ``text`` of their data records."""
    scan = spark.read.option("encoding", encoding).text(path, lineSep="\n")
    lines = scan.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        _decode_line(F.col("value"), encoding).alias("text"),
    )
    content = _strip_carriage_return(F.col("text"))
    line_id = F.monotonically_increasing_id()
    is_header_candidate = (F.col("split") == 0) & (content != "")
    first_line = lines.filter(is_header_candidate).select(content).first()
    header = first_line[0].removeprefix("\N{BYTE ORDER MARK}") if first_line else ""
    if "\r" in header:
        raise SchemaError(f"{storage.redact_path(path)}: lines must end in LF or CRLF")

    matches_header = content.isin(header, "\N{BYTE ORDER MARK}" + header)
    candidate_line_id = F.when(is_header_candidate, F.col("number"))
    lines_by_file = lines.withColumn("number", line_id).groupBy("file")
    file_checks = lines_by_file.agg(
        F.min(candidate_line_id)
        .eqNullSafe(F.min(F.when(matches_header, candidate_line_id)))
        .alias("has_header"),
        (
            F.bool_or(_has_unclosed_quote(F.col("text")))
            | (F.count_if(matches_header) > 1)
        ).alias("needs_order"),
    )
    # Safe to collect: at most one small row per file, and the driver already holds the file listing.
    flagged_files = file_checks.filter("needs_order OR NOT has_header").collect()
    if mismatched_files := [row.file for row in flagged_files if not row.has_header]:
        raise SchemaError(
            f"{storage.redact_path(min(mismatched_files))}: CSV header does not conform to {header!r}"
        )

    needs_order = F.col("file").isin([row.file for row in flagged_files])
    records = lines.filter(~needs_order & ~matches_header).select("text")
    if flagged_files:
        records = records.union(
            _merge_multiline_records(
                lines.filter(needs_order).withColumn("number", line_id)
            )
        )
    return header, records.select(content.alias("text")).filter("text != ''")
