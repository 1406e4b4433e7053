"""Tests for reading and writing source CSV files."""

from __future__ import annotations

from datetime import datetime

import pytest

from scoreline.plans.extract import CsvSource, extract
from scoreline.sources.csv_files import CsvOptions, read_csv, write_csv
from scoreline.sources.layers import Layer
from scoreline.sources.schemas import BIGINT, INT, TEXT, TIME, SchemaError, build_schema
from tests.support import assert_rows, collect_row_counts, make_df

SCHEMA = build_schema(match_id=BIGINT, stage=TEXT, kickoff=TIME)

# Synthetic field values that CSV dialects tend to corrupt.
EDGE_CASE_TEXTS = [
    " ",
    "  padded ",
    "\t",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\",
    '\\"',
    "two\nlines",
    "\n",
    "a\r\nb",
]
EDGE_CASE_TEXTS += [
    "a\rb",
    "\r",
    "#comment",
    "null",
    "NULL",
    "\\N",
    "a\x00b",
    "\x00",
    "É�\U0001d538",
    "x" * 70_000,
]
EDGE_CASE_TEXTS += ["\N{BYTE ORDER MARK}a", "\N{LINE SEPARATOR}", "81.300", "007"]
EDGE_CASE_TIMES = [
    datetime(1, 1, 1),
    datetime(1582, 10, 10),
    datetime(2021, 3, 14, 2, 30, 0, 1),
    datetime.max,
]


@pytest.fixture
def read(spark, tmp_path):
    """Return a helper that writes text to a temporary CSV file and reads it as a DataFrame."""

    def read_text(text: str, schema=SCHEMA, **options):
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.csv"
        path.write_bytes(text.encode(options.get("encoding", "utf-8")))
        return read_csv(spark, str(path), schema, CsvOptions(**options))

    return read_text


def test_round_trip_preserves_edge_case_values(spark, configure, tmp_path):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (-(2**63), "a", timestamp) for timestamp in EDGE_CASE_TIMES
    ]
    rows += [(None, None, None)] * 2
    write_csv(make_df(spark, SCHEMA, [*rows, (1, "", None)]), str(tmp_path / "out"))
    assert_rows(
        read_csv(spark, str(tmp_path / "out"), SCHEMA), [*rows, (1, None, None)]
    )


@pytest.fixture(params=["128m", "7"], ids=["whole", "split"])
def any_split(request, configure):
    """Configure Spark to read files either whole or in seven-byte input splits."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": request.param,
            "spark.sql.files.maxPartitionNum": "8",
        }
    )


@pytest.mark.parametrize("left_out", ["", "\n", "\r\n"])
def test_round_trip_preserves_values_across_input_splits(
    spark, configure, tmp_path, left_out
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    rows = [
        (None, text, None)
        for text in [*EDGE_CASE_TEXTS, None]
        if not set(text or "") & set(left_out)
    ]
    write_csv(make_df(spark, SCHEMA, rows), str(tmp_path / "out"))
    assert_rows(read_csv(spark, str(tmp_path / "out"), SCHEMA), rows)


@pytest.mark.parametrize(
    "text, stages",
    [
        ("\n1,a\n2,\n3,c\n", ["a", None, "c"]),
        ("\r\n1,a\r\n2,\r\n3,c", ["a", None, "c"]),
        ("\n1,a\r\n2,\r\n3,c\r\n", ["a", None, "c"]),
        ("\r\n1,a\n2,b\n3,c\n", ["a", "b", "c"]),
        ("\n\n1,a\n\r\n2,b\n\n", ["a", "b"]),
        (
            '\r\n1,"a\r\nb"\r\n2,"\n\n3,""c""\r"\r\n3,d\r\n',
            ["a\r\nb", '\n\n3,"c"\r', "d"],
        ),
        (
            '\n1,5" tall\n2,"b\nmatch_id,stage\n"\n3,6" wide\n',
            ['5" tall', "b\nmatch_id,stage\n", '6" wide'],
        ),
        (
            '\n1,"never closed\n2,b\n3,"c\nd"\n4,"nor this\n5,e\n',
            ["never closed", "b", "c\nd", "nor this", "e"],
        ),
    ],
)
def test_line_endings_and_quotes_parse_consistently_across_split_sizes(
    read, any_split, text, stages
):
    assert_rows(
        read(f"match_id,stage{text}"),
        [(match_id, stage, None) for match_id, stage in enumerate(stages, start=1)],
    )


def test_single_space_line_is_parsed_as_record_with_missing_fields(read, any_split):
    assert_rows(
        read("stage,match_id\n \na,1\n", lenient=True),
        [(None, " ", None), (1, "a", None)],
    )


def test_only_first_line_is_header_and_adjacent_multiline_fields_are_parsed(
    read, any_split
):
    assert_rows(
        read('a,b\na,b\n"1\n","\n2"\n",\n",\n', build_schema()),
        [("a", "b"), ("1\n", "\n2"), (",\n", None)],
    )


def test_empty_lines_before_header_are_skipped(read):
    assert_rows(read("\n\r\nmatch_id,stage\n1,a\n"), [(1, "a", None)])
    assert_rows(read('\n\r\nmatch_id,stage\n1,"a\n\nb"\n'), [(1, "a\n\nb", None)])


def test_cr_only_line_endings_are_rejected(read):
    with pytest.raises(SchemaError, match="LF or CRLF"):
        read("match_id,stage,kickoff\r1,a,\r")


def test_columns_are_resolved_by_name_and_extra_columns_are_preserved(read):
    df = read("\N{BYTE ORDER MARK}STAGE,Half-time No.,MatchID\r\n ,1,7\r\n,,8\r\n")
    assert df.dtypes == [
        *((f.name, f.dataType.simpleString()) for f in SCHEMA),
        ("Half-time No.", "string"),
    ]
    assert_rows(df, [(7, " ", None, "1"), (8, None, None, None)])


def test_single_competition_file_can_use_column_aliases_and_omit_competition_id(read):
    schema = build_schema(competition_id=BIGINT, edition_year=INT)
    assert_rows(read("Year\n1990\n", schema, competition_id=4), [(4, 1990)])
    with pytest.raises(SchemaError, match="lacks competition_id"):
        read("Year\n1990\n", schema)


@pytest.mark.parametrize(
    "faulty, lenient_row",
    [("n/a,Final", (None, "Final", None)), ("7", (7, None, None))],
)
def test_malformed_record_raises_unless_lenient(read, faulty, lenient_row):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read(f"match_id,stage\n{faulty}\n").collect()
    assert_rows(read(f"match_id,stage\n{faulty}\n", lenient=True), [lenient_row])


def test_mismatched_headers_across_files_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("match_id,stage\n1,2\n")
    (tmp_path / "b.csv").write_text("stage,match_id\n3,4\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_type_inference_narrows_numeric_types_and_preserves_declared_strings(read):
    df = read("match_id,stage,ratio\n1,81.300,0.5\n", infer_types=True)
    assert dict(df.dtypes) == {
        "match_id": "int",
        "stage": "string",
        "kickoff": "timestamp_ntz",
        "ratio": "double",
    }
    assert_rows(df, [(1, "81.300", None, 0.5)])


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-16LE"])
def test_reads_non_utf8_encodings(read, encoding):
    assert_rows(
        read("match_id,stage\n1,Poule É\n", encoding=encoding), [(1, "Poule É", None)]
    )


@pytest.mark.parametrize("last_stage", ['say "Final", twice', "Semi-\nfinals"])
def test_large_file_is_split_across_partitions_even_with_multiline_fields(
    read, configure, as_on_a_cluster, last_stage
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    stages = ["Group A"] * 500 + [last_stage]
    escaped_fields = (stage.replace('"', '""') for stage in stages)
    df = read(
        "match_id,stage\n" + "".join(f'1,"{field}"\n' for field in escaped_fields)
    )
    assert max(collect_row_counts(df.selectExpr("spark_partition_id()")).values()) < 250
    assert_rows(df, [(1, stage, None) for stage in stages])


def test_extract_accepts_any_dataset_and_glob_and_overwrites_existing_data(
    spark, tmp_path
):
    for name in ("old", "new-1", "new-2"):
        (tmp_path / f"{name}.csv").write_text(f"Venue Name\n{name}\n")
    raw_layer = Layer(spark, str(tmp_path / "raw"))
    for pattern in ("old.csv", "new-*.csv"):
        extract(CsvSource(str(tmp_path), {"venues": pattern}), raw_layer, ["venues"])
    assert raw_layer.read("venues").columns == ["Venue Name"]
    assert_rows(raw_layer.read("venues"), [("new-1",), ("new-2",)])
