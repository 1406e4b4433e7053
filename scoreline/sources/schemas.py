"""Declared schemas for the input tables and the transformed layer, and schema validation between stages."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

log = logging.getLogger(__name__)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from a dataset or has an incompatible type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_EDITION_FIELDS = dict(
    competition_id=BIGINT,
    edition_year=INT,
    country=TEXT,
    winner=TEXT,
    runners_up=TEXT,
    third=TEXT,
    fourth=TEXT,
    goals_scored=INT,
    qualified_teams=INT,
    matches_played=INT,
    attendance=TEXT,
)
_MATCH_FIELDS = dict(
    match_id=BIGINT,
    competition_id=BIGINT,
    edition_year=INT,
    round_id=BIGINT,
    stage=TEXT,
    home_team_name=TEXT,
    home_team_initials=TEXT,
    home_team_goals=INT,
    away_team_name=TEXT,
    away_team_initials=TEXT,
    away_team_goals=INT,
    win_conditions=TEXT,
    kickoff=TIME,
    stadium=TEXT,
    attendance=INT,
)

EDITION_KEY = ["competition_id", "edition_year"]
PLACING_COLUMNS = ["winner", "runners_up", "third", "fourth"]
MATCH_COLUMNS = list(_MATCH_FIELDS)

EDITIONS = build_schema(**_EDITION_FIELDS)
MATCH_RESULTS = build_schema(**_MATCH_FIELDS, received_at=TIME)
PLAYER_LINES = build_schema(
    match_id=BIGINT,
    team_initials=TEXT,
    player_name=TEXT,
    event_codes=TEXT,
    line_up=TEXT,
    shirt_number=INT,
    player_position=TEXT,
    coach_name=TEXT,
    received_at=TIME,
)
MATCH_CORRECTIONS = build_schema(
    change_id=BIGINT, change_kind=TEXT, changed_at=TIME, **_MATCH_FIELDS
)
CSV_FILES = build_schema(file_id=BIGINT, dataset=TEXT, csv_text=TEXT)
STAGE_RULES = build_schema(
    rule_id=BIGINT, fit_kind=TEXT, fit_text=TEXT, stage_ordinal=INT
)
NAME_RULES = build_schema(
    rule_id=BIGINT,
    rule_set=TEXT,
    fit_kind=TEXT,
    fit_text=TEXT,
    only_initials=TEXT,
    new_name=TEXT,
)

RAW_LAYER = {
    "editions": EDITIONS,
    "match_results": MATCH_RESULTS,
    "player_lines": PLAYER_LINES,
}
ARCHIVE = {
    **RAW_LAYER,
    "match_corrections": MATCH_CORRECTIONS,
    "csv_files": CSV_FILES,
    "stage_rules": STAGE_RULES,
    "name_rules": NAME_RULES,
}
TRANSFORMED_LAYER = {
    "main": build_schema(
        **_EDITION_FIELDS, ranking_wc=INT, wc_name=TEXT, champion_same_country=INT
    ),
    "teams": build_schema(
        competition_id=BIGINT,
        wc_name=TEXT,
        wc_year=INT,
        wc_country=TEXT,
        team_name=TEXT,
        team_initials=TEXT,
        w=BIGINT,
        d=BIGINT,
        l=BIGINT,
        wt=BIGINT,
        lt=BIGINT,
        team_goals=BIGINT,
        final_stage=TEXT,
    ),
    "scorers": build_schema(
        competition_id=BIGINT,
        wc_name=TEXT,
        team_name=TEXT,
        team_initials=TEXT,
        player_name=TEXT,
        total_goals=BIGINT,
        total_penalty_goals=BIGINT,
        ranking=INT,
    ),
}


def column_named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether schema inference can produce ``actual`` for valid values of the ``expected`` type."""
    return expected in (actual, TEXT) or (actual, expected) in (
        (INT, BIGINT),
        (TimestampType(), TIME),
    )


def conform_to_schema(df: DataFrame, schema: StructType, dataset: str) -> DataFrame:
    """Log and validate a dataset's schema, then rename and cast its columns to match ``schema``.

    Column names are matched case-insensitively. Extra columns are kept unchanged after the declared ones.
    All mismatches are reported in a single ``SchemaError`` before any rows are read.
    """
    log.info("Schema of %s: %s", dataset, df.schema.simpleString())
    unmatched_fields = {field.name.lower(): field for field in df.schema}
    columns, errors = [], []
    for expected in schema:
        actual = unmatched_fields.pop(expected.name.lower(), None)
        if actual is None:
            errors.append(f"{expected.name} is missing")
        elif _is_compatible_type(actual.dataType, expected.dataType):
            columns.append(
                column_named(actual.name).cast(expected.dataType).alias(expected.name)
            )
        else:
            errors.append(
                f"{expected.name} is {actual.dataType.simpleString()}, not {expected.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{dataset}: " + "; ".join(errors))
    return df.select(
        *columns, *(column_named(field.name) for field in unmatched_fields.values())
    )
