"""Test helpers for building small archives and comparing results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreline.sources.default_rules import STAGE_RULES
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import ARCHIVE, PLACING_COLUMNS

# Disable partition coalescing and auto broadcast joins so small test data gets the same plans as large data.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
}


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after 2000-01-01."""
    return datetime(2000, 1, 1) + timedelta(days=offset)


def make_report(match_id, home, away, home_goals, away_goals, **overrides) -> dict:
    """Build a match report row, deriving team names from the home and away initials."""
    return {
        "match_id": match_id,
        "competition_id": 1,
        "edition_year": 2000,
        "stage": "Group A",
        "home_team_name": home and home.title(),
        "home_team_initials": home,
        "home_team_goals": home_goals,
        "away_team_name": away and away.title(),
        "away_team_initials": away,
        "away_team_goals": away_goals,
        "win_conditions": " ",
        "kickoff": day(match_id or 0),
        "received_at": day(match_id or 0),
        **overrides,
    }


def make_player_line(match_id, team, player, events=None, **overrides) -> dict:
    """Build a team sheet row for a starting player."""
    return {
        "match_id": match_id,
        "team_initials": team,
        "player_name": player,
        "event_codes": events,
        "line_up": "S",
        **overrides,
    }


def edition(competition_id, year, country=None, *placings, **overrides) -> dict:
    """Build an edition row with its host country and up to four top placings."""
    key = {"competition_id": competition_id, "edition_year": year}
    return {
        **key,
        "country": country,
        **dict(zip(PLACING_COLUMNS, placings)),
        **overrides,
    }


def make_rows_with_ids(table: str, rows) -> list[dict]:
    """Convert tuples to row dicts, filling the table's first column with sequential IDs starting at 1."""
    return [
        dict(zip(ARCHIVE[table].names, (row_id, *row)))
        for row_id, row in enumerate(rows, start=1)
    ]


def make_arrow_table(table: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(ARCHIVE[table]))


def make_archive_df(spark, table: str, rows):
    """Create a DataFrame from dicts using an archive table's schema. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(table, rows), ARCHIVE[table])


def make_df(spark, schema: str | StructType, rows):
    """Create a DataFrame from tuples using the given schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_rulebook(spark, *name_rules) -> Rulebook:
    """Build a Rulebook from the default stage rules and the given name rules, in order.

    Each name rule is a tuple of (rule set, match type, pattern, initials filter, new name).
    """
    rules = {"stage_rules": STAGE_RULES, "name_rules": name_rules}
    return Rulebook(
        lambda table: make_df(
            spark, ARCHIVE[table], [(i, *rule) for i, rule in enumerate(rules[table])]
        )
    )


def write_archive(folder: Path, **tables) -> str:
    """Write an archive with one directory per table. Omitted tables are written empty."""
    for table in ARCHIVE:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def add_file(archive, table: str, rows) -> None:
    """Append rows to an archive table as a new Parquet part file."""
    folder = Path(archive) / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        folder / f"part-{len(list(folder.iterdir())):04d}.parquet",
    )


def get_file_mtimes(folder) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `folder`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def connect_duckdb(archive) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the archive tables registered as views."""
    connection = duckdb.connect()
    for table in ARCHIVE:
        path = Path(archive) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def query(archive, sql: str) -> list[tuple]:
    return connect_duckdb(archive).execute(sql).fetchall()


def collect_row_counts(df, *columns) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_rows(df, expected) -> None:
    actual_counts = collect_row_counts(df)
    expected_counts = Counter(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:5]}; missing: {list(expected_counts - actual_counts)[:5]}"


def assert_matches_sql(df, archive, sql: str) -> int:
    """Assert that the DataFrame's columns, types and rows match the SQL result, and return the row count."""
    expected_schema = [column[:2] for column in query(archive, f"DESCRIBE {sql}")]
    assert [
        (name, DUCKDB_TYPES[data_type]) for name, data_type in df.dtypes
    ] == expected_schema, expected_schema
    expected = query(archive, sql)
    assert_rows(df, expected)
    return len(expected)
