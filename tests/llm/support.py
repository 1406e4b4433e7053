"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from scoreline.llm.corpus import SCHEMAS
from tests.support import make_df

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "key row rank size offset draw keep code digest start end spans candidates copies weight target is_target score "
    "entries shard block n_words n_bytes n_tokens removed kept items fingerprint component_id lang_pred"
).split()


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghilmnoprstué") -> str:
    """Generate random words with no long repeated sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_corpus_df(spark, table: str, rows):
    """Build a corpus DataFrame with three partitions and extra columns. Short rows are padded with nulls."""
    return with_clashing_columns(make_df(spark, SCHEMAS[table], rows)).repartition(3)


def documents(spark, rows):
    """Build a documents DataFrame from tuples that start with ID and text."""
    return make_corpus_df(spark, "documents", rows)


def numbered(spark, texts):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def collect_by_doc_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def write_corpus(spark, corpus_dir: Path, **tables) -> str:
    """Write the corpus tables as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        make_corpus_df(spark, table, tables.get(table, [])).write.parquet(
            str(corpus_dir / f"{table}.parquet")
        )
    return str(corpus_dir)


def query(corpus_dir: str, sql: str) -> list[tuple]:
    """Run a SQL statement against the corpus tables in DuckDB."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(corpus_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.execute(sql).fetchall()


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    edges = list(edges)
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
