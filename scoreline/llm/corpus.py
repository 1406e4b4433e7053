"""Corpus tables and the document key used to join operator results back to their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm import bloom
from scoreline.sources import storage
from scoreline.sources.workspace import materialize

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}

KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"
KEY_FIELD = f"key {KEY_TYPE}"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` under ``root``. It is expected to have at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(storage.child(root, f"{table}.parquet"))


def document_key() -> Column:
    """Build a document's ``key`` from its id and a text hash, which distinguishes rows with null or duplicate ids.

    The type matches the stored key exactly. Otherwise a join would add a cast, which prevents shuffle reuse.
    """
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE).alias("key")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct next to its key to avoid column name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``rejected``, unchanged.

    Optimized for few rejections: only rows that match a Bloom filter enter the anti join, so the remaining texts are
    never shuffled. The trade-off is that ``docs`` is scanned twice.
    """
    keys = materialize(rejected.select("key"), "rejected")
    bloom_filter = bloom.broadcast_bloom_filter(
        keys.select(F.xxhash64("key").alias("hash")), "hash"
    )
    rows = _pack_rows(docs)
    is_candidate = bloom.might_contain(bloom_filter, F.xxhash64("key"))
    false_positives = rows.filter(is_candidate).join(keys, "key", "left_anti")
    return rows.filter(~is_candidate).unionByName(false_positives).select("row.*")


def select_documents_by_key(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is in ``selected``, deduplicated by key and otherwise unchanged."""
    return (
        _pack_rows(docs)
        .join(selected.select("key"), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
