"""Exact top-k search by inner product, with term-at-a-time accumulation over an inverted index.

Candidates are partitioned into shards and queries into blocks, both of bounded size, so nothing is broadcast.
Each task indexes one shard, scores one block of queries against it, and emits only the top k hits per query.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.sources.workspace import materialize

HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)

# Posting lists covering at least this fraction of a shard's rows are stored as dense arrays and added in one pass.
DENSE_SHARE = 0.25


def quantised(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise each ``embedding`` to a sparse integer vector with weights floor(scale * x), omitting zeros.

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    entries = F.transform(
        "embedding",
        lambda x, term: F.struct(
            term.alias("term"), F.floor(scale * x.cast("double")).alias("weight")
        ),
    )
    return embeddings.filter(is_finite).select(
        "vec_id", F.filter(entries, lambda e: e["weight"] != 0).alias("entries")
    )


class InvertedIndex:
    """In-memory index of one shard, mapping each term to a posting list of row indices and weights."""

    def __init__(self, vectors: pa.ListArray):
        self.n_rows = len(vectors)
        self.postings: dict[int, tuple[np.ndarray | slice, np.ndarray]] = {}
        rows = pc.list_parent_indices(vectors).to_numpy()
        terms, weights = (field.to_numpy() for field in vectors.flatten().flatten())
        term_order = np.argsort(terms, kind="stable")
        unique_terms, offsets = np.unique(terms[term_order], return_index=True)
        for term, entry_indices in zip(
            unique_terms.tolist(), np.split(term_order, offsets[1:])
        ):
            if len(entry_indices) < DENSE_SHARE * self.n_rows:
                self.postings[term] = rows[entry_indices], weights[entry_indices]
            else:
                dense_weights = np.zeros(self.n_rows, np.int64)
                dense_weights[rows[entry_indices]] = weights[entry_indices]
                self.postings[term] = slice(None), dense_weights

    def scores(self, query: Iterable[tuple[int, int]]) -> np.ndarray:
        """Return the inner product of each row with a query given as (term, weight) pairs."""
        scores = np.zeros(self.n_rows, np.int64)
        for term, weight in query:
            if term in self.postings:
                rows, weights = self.postings[term]
                scores[rows] += weight * weights
        return scores


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k highest scores, highest first, breaking ties by lower index."""
    kth = max(len(scores) - k, 0)
    candidate_indices = np.flatnonzero(scores >= np.partition(scores, kth)[kth])
    return candidate_indices[np.argsort(~scores[candidate_indices], kind="stable")[:k]]


def _search_shard(shard: pa.Table, block: pa.Table, k: int, skip_own: bool) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        return HITS_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    index = InvertedIndex(shard["entries"].combine_chunks())
    hits = []
    for query_id, entries in zip(block["vec_id"].to_pylist(), block["entries"]):
        scores = index.scores(
            zip(*(field.to_numpy().tolist() for field in entries.values.flatten()))
        )
        rows = top_k_indices(scores, k + 1)
        rows = (rows[ids[rows] != query_id] if skip_own else rows)[:k]
        hits.append(np.stack([np.full(len(rows), query_id), ids[rows], scores[rows]]))
    return pa.table(list(np.concatenate(hits, axis=1)), schema=HITS_SCHEMA)


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Drop null rows and deduplicate by ``vec_id``. Return the vectors and their total size in entries."""
    non_null = vectors.select(F.col("vec_id").cast("long"), "entries").dropna()
    deduplicated = materialize(
        non_null.groupBy("vec_id").agg(F.max("entries").alias("entries")), "vectors"
    )
    return deduplicated, deduplicated.agg(F.sum(F.size("entries") + 1)).first()[0] or 1


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    entries_per_task: int = 1_000_000,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``entries``, an array of (integer term, long weight) with unique terms.
    Ties are broken by smaller id. ``skip_own`` excludes the candidate with the same id as the query.
    Each shard and block holds about ``entries_per_task`` entries. Scores are exact unless they overflow 64 bits.

    Rows with a null id or vector are dropped. Duplicate ids are resolved by keeping the maximum vector.
    An empty vector scores 0. If either input is empty, the result is empty. Other columns are ignored.
    """
    queries, n_query_entries = _deduplicate_vectors(queries)
    candidates, n_candidate_entries = _deduplicate_vectors(candidates)
    n_blocks = ceil(n_query_entries / entries_per_task)
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_shards = ceil(max(n_candidate_entries / entries_per_task, n_cores / n_blocks))

    def bucket_and_replicate(
        vectors: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = vectors.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")
        )
        return bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        ).groupBy("shard", "block")

    shards = bucket_and_replicate(candidates, "shard", n_shards, "block", n_blocks)
    blocks = bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    hits = shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, skip_own),
        "query_id BIGINT, vec_id BIGINT, score BIGINT",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
