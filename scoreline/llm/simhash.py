"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scoreline.llm.corpus import KEY_FIELD, document_key, text_bytes
from scoreline.llm.hamming import N_BITS, find_hamming_edges
from scoreline.llm.tasks import map_rows
from scoreline.operators.graph import connected_components
from scoreline.operators.joins import with_group_aggregates
from scoreline.sources.workspace import materialize

HASH_SEED = 42


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the XXH64 shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, N_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 64,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id), ``is_first`` (true for that
    document) and ``key`` for each row. Fingerprints are deduplicated before the search, and groups are never expanded
    into all pairs. ``max_bucket`` is passed to ``find_hamming_edges`` and does not affect the result.

    Null and blank texts have fingerprint 0, so they are grouped together. Null ids sort last, so ``component_id`` is
    null only if all ids in the group are null. Ties on the smallest id are broken by text hash; rows with the same id
    and text get identical results. Empty input produces empty output. Other columns are ignored.
    """
    texts = docs.select(document_key(), text_bytes())
    fingerprints = map_rows(
        texts,
        lambda key, text: (key, compute_simhash(text, shingle_words)),
        f"{KEY_FIELD}, code BIGINT",
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    unique_codes = materialize(
        fingerprints.groupBy("code").agg(F.min(sort_key).alias("eldest")), "codes"
    )

    components = connected_components(
        find_hamming_edges(unique_codes, max_distance, max_bucket=max_bucket)
    ).toDF("code", "leader")
    connected_codes = materialize(components.join(unique_codes, "code"), "linked")
    component_min_keys = with_group_aggregates(
        connected_codes, ["leader"], eldest_linked=F.min("eldest")
    ).select("code", "eldest_linked")
    canonical_keys = unique_codes.join(component_min_keys, "code", "left").selectExpr(
        "code", "coalesce(eldest_linked, eldest).key AS first"
    )
    return fingerprints.join(materialize(canonical_keys, "firsts"), "code").selectExpr(
        "key.doc_id",
        "code AS fingerprint",
        "first.doc_id AS component_id",
        "key = first AS is_first",
        "key",
    )
