"""Test the suffix array against a naive sort, and byte deduplication against brute-force window counts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreline.llm import queries
from scoreline.llm.repeated_bytes import remove_repeated_bytes
from scoreline.llm.suffix_array import suffix_array
from tests.llm.support import collect_by_doc_id, documents, numbered, random_text, query
from tests.support import assert_rows


def reference_byte_dedup(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    """Return the retained bytes and the number of removed spans for each text."""
    window_hashes = [
        [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for text, doc_hashes in zip(texts, window_hashes):
        is_removed = np.zeros(len(text), bool)
        for start in (
            i for i, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            is_removed[start : start + length] = True
        n_spans = int((np.diff(is_removed.astype(int), prepend=0) == 1).sum())
        results.append((np.frombuffer(text, np.uint8)[~is_removed].tobytes(), n_spans))
    return results


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sampled_from(b"\x00ab\xff"), st.booleans()), max_size=60),
    st.integers(1, 9),
)
def test_two_stage_sort_matches_naive_sort(flagged_bytes, depth):
    block = bytes(byte for byte, _ in flagged_bytes)
    mask = np.array(
        [
            is_selected and i + depth <= len(block)
            for i, (_, is_selected) in enumerate(flagged_bytes)
        ],
        bool,
    )
    order, lcp = suffix_array(block, mask, depth)
    prefixes = [block[start : start + depth] for start in order]
    assert sorted(order) == np.flatnonzero(mask).tolist() and prefixes == sorted(
        prefixes
    )
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


@pytest.mark.parametrize(
    ("length", "max_variants"), [(2, 512), (13, 512), (13, 1), (36, 2)]
)
def test_byte_dedup_matches_brute_force(spark, as_on_a_cluster, length, max_variants):
    rng = random.Random(length)
    shared_text = random_text(0, 12)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 40))) for _ in range(20)]
    texts += [
        random_text(i, 6)
        + shared_text[rng.randint(0, 20) :]
        + random_text(-i - 1000, 6)
        for i in range(1, 40)
    ]
    texts += [
        random_text(i, 4)
        + (random_text(i, 1, "UVWXYZ") * 40)[: length + rng.randint(0, 9)]
        for i in range(50, 90)
    ]
    rows_by_id = collect_by_doc_id(
        remove_repeated_bytes(numbered(spark, texts), length, max_variants=max_variants)
    )
    expected = reference_byte_dedup([text.encode() for text in texts], length)
    assert [
        (rows_by_id[i]["kept"], len(rows_by_id[i]["removed"]))
        for i in range(len(texts))
    ] == expected


def test_boundary_conditions_and_edge_case_rows(spark):
    passage, duplicate_text, long_text = (
        random_text(seed, n_words, "abcdefgh")
        for seed, n_words in ((1, 100), (2, 100), (3, 150_000))
    )
    rows = [
        (1, f"<{passage[:400]}>"),
        (None, passage[:400]),
        (2, f"({passage[:399]})"),
        (3, passage[:200]),
        (4, passage[200:400]),
        (5, None),
        (6, ""),
        (7, duplicate_text),
        (7, duplicate_text),
        (7, "same id"),
        (8, "y" * 400),
        (9, "x" * 401),
        (10, long_text + "z" * 500_000),
    ]
    expected_texts = [
        "<>",
        "",
        *(text for _, text in rows[2:5]),
        "",
        "",
        "",
        "",
        "same id",
        "y" * 400,
        "",
        long_text,
    ]
    result = remove_repeated_bytes(documents(spark, rows)).selectExpr(
        "doc_id", "n_bytes", "string(kept)"
    )
    assert_rows(
        result,
        [
            (doc_id, len(text or ""), expected)
            for (doc_id, text), expected in zip(rows, expected_texts)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0


def test_suffix_dedup_query_matches_brute_force(spark, sample_archive):
    ids, texts = zip(
        *query(sample_archive, "SELECT doc_id, encode(text) FROM documents")
    )
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(retained),
            n_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, text, (retained, n_spans) in zip(
            ids, texts, reference_byte_dedup(texts, 400)
        )
    ]
    assert_rows(queries.suffix_dedup(spark, sample_archive), expected)
