"""Test SimHash fingerprints and near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from scoreline.llm import queries
from scoreline.llm.hamming import (
    allocate_thresholds,
    choose_partition_count,
    find_hamming_edges,
    group_correlated_bits,
)
from scoreline.llm.simhash import compute_simhash, group_near_duplicates
from tests.llm.support import reference_components, documents, random_text, query
from tests.support import assert_rows, make_df


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a\x0bB",
        "a b c d",
        "É é\u00a0x\x1cy z " * 3,
        random_text(1, 300),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert compute_simhash(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "max_bucket", "n_partitions"),
    [(0, 64, None), (2, 1000, None), (2, 3, None), (2, 20, 2), (3, 20, None)],
)
def test_hamming_edge_components_match_brute_force(
    spark, as_on_a_cluster, distance, max_bucket, n_partitions
):
    rng = random.Random(distance)
    codes = [rng.getrandbits(64) for _ in range(30)] + [
        rng.getrandbits(20) << 44 for _ in range(150)
    ]
    for _ in range(300):
        base_code = rng.choice(codes[:2] if rng.random() < 0.4 else codes)
        codes.append(
            base_code
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    codes = {code - 2**63 for code in codes}

    codes_df = make_df(spark, "code BIGINT", [(code,) for code in codes])
    edges = find_hamming_edges(
        codes_df, distance, max_bucket=max_bucket, n_partitions=n_partitions
    ).collect()
    reference_edges = [
        pair for pair in combinations(codes, 2) if hamming_distance(*pair) <= distance
    ]
    assert all(hamming_distance(*edge) <= distance for edge in edges)
    assert reference_components(codes, edges) == reference_components(
        codes, reference_edges
    )


def test_threshold_allocation_minimizes_cost_among_exact_allocations():
    costs = np.random.default_rng(0).random((3, 4, 50)).cumsum(axis=1)
    thresholds, total_costs = allocate_thresholds(costs)
    exact_allocations = [
        alloc for alloc in product(range(-1, 3), repeat=3) if sum(alloc) == 0
    ]
    for code in range(50):
        alloc_costs = {
            alloc: sum(costs[part, t + 1, code] for part, t in enumerate(alloc))
            for alloc in exact_allocations
        }
        assert (
            alloc_costs[tuple(thresholds[:, code])]
            == min(alloc_costs.values())
            == pytest.approx(total_costs[code])
        )
    assert {-1, 0, 1, 2} == set(thresholds.ravel())


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.random((500, 2)), 32) + rng.random((500, 64)) > 1
    groups = group_correlated_bits(np.cov(bits.T), 2)
    assert sorted(map(sorted, groups)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def test_bit_partition_count_decreases_with_corpus_size():
    assert [choose_partition_count(n_codes, 2) for n_codes in (10**6, 10**10)] == [3, 2]


def test_edge_case_rows_are_each_assigned_a_group(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (2, None),
        (1, " "),
        (None, ""),
        (None, "alone"),
        (4, long_text),
        (3, f"{long_text} more"),
    ]
    rows += [(5, "x"), (5, "x"), (6, "X")]
    result = group_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id", "is_first"
    )
    blank_group = [(2, 1, False), (1, 1, True), (None, 1, False)]
    duplicate_group = [(5, 5, True), (5, 5, True), (6, 5, False)]
    assert_rows(
        result,
        [
            *blank_group,
            (None, None, True),
            (4, 3, False),
            (3, 3, True),
            *duplicate_group,
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_groups_query_matches_brute_force(spark, large_archive):
    codes = {
        i: compute_simhash(text.encode(), 3)
        for i, text in query(large_archive, "SELECT doc_id, text FROM documents")
    }
    ids = np.array(list(codes))
    values = np.array(list(codes.values())).view(np.uint64)
    edges = [
        (a, b)
        for a, value in zip(codes, values)
        for b in ids[np.bitwise_count(values ^ value) <= 2].tolist()
    ]
    assert any(codes[a] != codes[b] for a, b in edges)
    expected = [
        (i, f"{codes[i] % 2**64:016x}", component_id)
        for i, component_id in reference_components(codes, edges).items()
    ]
    assert_rows(queries.near_duplicate_groups(spark, large_archive), expected)
