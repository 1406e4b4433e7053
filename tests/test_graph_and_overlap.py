"""Tests for graph algorithms and set similarity joins, compared with brute-force results."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from scoreline.operators import graph, overlap
from tests.support import assert_rows, make_df


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_edges = [(node, node + 1) for node in range(120)]
    star_edges = [(1000, node) for node in range(1001, 1060)]
    cycle_edges = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2000, 2000)]
    components = defaultdict(list)
    for node, component_id in graph.connected_components(
        make_df(spark, "a int, b int", path_edges + star_edges + cycle_edges)
    ).collect():
        components[component_id].append(node)

    assert all(component_id in nodes for component_id, nodes in components.items())
    assert sorted(map(sorted, components.values())) == [
        list(range(121)),
        list(range(1000, 1060)),
        [2000, 2001, 2002],
    ]


def test_chains_resolve_to_terminal_node_within_scope(spark):
    long_chain = [
        (1, node, node + 1 if node < 20 else None, f"end {node}") for node in range(21)
    ]
    converging_chains = [(2, 0, 2, "left"), (2, 1, 2, "right"), (2, 2, None, "joined")]
    links = make_df(
        spark,
        "scope int, node int, next int, value string",
        long_chain + converging_chains,
    )

    expected = [(1, node, "end 20", 21 - node) for node in range(21)]
    expected += [(2, 0, "joined", 2), (2, 1, "joined", 2), (2, 2, "joined", 1)]
    assert_rows(
        graph.resolve_chains(links, ["scope"]).select(
            "scope", "node", "value", "length"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def sets() -> dict[int, set[int]]:
    """Return clusters of near-duplicate sets of varying sizes, most containing a few high-frequency items."""
    rng = random.Random(11)
    base_sets = [rng.sample(range(10, 200), rng.randint(1, 25)) for _ in range(15)]
    variants = [
        {item for item in [*rng.choice(base_sets), *range(4)] if rng.random() < 0.75}
        | {1000 + key % 70}
        for key in range(80)
    ]
    near_duplicates = [
        items ^ {rng.randrange(8)} for items in rng.choices(variants, k=20)
    ]
    return dict(enumerate([*variants, *near_duplicates, variants[0]]))


@pytest.fixture(scope="module")
def members(spark, sets):
    return make_df(
        spark,
        "key int, item int",
        [(key, item) for key, items in sets.items() for item in items],
    )


@pytest.mark.parametrize("min_overlap", [1, 4, 10])
def test_finds_all_pairs_meeting_min_overlap(sets, members, min_overlap):
    overlap_counts = {
        (a, b): len(sets[a] & sets[b]) for a, b in itertools.combinations(sets, 2)
    }
    expected = [
        (a, b, len(sets[a]), n)
        for (a, b), n in overlap_counts.items()
        if n >= min_overlap
    ]
    actual = overlap.find_overlapping_pairs(members, ["key"], ["item"], min_overlap)
    assert expected
    assert_rows(actual.select("a.key", "b.key", "a.size", "overlap"), expected)


@pytest.mark.parametrize("threshold, min_size", [(0.3, 1), (0.5, 5), (0.8, 1)])
def test_finds_all_similar_pairs_with_exact_jaccard_similarity(
    sets, members, threshold, min_size
):
    eligible_keys = [key for key, items in sets.items() if len(items) >= min_size]
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(eligible_keys, 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= threshold]
    actual = overlap.find_similar_sets(members, ["key"], "item", threshold, min_size)
    assert expected
    assert_rows(actual.select("a.key", "b.key", "similarity"), expected)
