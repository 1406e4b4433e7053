"""Test source mixing against reference implementations of target and quota allocation."""

from __future__ import annotations

import random
from collections import Counter
from math import ceil

import pytest

from scoreline.llm import queries
from scoreline.llm.mixing import assign_cyclic_weights, mix_sources
from tests.llm.support import documents, random_text
from tests.support import assert_rows, collect_row_counts, make_df

WEIGHTS = {"B": 3, "a": 1, "hot": 2, "é": 3, None: 1}
ROW_SHARES = {"B": 4, "a": 20, "hot": 50, "é": 22, None: 6}


def reference_source_targets(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: budget * weights[source] / sum(weights[name] for name in uncapped)
            for source in uncapped
        }
        if not (
            over_cap := {
                source: 2 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets | capped
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = rng.choices(list(ROW_SHARES), ROW_SHARES.values(), k=300)
    return [
        (i, random_text(i, rng.randint(0, 200)), None, source)
        for i, source in enumerate(sources)
    ]


def build_mix_plan(docs, seed=0):
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    return mix_sources(
        docs, weights, 1.5, 2, max_block_words=16, blocks_per_shard=50, seed=seed
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return build_mix_plan(documents(spark, rows))


def test_sampled_words_are_within_one_block_of_capped_targets(mix, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    targets = reference_source_targets(sizes, WEIGHTS)
    assert (
        1 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )
    for row in mix.taken_words().collect():
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["size"] == len(rows[row["doc_id"]][1].split())
        assert (
            row["size"] * (row["target"] > row["source_size"] + 32)
            <= row["taken"]
            <= 2 * row["size"]
        )
        sampled_words[row["source"]] += row["taken"]
    assert sampled_words == pytest.approx(targets, abs=mix.block_words)


def test_shard_quotas_match_sequential_sainte_lague_allocation(mix):
    target_blocks = {
        source: (ceil if target == 2 * size else float)(target / mix.block_words)
        for source, size, target in mix.targets.orderBy("source").collect()
    }
    allocated, quotas = Counter(), Counter()
    for slot in range(round(sum(target_blocks.values()))):
        next_source = max(
            target_blocks,
            key=lambda source: target_blocks[source] / (2 * allocated[source] + 1),
        )
        allocated[next_source] += 1
        quotas[slot // 50, next_source] += 1
    assert_rows(
        mix.quotas.select("shard", "source", "quota"),
        [(*key, quota) for key, quota in quotas.items()],
    )


def test_texts_pack_sampled_words_into_equal_sized_blocks(spark, mix, rows):
    words_per_slot = Counter()
    words_per_doc = Counter()
    for chunk in mix.texts(documents(spark, rows)).collect():
        assert (
            chunk["text"] in rows[chunk["doc_id"]][1]
            and len(chunk["text"].split()) == chunk["n_words"]
        )
        words_per_slot[chunk["slot"]] += chunk["n_words"]
        words_per_doc[chunk["doc_id"]] += chunk["n_words"]
    assert sum(n_words != mix.block_words for n_words in words_per_slot.values()) < len(
        WEIGHTS
    )
    assert_rows(
        mix.taken_words().filter("taken > 0").select("doc_id", "taken"),
        words_per_doc.items(),
    )


def test_blocks_depend_on_seed_but_not_partitioning(spark, mix, rows, as_on_a_cluster):
    docs = documents(spark, rows[::-1]).repartition(7)
    assert (
        collect_row_counts(build_mix_plan(docs).pieces)
        == collect_row_counts(mix.pieces)
        != collect_row_counts(build_mix_plan(docs, seed=1).pieces)
    )


def test_edge_case_rows_each_produce_a_result(spark):
    duplicate_row = (3, "a\tb\x0bc\u00a0d", None, "x")
    rows = [
        (1, None, None, "x"),
        (2, " \n", None, "empty"),
        duplicate_row,
        duplicate_row,
        (None, "w " * 200_000, None, "x"),
        (5, "z"),
    ]
    docs = documents(spark, rows)
    mix = mix_sources(
        docs,
        make_df(spark, "source STRING, weight DOUBLE", [("x", 1.0), ("empty", 1.0)]),
        5,
        2,
    )
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 3, 6),
        (3, 3, 6),
        (None, 200_000, 400_000),
        (5, 1, 0),
    ]
    assert_rows(mix.taken_words().select("doc_id", "size", "taken"), expected)
    assert_rows(
        mix.texts(docs).groupBy("doc_id").sum("n_words"), [(3, 12), (None, 400_000)]
    )


def test_source_much_smaller_than_a_block_is_not_dropped(spark):
    mix = build_mix_plan(
        documents(spark, [(1, "w " * 30_000, None, "large"), (2, "word", None, "tiny")])
    )
    assert mix.block_words == 16
    assert_rows(
        mix.taken_words().filter("source = 'tiny'").select("target", "taken"), [(2, 2)]
    )


def test_empty_input_returns_empty_mix(spark):
    assert build_mix_plan(documents(spark, [])).taken_words().count() == 0


def test_source_mix_query_is_within_one_percent_of_targets(spark, sample_archive):
    totals = (
        queries.source_mix(spark, sample_archive)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert len(totals) > 3 and all(
        sampled == pytest.approx(target, rel=0.01) for _, target, sampled in totals
    )


def test_duplicate_rows_are_chunked_independently(spark):
    docs = documents(
        spark,
        [
            (None, "one two three", None, source)
            for source in ("a", None)
            for _ in range(400)
        ],
    )
    weights = make_df(spark, "source STRING, weight DOUBLE", [("a", 1.0), (None, 1.0)])
    texts = mix_sources(docs, weights, share=2, max_epochs=2).texts(docs).collect()
    word_counts = Counter(
        (row["source"], word) for row in texts for word in row["text"].split()
    )
    assert word_counts == {
        (source, word): 800
        for source in ("a", None)
        for word in ("one", "two", "three")
    }
