"""Test top-k search against brute-force pairwise scoring."""

from __future__ import annotations

import random

import pytest

from scoreline.llm import queries
from scoreline.llm.search import quantised, top_inner_products
from scoreline.sql import load_statement
from tests.llm.support import make_corpus_df, query, with_clashing_columns
from tests.support import assert_rows, make_df

SPARSE_VECTOR_SCHEMA = "vec_id BIGINT, entries ARRAY<STRUCT<term: INT, weight: BIGINT>>"


@pytest.mark.parametrize("entries_per_task", [60, 1_000_000])
def test_sparse_vector_ranking_with_ties_matches_brute_force(spark, entries_per_task):
    rng = random.Random(1)
    vectors = {
        i: {term: rng.randint(-2, 2) for term in {0, *rng.sample(range(40), 3)}}
        for i in range(-20, 180)
    }
    query_ids = [i for i in vectors if i % 5 == 0]
    expected = []
    for q in query_ids:
        scores = [
            (-sum(w * vectors[c].get(term, 0) for term, w in vectors[q].items()), c)
            for c in vectors
            if c != q
        ]
        expected += [
            (q, rank, c, -score)
            for rank, (score, c) in enumerate(sorted(scores)[:7], 1)
        ]

    vectors_df = with_clashing_columns(
        make_df(
            spark,
            SPARSE_VECTOR_SCHEMA,
            [(i, list(v.items())) for i, v in vectors.items()],
        )
    )
    result = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"),
        vectors_df,
        7,
        entries_per_task=entries_per_task,
    )
    assert_rows(result, expected)


def test_skips_invalid_vectors_and_scores_edge_cases(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5, 9.0]),
        (1, [0.5, 0.5, 9.0]),
        (2, []),
        (3, [-1.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = quantised(make_corpus_df(spark, "embeddings", rows), 256)
    result = top_inner_products(vectors_df.filter("vec_id IN (0, 4, 6)"), vectors_df, 5)
    assert_rows(
        result, [(0, 1, 1, 256 * 128 - 128), (0, 2, 2, 0), (0, 3, 3, -256 * 256)]
    )


def test_self_match_is_returned_only_when_requested(spark):
    single_df = make_df(
        spark, SPARSE_VECTOR_SCHEMA, [(1, [(term, 2) for term in range(5000)])]
    )
    assert_rows(top_inner_products(single_df, single_df, 5), [])
    assert_rows(
        top_inner_products(single_df, single_df, 5, skip_own=False), [(1, 1, 1, 20_000)]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, SPARSE_VECTOR_SCHEMA, [])
    single_df = make_df(spark, SPARSE_VECTOR_SCHEMA, [(1, [(0, 1)])])
    assert_rows(top_inner_products(empty_df, single_df, 5), [])
    assert_rows(top_inner_products(single_df, empty_df, 5), [])


def test_nearest_vectors_query_matches_reference_sql(spark, sample_archive):
    expected = query(sample_archive, load_statement("nearest_vectors"))
    assert expected
    assert_rows(queries.nearest_vectors(spark, sample_archive), expected)
