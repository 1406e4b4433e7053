"""Test importance resampling: accuracy on held-out labels and sampling properties."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreline.llm.corpus import read_table
from scoreline.llm.ngrams import hash_stems
from scoreline.llm.quality import (
    MAX_THRESHOLD,
    find_min_cost_threshold,
    compute_log_ratios,
    ngram_buckets,
    resample_by_importance,
    select_resampled_documents,
)
from scoreline.llm.queries import quality_examples
from scoreline.llm.sampling import bounded_sample, gumbel
from tests.llm.support import documents, numbered, random_text
from tests.support import collect_row_counts, make_df

EXAMPLES_SCHEMA = "doc_id BIGINT, is_target BOOLEAN"


def test_drops_low_quality_and_keeps_clean_holdout_documents(spark, large_archive):
    examples = quality_examples(spark, large_archive).filter("doc_id % 4 != 0")
    resampled_df = resample_by_importance(
        read_table(spark, large_archive, "documents"), examples
    )
    holdout_df = resampled_df.join(
        read_table(spark, large_archive, "labels").filter("doc_id % 4 = 0"), "doc_id"
    )
    keep_rates = {
        (q, t): rate
        for q, t, rate in holdout_df.groupBy("quality", "toxic")
        .agg(F.expr("avg(int(keep))"))
        .collect()
    }
    assert keep_rates[1, 0] > 0.99
    assert keep_rates[0, 0] < 0.03
    assert keep_rates[1, 1] < 0.45


def test_selection_keeps_top_k_without_shuffle(
    spark, sample_archive, as_on_a_cluster, capsys
):
    docs = read_table(spark, sample_archive, "documents")
    examples = quality_examples(spark, sample_archive)
    selected_df = select_resampled_documents(docs, examples)
    top_k = collect_row_counts(
        resample_by_importance(docs, examples).filter("keep"), "doc_id"
    )
    assert (
        collect_row_counts(selected_df, "doc_id") == top_k
        and 0 < len(top_k) < docs.count()
    )
    selected_df.explain()
    assert (
        selected_df.schema == docs.schema and "Exchange" not in capsys.readouterr().out
    )


def test_gumbel_max_samples_proportionally_to_weights(spark):
    items = spark.range(60_000).selectExpr(
        "id", "id div 3 AS trial", "id % 3 + 1 AS weight"
    )
    sampled_df = items.groupBy("trial").agg(
        F.max_by("weight", F.log("weight") + gumbel(0, "id")).alias("weight")
    )
    frequencies = {
        weight: count / 20_000
        for weight, count in sampled_df.groupBy("weight").count().collect()
    }
    assert frequencies == pytest.approx({1: 1 / 6, 2: 2 / 6, 3: 3 / 6}, abs=0.015)


def test_samples_exactly_k_and_breaks_ties_by_seed_only(spark):
    docs = numbered(
        spark,
        [
            f"the cat {i} sat on the mat" if i < 60 else f"buy $$$ now {i} !!!"
            for i in range(120)
        ],
    )
    examples = make_df(spark, EXAMPLES_SCHEMA, [(i, True) for i in range(40)])

    def sample_ids(df, seed):
        return collect_row_counts(
            resample_by_importance(df, examples, 25, seed=seed).filter("keep"), "doc_id"
        )

    baseline = sample_ids(docs, 1)
    assert len(baseline) == 25 and max(baseline) < (60,)
    assert sample_ids(docs.repartition(5), 1) == baseline != sample_ids(docs, 2)


def test_edge_case_rows_with_neutral_weights_are_kept(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "word " * 300_000),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (4, "other"),
    ]
    examples = make_df(
        spark, EXAMPLES_SCHEMA, [(None, True), (1, None), (4, True), (4, False)]
    )
    resampled_rows = resample_by_importance(documents(spark, rows), examples).collect()
    assert sorted(row["draw"] for row in resampled_rows) == [1, 2, 3, 4, 5, 6, 7]
    assert {(row["log_weight"], row["keep"]) for row in resampled_rows} == {(0, True)}


def test_empty_input_returns_no_rows(spark):
    assert (
        resample_by_importance(
            documents(spark, []), make_df(spark, EXAMPLES_SCHEMA, [])
        ).count()
        == 0
    )


def test_log_ratios_apply_smoothing_and_shrinkage():
    ratios = compute_log_ratios(
        raw=np.array([899, 97, 4, 0]), target=np.array([500, 0, 0, 0])
    )
    assert ratios == pytest.approx([0, np.log(0.5 / 49) + 0.5 + 3 / 7, 0, 0])


def test_shared_stem_requires_min_length_and_common_prefix():
    fool, foolish, foolishness, foolhardy = (
        hash_stems([word], (5, 7)).tolist()
        for word in (b"fool", b"foolish", b"foolishness", b"foolhardy")
    )
    assert fool == hash_stems([], (5, 7)).tolist() == []
    assert foolish == foolishness and len({*foolish, *foolhardy}) == 4


def test_detects_unwanted_word_when_every_variant_is_unique(spark):
    rng = random.Random(0)
    vocabulary = random_text(0, 200).split()
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(600)]
    # The word is made up for the test.
    texts[500:] = [
        f"{text} zorgle{i}ish zorgle{i}ed" for i, text in enumerate(texts[500:])
    ]
    examples = make_df(spark, EXAMPLES_SCHEMA, [(i, i < 500) for i in range(0, 600, 2)])
    resampled_df = resample_by_importance(numbered(spark, texts), examples)
    assert {row["doc_id"] for row in resampled_df.filter("NOT keep").collect()} == set(
        range(500, 600)
    )


def test_consecutive_repeats_share_buckets_across_words():
    assert (
        ngram_buckets(b"la la LA")[1:3].tolist()
        == ngram_buckets(b"ho ho ho")[1:3].tolist()
        == [1, 2]
    )


def test_threshold_keeps_positive_examples_and_neutral_documents():
    assert (
        find_min_cost_threshold(
            np.array([0.0, -30, -10, -50]), np.array([True, False, True, False])
        )
        == -20
    )
    assert (
        find_min_cost_threshold(
            np.array([-50.0, -30, -20]), np.array([True, False, False])
        )
        == -np.inf
    )
    assert (
        find_min_cost_threshold(np.array([-1.0, 1]), np.array([False, False]))
        == MAX_THRESHOLD
    )


def test_bounded_sample_returns_all_rows_up_to_limit(spark):
    assert [
        bounded_sample(spark.range(n), "id", 100, 0).count() for n in (0, 100, 5000)
    ] == [0, 100, 100]
