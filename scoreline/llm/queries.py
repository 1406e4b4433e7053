"""Queries that run each operator with its production settings on the full tables of a corpus directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.corpus import read_table
from scoreline.llm.decontamination import find_contamination
from scoreline.llm.language import fit_language_model, identify_languages
from scoreline.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from scoreline.llm.pii.candidates import KINDS
from scoreline.llm.pii.detector import default_detector, find_personal_data
from scoreline.llm.quality import resample_by_importance
from scoreline.llm.repeated_bytes import remove_repeated_bytes
from scoreline.llm.repeated_lines import DedupUnitConfig, remove_repeated_lines
from scoreline.llm.search import quantised, top_inner_products
from scoreline.llm.simhash import group_near_duplicates
from scoreline.llm.token_counts import Vocabulary, count_tokens
from scoreline.sources.workspace import materialize, new_folder

CONTEXT_TOKENS = 1024


def quality_examples(spark: SparkSession, root: str) -> DataFrame:
    """Load the labelled examples. Targets are good-quality documents that are not labelled toxic."""
    labels = read_table(spark, root, "labels")
    return labels.selectExpr(
        "doc_id", "quality = 1 AND toxic IS DISTINCT FROM 1 AS is_target"
    )


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus word count, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), share=1.5, max_epochs=2
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product, excluding itself."""
    vectors = materialize(
        quantised(read_table(spark, root, "embeddings"), scale=256), "quantised"
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_selection(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's importance weight relative to the target examples, and whether resampling keeps it."""
    return resample_by_importance(
        read_table(spark, root, "documents"), quality_examples(spark, root)
    ).drop("key")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(read_table(spark, root, "documents")).taken_words()


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a count and digest of the matched items."""
    contamination = find_contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict each document's language with a model fitted on an 80% training split."""
    docs = read_table(spark, root, "documents")
    held_out = F.expr("crc32(binary(string(doc_id))) % 5 <=> 0")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of those flagged ``is_certain``."""

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    detections = find_personal_data(
        read_table(spark, root, "documents"), default_detector(spark)
    )
    return detections.withColumn(
        "certain", F.expr("filter(spans, span -> span.is_certain)")
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(certain.kind, kind -> kind = '{kind}'))) AS n_{kind}"
            )
            for kind in KINDS
        ),
        F.sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(
        read_table(spark, root, "documents"), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_counts(
    spark: SparkSession,
    root: str,
    tokenizers: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context length.

    ``tokenizers`` is the vocabulary directory and defaults to TOKENIZER_DIR. ``cache`` defaults to a scratch directory.
    """
    vocabulary = Vocabulary.read(
        Path(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    counts = count_tokens(
        read_table(spark, root, "documents"),
        vocabulary,
        cache or new_folder(spark, "token-cache"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate lines (of any length) and passages across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(
        read_table(spark, root, "documents"), DedupUnitConfig(min_words=1)
    )


def suffix_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Return per-document statistics after removing all duplicated 400-byte substrings."""
    return remove_repeated_bytes(
        read_table(spark, root, "documents"), length=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


QUERIES = (
    nearest_vectors,
    quality_selection,
    source_mix,
    benchmark_contamination,
    document_languages,
    personal_data,
    near_duplicate_groups,
    token_counts,
    line_dedup,
    suffix_dedup,
)
