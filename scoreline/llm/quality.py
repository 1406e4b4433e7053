"""Quality selection by importance resampling (based on Xie, Santurkar, Ma and Liang, 2023).

Two generative models over hashed stems, unigrams and bigrams are fitted: one on target documents, one on the whole
raw corpus. A document's importance weight is its likelihood ratio. Adding Gumbel noise to the log weights and
keeping the top k samples k documents without replacement, with probabilities proportional to their weights.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from scoreline.llm.corpus import document_key, text_bytes
from scoreline.llm.ngrams import hash_ngrams, hash_stems, hash_words
from scoreline.llm.sampling import bounded_sample, gumbel
from scoreline.llm.tasks import iter_rows, aggregate_counts
from scoreline.operators.ranking import with_row_number
from scoreline.sources.workspace import materialize

TOKEN_PATTERN = re.compile(rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+")
N_BUCKETS = 1 << 20
MAX_TOKEN_REPEATS = 8
RAW, TARGET = 0, 1
TEMPERATURE = 0.0005
MAX_EXAMPLES = 200_000

# Inflected forms share a prefix, so prefix stems pool the counts of forms too rare to be informative on their own.
STEM_BYTES = (5, 7)
# Additive smoothing for each bucket's observed and expected target counts.
PSEUDO_COUNT = 0.5
# Shrink log ratios by this amount so that small topic or language differences are not mistaken for quality.
SHRINKAGE = 0.5
# Shrink them further by this many standard errors to suppress sampling noise.
STANDARD_ERRORS = 3
# Score each text as if it had this many extra neutral n-grams, so one unusual word cannot dominate a short text.
PRIOR_NGRAMS = 50
# Cost of rejecting a good document relative to keeping a bad one, used when k is chosen from the examples.
FALSE_REJECTION_COST = 5
# Below the minimum Gumbel noise, so a document with a non-negative log weight is never rejected by chance.
MAX_THRESHOLD = -4.0


def ngram_buckets(text: bytes) -> np.ndarray:
    """Return the hash bucket of every unigram, bigram and stem. Tokens are lowercased words and punctuation runs.

    Consecutive repeats of a token are replaced by their repeat count, so repetition looks the same for every token.
    """
    words = TOKEN_PATTERN.findall(text.lower())
    hashes = hash_words(words)
    positions = np.arange(len(hashes))
    is_run_start = (hashes != np.roll(hashes, 1)) | (positions == 0)
    repeat_counts = np.minimum(
        positions - np.maximum.accumulate(positions * is_run_start), MAX_TOKEN_REPEATS
    )
    tokens = np.where(is_run_start, hashes, repeat_counts.astype(np.uint64))
    ngrams = np.concatenate(
        [tokens, hash_ngrams(tokens, 2), hash_stems(words, STEM_BYTES)]
    )
    return ngrams.view(np.int64) & (N_BUCKETS - 1)


def _assign_fold(text: bytes) -> int:
    """Hash a text to one of two folds. Out-of-fold scoring prevents leakage from the text or its duplicates."""
    return xxh3_64_intdigest(text) % 2


def _count_ngrams(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    """Accumulate the square root of each text's bucket counts, so a few long texts cannot dominate a model."""
    for text, is_target in iter_rows([batch]):
        buckets, occurrences = np.unique(ngram_buckets(text), return_counts=True)
        fold_counts = counts[_assign_fold(text)]
        damped_counts = np.sqrt(occurrences).astype(np.int64)
        fold_counts[RAW][buckets] += damped_counts
        if is_target:
            fold_counts[TARGET][buckets] += damped_counts


def compute_log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-raw log probability ratio after shrinkage; all 0 if the target is empty."""
    expected = raw * (target.sum() / max(raw.sum(), 1)) + PSEUDO_COUNT
    log_ratios = np.log((target + PSEUDO_COUNT) / expected)
    shrinkage = SHRINKAGE + STANDARD_ERRORS / np.sqrt(expected)
    return (log_ratios - np.clip(log_ratios, -shrinkage, shrinkage)).astype(np.float32)


def find_min_cost_threshold(priorities: np.ndarray, is_target: np.ndarray) -> float:
    """Return the priority threshold with the lowest misclassification cost, or -inf if keeping all costs no more."""
    order = np.argsort(priorities)
    priorities = np.append(priorities[order], np.inf)
    gains = np.cumsum(
        np.append(0, np.where(is_target[order], -FALSE_REJECTION_COST, 1))
    )
    n_rejected = int(gains.argmax())
    return (
        min(float(priorities[n_rejected - 1 : n_rejected + 1].mean()), MAX_THRESHOLD)
        if n_rejected
        else -np.inf
    )


def _flag_target_texts(
    docs: DataFrame, examples: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Left join each ``doc_id`` and ``text`` to the ``is_target`` labels of at most ``max_examples`` examples."""
    labels = (
        examples.select("doc_id", "is_target")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("is_target").alias("is_target"))
    )
    labels = materialize(
        bounded_sample(labels, "doc_id", max_examples, seed), "examples"
    )
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id", "left")


def _fit_log_weight(texts: DataFrame) -> Column:
    """Fit the raw and target models on the flagged texts, and return an expression for the log weight of ``text``."""
    fold_counts = aggregate_counts(
        texts.select(text_bytes(), "is_target"), _count_ngrams, (2, 2, N_BUCKETS)
    )
    ratios = texts.sparkSession.sparkContext.broadcast(
        [compute_log_ratios(fold[RAW], fold[TARGET]) for fold in fold_counts]
    )

    def score_text(text: bytes) -> float:
        ngram_scores = ratios.value[1 - _assign_fold(text)][ngram_buckets(text)]
        return ngram_scores.sum(dtype=np.float64) / (len(ngram_scores) + PRIOR_NGRAMS)

    @F.arrow_udf("double")
    def log_weight(batch: pa.Array) -> pa.Array:
        return pa.array([score_text(text.as_py()) for text in batch], pa.float64())

    return log_weight(text_bytes())


def _priority(log_weight: Column, temperature: float, seed: int) -> Column:
    return log_weight / temperature + gumbel(seed, document_key())


def _fit_threshold(texts: DataFrame, priority: Column) -> float:
    examples = texts.filter("is_target IS NOT NULL").select(
        "doc_id", "is_target", priority.alias("priority")
    )
    max_priorities = (
        examples.groupBy("doc_id", "is_target")
        .agg(F.max("priority").alias("priority"))
        .toArrow()
    )
    return find_min_cost_threshold(
        max_priorities["priority"].to_numpy(), max_priorities["is_target"].to_numpy()
    )


def resample_by_importance(
    docs: DataFrame,
    examples: DataFrame,
    k: int | None = None,
    *,
    temperature: float = TEMPERATURE,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents, returning ``doc_id``, ``log_weight``, ``draw``, ``keep`` and ``key`` for every input row.

    ``examples`` labels some ``doc_id`` values with a boolean ``is_target``; at most ``max_examples`` of them are
    used and broadcast. The raw model is fitted on all documents. If ``k`` is omitted, it is chosen to best separate
    target from non-target examples. ``log_weight`` is the log ratio per n-gram, so length alone is not rewarded; it
    is divided by ``temperature`` before the noise is added. The default weights every text as if it had 2,000
    n-grams. ``draw`` is the 1-based sampling order.

    Null text is treated as empty and has log weight 0, as do all texts if there is no target. Examples containing
    nulls are ignored, and an id with conflicting labels is non-target. Rows with null or duplicate ids are sampled
    normally; ties go to the smaller id. Empty input returns no rows. Other columns are ignored.
    """
    texts = _flag_target_texts(docs, examples, max_examples, seed)
    weighted = texts.withColumn("log_weight", _fit_log_weight(texts))
    priority = _priority(F.col("log_weight"), temperature, seed).alias("priority")
    scored = materialize(
        weighted.select("doc_id", document_key(), "is_target", "log_weight", priority),
        "draws",
    )
    if k is None:
        k = scored.filter(
            scored["priority"] > _fit_threshold(scored, scored["priority"])
        ).count()
    ranked = with_row_number(
        scored.selectExpr("key", "log_weight", "-priority AS delay"),
        [],
        ["delay", "key"],
        "draw",
    )
    return ranked.select(
        "key.doc_id", "log_weight", "draw", (F.col("draw") <= k).alias("keep"), "key"
    )


def select_resampled_documents(
    docs: DataFrame,
    examples: DataFrame,
    *,
    temperature: float = TEMPERATURE,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``resample_by_importance`` keeps when it chooses k from the examples.

    The Gumbel top k are the rows whose noisy weight exceeds a threshold determined by the examples alone, so rows are
    filtered map-side and no text is shuffled. Edge cases and empty input are handled as in ``resample_by_importance``.
    """
    texts = _flag_target_texts(docs, examples, max_examples, seed)
    priority = _priority(_fit_log_weight(texts), temperature, seed)
    return docs.filter(priority > _fit_threshold(texts, priority))
