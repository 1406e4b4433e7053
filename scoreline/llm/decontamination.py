"""Benchmark decontamination using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles. A document span that contains all but m of them must
contain one of the m + 1 that are rarest in the corpus, so only this prefix is joined with the document shingles.
The shingle's offset in the window determines the candidate's alignment. Length and positional filters prune
candidates that do not fit in the document, and the rest are verified word by word.

Each document shingle is joined along with its surrounding words, so the full texts are never shuffled.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm import bloom
from scoreline.llm.corpus import KEY_FIELD, document_key, text_bytes
from scoreline.llm.ngrams import hash_ngrams, hash_words
from scoreline.llm.tasks import map_partitions, map_rows
from scoreline.operators.joins import null_safe_join
from scoreline.sources.workspace import materialize

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_words(words: Sequence[bytes]) -> str:
    return b" ".join(words).decode(errors="replace")


def _build_item_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Build the sliding windows of each ``item``, with their ``phrase`` and hashed ``shingles`` of ``width`` words."""

    def generate_windows(items: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, text in items:
            if words := split_words(text):
                length = min(window_words, len(words))
                width = min(shingle_words, length)
                shingles = hash_ngrams(hash_words(words), width).view(np.int64)
                for start in range(len(words) - length + 1):
                    end = start + length
                    yield item_id, _join_words(words[start:end]), width, shingles[
                        start : end - width + 1
                    ]

    items = benchmark.select(F.col("item_id").cast("string"), text_bytes())
    return map_partitions(
        items,
        generate_windows,
        "item STRING, phrase STRING, width INT, shingles ARRAY<BIGINT>",
    )


def _find_candidate_shingles(
    bloom_filter: np.ndarray, words: Sequence[bytes], widths: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield (shingle, position) for each shingle of a text that passes the Bloom filter."""
    hashes = hash_words(words)
    for width in widths:
        shingles = hash_ngrams(hashes, width).view(np.int64)
        positions = bloom.probe_filter(bloom_filter, shingles)
        yield from zip(shingles[positions].tolist(), positions.tolist())


def _build_prefix_index(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int], containment: float
) -> DataFrame:
    """Index each distinct window's rarest shingles with their ``offset``. Any match must contain at least one."""
    distinct_windows = (
        windows.drop("item").distinct().withColumn("size", F.size("shingles"))
    )
    shingles = distinct_windows.select(
        "phrase", "width", "size", F.posexplode("shingles").alias("offset", "shingle")
    )
    shingles = materialize(shingles, "shingles")
    bloom_filter = bloom.broadcast_bloom_filter(shingles, "shingle")

    def count_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        candidates = (
            shingle
            for (text,) in rows
            for shingle, _ in _find_candidate_shingles(
                bloom_filter.value, split_words(text), widths
            )
        )
        yield from Counter(candidates).items()

    counts = map_partitions(
        texts.select("text"), count_shingles, "shingle BIGINT, count BIGINT"
    )
    with_frequency = null_safe_join(
        shingles,
        counts.groupBy("shingle").agg(F.sum("count").alias("frequency")),
        ["shingle"],
        "left",
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("phrase").orderBy(F.asc_nulls_first("frequency"), "offset")
    )
    min_overlap = F.greatest(F.ceil(F.round(F.col("size") * containment, 9)), F.lit(1))
    ranked = with_frequency.withColumns({"rarity": rarity_rank, "needed": min_overlap})
    return ranked.filter("rarity <= size - needed + 1").select(
        "shingle", "offset", "phrase", "width", "size", "needed"
    )


def _build_probes(
    texts: DataFrame, prefixes: DataFrame, widths: Sequence[int], window_words: int
) -> DataFrame:
    """Return each document's ``n_words`` and its shingles that may match a prefix, with their surrounding words."""
    bloom_filter = bloom.broadcast_bloom_filter(prefixes, "shingle")

    def probe_document(key: dict, text: bytes) -> tuple:
        words, probes = split_words(text), []
        for shingle, position in _find_candidate_shingles(
            bloom_filter.value, words, widths
        ):
            context_start = max(position - window_words + 1, 0)
            probes.append(
                (
                    shingle,
                    position,
                    context_start,
                    _join_words(words[context_start : position + window_words]),
                )
            )
        return key, len(words), probes

    probe_type = (
        "STRUCT<shingle: BIGINT, position: INT, context_start: INT, context: STRING>"
    )
    return map_rows(
        texts,
        probe_document,
        f"{KEY_FIELD}, n_words BIGINT, probes ARRAY<{probe_type}>",
    )


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find every word ``span`` in a document that matches a window's ``phrase``."""
    candidates = (
        probes.selectExpr("key", "n_words", "inline(probes)")
        .join(prefixes, "shingle")
        .withColumns(
            {"start": F.expr("position - offset"), "length": F.expr("size + width - 1")}
        )
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .withColumn("wanted", F.split("phrase", " "))
        .withColumn(
            "found",
            F.expr("slice(split(context, ' '), start - context_start + 1, length)"),
        )
    )
    overlap_sql = "size(filter(sequence(1, size), i -> slice(found, i, width) = slice(wanted, i, width)))"
    verified = candidates.filter(f"found = wanted OR {overlap_sql} >= needed")
    return verified.selectExpr(
        "key", "phrase", "named_struct('start', start, 'end', start + length) AS span"
    )


def _aggregate_hits(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect the matched ``spans`` and benchmark ``items`` for each document ``key``.

    Both sides are deduplicated before the join, so a window repeated in a document or an item causes no extra fan-out.
    """
    phrase_items = windows.select("phrase", "item").distinct()
    matched_items = null_safe_join(
        occurrences.select("key", "phrase").distinct(), phrase_items, ["phrase"]
    )
    hits = occurrences.unionByName(matched_items, allowMissingColumns=True)
    return hits.groupBy("key").agg(
        F.collect_set("span").alias("spans"), F.collect_set("item").alias("items")
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. ``spans`` must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return F.struct(
            (acc["n"] + end - F.greatest(acc["end"], span["start"])).alias("n"),
            end.alias("end"),
        )

    return F.aggregate(spans, F.expr("named_struct('n', 0L, 'end', 0)"), merge_span)[
        "n"
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    shingle_words: int = 3,
    containment: float = 1.0,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Find the overlap between each document and the benchmark items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. It matches a
    document span of the same length that has at least the fraction ``containment`` of its shingles at the same
    offsets; 1 requires identical words. Returns one row per document with ``doc_id``, ``n_words``, ``n_hit`` (words
    covered by a match), the matched word ``spans``, the ids of the matched ``items`` as sorted strings,
    ``contaminated`` (``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``) and ``key``.

    Null text is treated as empty, and items with no words produce no windows. Items with a null id count toward
    ``n_hit`` but are not listed; benchmark rows that share an id are one item. Documents with null or duplicate ids
    each get their own row. An empty benchmark produces no matches, and empty ``docs`` produces no rows. Other columns
    are ignored.
    """
    texts = docs.select(document_key(), text_bytes())
    windows = materialize(
        _build_item_windows(benchmark, window_words, shingle_words), "windows"
    )
    widths = windows.agg(F.collect_set("width")).first()[0]
    prefixes = materialize(
        _build_prefix_index(windows, texts, widths, containment), "prefixes"
    )
    probes = materialize(_build_probes(texts, prefixes, widths, window_words), "probes")

    hits = _aggregate_hits(
        materialize(_find_occurrences(probes, prefixes), "occurrences"), windows
    )
    coverage = (
        null_safe_join(probes.drop("probes"), hits, ["key"], "left")
        .withColumns(
            {
                name: F.sort_array(F.coalesce(name, F.array()))
                for name in ("spans", "items")
            }
        )
        .withColumn("n_hit", _count_covered_positions(F.col("spans")))
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    return coverage.select(
        "key.doc_id",
        "n_words",
        "n_hit",
        "spans",
        "items",
        is_contaminated.alias("contaminated"),
        "key",
    )
