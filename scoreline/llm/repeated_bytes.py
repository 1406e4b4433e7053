"""Exact substring deduplication: remove long byte strings that repeat in a corpus, using a sharded suffix array.

A suffix's window is its first ``length`` bytes, and its anchor (minimizer) is the smallest hash of a shorter substring
in that window. Equal windows have equal anchors, so suffixes with different anchors never need to be compared.

1. Split texts into segments: runs of windows with the same anchor. Only anchors and digests are shuffled.
2. Drop anchors that occur only once. For the rest, fetch each distinct segment once, with its occurrence count.
3. Sort segments by anchor into blocks. In a block's suffix array, a window is a duplicate if it equals an adjacent
   window, or if its segment occurs more than once.
4. Recurse with longer anchors on skewed anchors that have too many distinct segments for one block, such as around a
   widely quoted passage. The last level uses whole windows as anchors, which only identical segments share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from scoreline.llm.corpus import document_key, text_bytes
from scoreline.llm.ngrams import HASH_MULTIPLIER
from scoreline.llm.spans import SPANS_TYPE, merge_spans, remove_spans
from scoreline.llm.suffix_array import suffix_array
from scoreline.llm.tasks import batch_by_size, map_partitions, map_rows
from scoreline.operators.joins import null_safe_join, with_group_aggregates
from scoreline.sources.workspace import materialize

BLOCK_BYTES = 128 << 10
# Hash long texts in chunks of this many windows to bound memory usage.
STEP_WINDOWS = 1 << 18


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered range at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _find_anchor_runs(
    text: bytes, anchor_bytes: int, hashes_per_window: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Return each window run's anchor, start and end, and whether the anchor recurs in it, as in periodic text."""
    hashes = _sliding_reduce(
        np.frombuffer(text, np.uint8).astype(np.uint64) * HASH_MULTIPLIER,
        anchor_bytes,
        _combine_hashes,
    )
    anchors = _sliding_reduce(hashes, hashes_per_window, np.minimum)
    same_as_next = np.append(anchors[1:] == anchors[:-1], False)
    ends = np.flatnonzero(~same_as_next) + 1
    starts = np.append(0, ends[:-1])
    is_periodic = np.logical_or.reduceat(
        same_as_next & (hashes[: len(anchors)] == anchors), starts
    )
    return zip(
        anchors[starts].view(np.int64).tolist(),
        starts.tolist(),
        ends.tolist(),
        is_periodic.tolist(),
    )


def split_segments(
    text: bytes, length: int, anchor_bytes: int
) -> Iterator[tuple[int, bytes, int, int, bool]]:
    """Yield each segment's anchor, digest, start and end, and whether it may contain internal repeats."""
    hashes_per_window = length - anchor_bytes + 1
    for offset in range(0, len(text) - length + 1, STEP_WINDOWS):
        chunk = text[offset : offset + STEP_WINDOWS + length - 1]
        for anchor, run_start, run_end, is_periodic in _find_anchor_runs(
            chunk, anchor_bytes, hashes_per_window
        ):
            for start in range(run_start, run_end, hashes_per_window):
                end = min(start + hashes_per_window, run_end) + length - 1
                yield anchor, xxh3_128_digest(
                    chunk[start:end]
                ), offset + start, offset + end, is_periodic


def find_repeats_in_block(
    segments: Sequence[bytes], counts: Sequence[int], length: int
) -> Iterator[tuple[int, int, int]]:
    """Return runs of repeated windows as (segment index, start, end), with byte offsets relative to the segment."""
    sizes = np.array([len(segment) for segment in segments])
    starts = np.cumsum(sizes) - sizes
    is_window_start = np.arange(sizes.sum()) <= np.repeat(
        starts + sizes - length, sizes
    )
    suffixes, lcp = suffix_array(b"".join(segments), is_window_start, length)

    is_repeated = is_window_start & np.repeat(np.array(counts) > 1, sizes)
    is_repeated[suffixes[1:][lcp == length]] = is_repeated[
        suffixes[:-1][lcp == length]
    ] = True
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    seg_ids = np.searchsorted(starts, run_starts, side="right") - 1
    return zip(
        seg_ids.tolist(),
        (run_starts - starts[seg_ids]).tolist(),
        (run_ends + length - 1 - starts[seg_ids]).tolist(),
    )


def _find_shared_segments(
    texts: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    schema = f"""key {texts.schema["key"].dataType.simpleString()}, copies BIGINT,
        segments ARRAY<STRUCT<anchor: BIGINT, digest: BINARY, start: INT, end: INT, is_periodic: BOOLEAN>>"""
    segmented = map_rows(
        texts.select("key", "copies", "text"),
        lambda key, copies, text: (
            key,
            copies,
            list(split_segments(text, length, anchor_bytes)),
        ),
        schema,
    )
    segments = materialize(
        segmented.selectExpr("key", "copies", "inline(segments)"), "segments"
    )
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(F.expr("sum(copies + int(is_periodic)) AS uses"))
        .filter("uses > 1")
    )
    return null_safe_join(
        segments.drop("is_periodic"),
        shared_anchors.select("anchor"),
        ["anchor"],
        "left_semi",
    )


def _deduplicate_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row per ``digest`` with ``text``, ``copies``, ``anchor`` and the anchor's distinct segment count."""
    distinct = segments.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "start", "end")).alias("holder"),
    )
    with_counts = with_group_aggregates(
        materialize(distinct, "distinct"), ["anchor"], n_variants=F.count("*")
    )
    segment_ref = F.struct(
        "holder.start", "holder.end", "digest", "copies", "anchor", "n_variants"
    )
    refs_by_key = with_counts.groupBy("holder.key").agg(
        F.sort_array(F.collect_list(segment_ref)).alias("orders")
    )

    def extract_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen = set()
        for text, starts, ends, digests, *metadata in rows:
            if digests[0] not in seen:
                seen.add(digests[0])
                yield from zip(
                    (text[start:end] for start, end in zip(starts, ends)),
                    digests,
                    *metadata,
                )

    fields = (
        f"orders.{name}"
        for name in ("start", "end", "digest", "copies", "anchor", "n_variants")
    )
    source_texts = texts.join(materialize(refs_by_key, "orders"), "key").select(
        "text", *fields
    )
    return map_partitions(
        source_texts,
        extract_segments,
        "text BINARY, digest BINARY, copies BIGINT, anchor BIGINT, n_variants BIGINT",
    )


def _find_repeats_by_suffix_array(segments: DataFrame, length: int) -> DataFrame:
    """Find repeated spans in distinct segments, building one suffix array per block of complete anchor groups."""

    def find_repeats(rows: Iterator[tuple]) -> Iterator[tuple]:
        distinct = (next(duplicates) for _, duplicates in groupby(rows, itemgetter(1)))
        anchor_groups = (list(group) for _, group in groupby(distinct, itemgetter(0)))
        for block in batch_by_size(
            anchor_groups, lambda group: sum(len(row[2]) for row in group), BLOCK_BYTES
        ):
            _, digests, texts, counts = zip(*chain.from_iterable(block))
            for seg_id, start, end in find_repeats_in_block(texts, counts, length):
                yield digests[seg_id], start, end

    partitioned = segments.select("anchor", "digest", "text", "copies").repartition(
        "anchor"
    )
    return map_partitions(
        partitioned.sortWithinPartitions("anchor", "digest"),
        find_repeats,
        "key BINARY, start INT, end INT",
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_sizes: Sequence[int], max_variants: int
) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) covering repeated windows, counting each text ``copies`` times."""
    anchor_bytes, *remaining_sizes = anchor_sizes
    segments = materialize(_find_shared_segments(texts, length, anchor_bytes), "shared")
    distinct = materialize(_deduplicate_segments(texts, segments), "fetched")

    is_skewed = (F.col("n_variants") > max_variants) & F.lit(bool(remaining_sizes))
    repeats = _find_repeats_by_suffix_array(distinct.filter(~is_skewed), length)
    skewed_segments = distinct.filter(is_skewed).selectExpr(
        "digest AS key", "text", "copies"
    )
    if not skewed_segments.isEmpty():
        repeats = repeats.union(
            _find_repeated_spans(skewed_segments, length, remaining_sizes, max_variants)
        )
    # All windows in a segment overlap, so its repeated windows merge into a single span.
    merged = (
        repeats.groupBy("key")
        .agg(F.min("start"), F.max("end"))
        .toDF("digest", "inner_start", "inner_end")
    )
    spans = materialize(merged, "repeats")
    return segments.join(spans, "digest").selectExpr(
        "key", "start + inner_start AS start", "start + inner_end AS end"
    )


def _remove_repeats(
    doc_id: int | None, text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    spans = merge_spans(zip(starts or [], ends or []))
    return doc_id, len(text), remove_spans(text, spans), spans


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, *, max_variants: int = 512
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once, within or across documents.

    All occurrences are removed, including overlapping ones; matches never cross documents. Each output row has
    ``doc_id``, ``n_bytes``, the ``kept`` bytes (which may split a character), and the maximal ``removed`` spans as
    UTF-8 offsets. ``max_variants`` limits an anchor's distinct segments per block and does not affect the result.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Duplicate rows count as separate
    occurrences. Null ids are preserved. Empty input returns no rows. Other columns are ignored.
    """
    if length < 2:
        raise ValueError("The length must be at least 2")
    texts = docs.select(document_key(), text_bytes(), F.lit(1).alias("copies"))
    anchor_sizes = sorted({max(length // 3, 1), length - length // 12, length})
    repeats = _find_repeated_spans(texts, length, anchor_sizes, max_variants)
    repeats = materialize(
        repeats.groupBy("key").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        ),
        "spans",
    )
    with_spans = texts.join(repeats, "key", "left").select(
        "key.doc_id", "text", "spans.start", "spans.end"
    )
    return map_rows(
        with_spans,
        _remove_repeats,
        f"doc_id BIGINT, n_bytes BIGINT, kept BINARY, removed {SPANS_TYPE}",
    )
