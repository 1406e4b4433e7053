"""Deduplicate lines or paragraphs by digest, keeping the first occurrence of each.

A passage pasted into the middle of a line shares no complete line with its source, so runs of sentences are also
treated as units and deduplicated the same way.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from scoreline.llm.corpus import text_bytes
from scoreline.llm.spans import SPANS_TYPE, Span, merge_spans, remove_spans
from scoreline.llm.tasks import batch_by_size, map_partitions, map_rows
from scoreline.sources.workspace import materialize

LINE_BREAK = re.compile(r"\n\s*")
PARAGRAPH_BREAK = re.compile(r"\n[^\S\n]*\n\s*")
SENTENCE_BREAK = re.compile(r"[.!?。！？](?:\s+|(?<![.!?]))")

# Used to estimate word counts for scripts that do not separate words with spaces.
BYTES_PER_WORD = 10
# Batch size in bytes for map-side deduplication, which reduces skew from very frequent lines.
LOCAL_BYTES = 16 << 20
MAX_INT64 = 2**63 - 1


def _split_spans(
    text: str, delimiter: re.Pattern, start: int, end: int
) -> Iterator[Span]:
    """Split the range from ``start`` to ``end`` into spans after each match of ``delimiter``."""
    boundaries = [
        start,
        *(match.end() for match in delimiter.finditer(text, start, end)),
        end,
    ]
    return zip(boundaries, boundaries[1:])


@dataclass(frozen=True)
class DedupUnitConfig:
    """Defines the text units to deduplicate. Units below the minimum length repeat by chance and are skipped.

    ending: the unit delimiter, ``LINE_BREAK`` or ``PARAGRAPH_BREAK``.
    min_words: the minimum word count of a line or paragraph unit.
    run_words: each sentence starts a unit, the shortest sentence run with at least this many words; None disables runs.
    """

    ending: re.Pattern = LINE_BREAK
    min_words: int = 5
    run_words: int | None = 10

    def of(self, text: str) -> Iterator[tuple[bytes, int, int]]:
        """Yield each unit's digest, start and end in order. Digests normalise case, Unicode form and whitespace."""
        sentences = []
        word_counts = []
        spans = []
        units = set()
        for line in _split_spans(text, self.ending, 0, len(text)):
            first = len(sentences)
            for start, end in _split_spans(text, SENTENCE_BREAK, *line):
                raw = text[start:end]
                if words := unicodedata.normalize("NFKC", raw).casefold().split():
                    sentences.append(" ".join(words).encode())
                    word_counts.append(
                        max(len(words), len(sentences[-1]) // BYTES_PER_WORD)
                    )
                    spans.append((end - len(raw.lstrip()), start + len(raw.rstrip())))
            if sum(word_counts[first:]) >= max(self.min_words, 1):
                units.add((first, len(sentences)))
        if self.run_words:
            offsets = [0, *accumulate(word_counts)]
            runs = (
                (first, bisect_left(offsets, offset + self.run_words))
                for first, offset in enumerate(offsets)
            )
            units.update(run for run in runs if run[1] < len(offsets))
        for first, end in sorted(units):
            yield xxh3_128_digest(b" ".join(sentences[first:end])), spans[first][
                0
            ], spans[end - 1][1]


def _extract_unit_occurrences(texts: DataFrame, config: DedupUnitConfig) -> DataFrame:
    """Return each unit with its document's ``rank``. Units already seen in the same batch get a null ``digest``."""

    def extract_units(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batch_by_size(rows, lambda row: len(row[1]) + 100, LOCAL_BYTES):
            seen = set()
            for rank, text in sorted(
                {tuple(rank.values()): text for rank, text in batch}.items()
            ):
                occurrences = []
                for digest, start, end in config.of(text.decode(errors="replace")):
                    occurrences.append((None if digest in seen else digest, start, end))
                    seen.add(digest)
                yield rank, occurrences

    rank_type = texts.schema["rank"].dataType.simpleString()
    schema = (
        f"rank {rank_type}, units ARRAY<STRUCT<digest: BINARY, start: INT, end: INT>>"
    )
    return map_partitions(
        texts.select("rank", text_bytes()), extract_units, schema
    ).selectExpr("rank", "inline(units)")


def _extend_over_whitespace(text: str, spans: Iterable[Span]) -> list[Span]:
    """Extend spans over trailing whitespace, unless that would join the retained part of a line to the next line."""
    whitespace = re.compile(r"\s*")
    extended = []
    for start, end in merge_spans(
        (start, whitespace.match(text, end).end()) for start, end in spans
    ):
        prev_end = extended[-1][1] if extended else 0
        at_line_start = not text[prev_end:start].rpartition("\n")[2].strip()
        content_end = start + len(text[start:end].rstrip())
        extended.append(
            (
                start,
                (
                    end
                    if at_line_start or "\n" not in text[content_end:end]
                    else content_end
                ),
            )
        )
    return extended


def _remove_repeats(
    doc_id: int | None, content: bytes | None, repeats: list[dict] | None
) -> tuple:
    text = None if content is None else content.decode(errors="replace")
    if not repeats:
        return doc_id, text, 0, []
    spans = _extend_over_whitespace(
        text, ((repeat["start"], repeat["end"]) for repeat in repeats)
    )
    deduplicated = remove_spans(text, spans)
    return doc_id, deduplicated, len(text) - len(deduplicated), spans


def remove_repeated_lines(
    docs: DataFrame,
    config: DedupUnitConfig = DedupUnitConfig(),
    priority: Column | None = None,
) -> DataFrame:
    """Remove every unit that already occurs earlier in the corpus, within or across documents.

    Documents are ranked by an integer ``priority``, lowest first, then by ``doc_id``, then by text hash, with nulls
    last. Each output row has ``doc_id``, the remaining ``text``, ``n_removed`` (code points) and the ``removed``
    spans as offsets into the original text.

    Null text stays null, and fully removed text becomes empty. Rows with the same priority, id and text count as one
    document and get identical results. Empty input returns no rows. Other columns are ignored.
    """
    rank = F.struct(
        F.coalesce(F.lit(priority).cast("long"), F.lit(MAX_INT64)).alias("priority"),
        F.coalesce("doc_id", F.lit(MAX_INT64)).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    texts = docs.select(rank.alias("rank"), F.col("doc_id").cast("long"), "text")

    # Units with a null digest are known duplicates and need no grouping, so salt them by document to avoid skew.
    salt = F.when(F.isnull("digest"), F.hash("rank"))
    unit_rank = F.rank().over(
        Window.partitionBy("digest", salt).orderBy("rank", "start")
    )
    repeats = (
        _extract_unit_occurrences(texts, config)
        .withColumn("place", unit_rank)
        .filter("digest IS NULL OR place > 1")
    )
    repeats = repeats.groupBy("rank").agg(
        F.collect_set(F.struct("start", "end")).alias("repeats")
    )

    with_spans = texts.join(materialize(repeats, "repeats"), "rank", "left").selectExpr(
        "doc_id", "binary(text)", "repeats"
    )
    return map_rows(
        with_spans,
        _remove_repeats,
        f"doc_id BIGINT, text STRING, n_removed BIGINT, removed {SPANS_TYPE}",
    )
