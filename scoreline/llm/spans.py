"""Utilities for text spans, represented as half-open [start, end) intervals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import AnyStr

Span = tuple[int, int]
SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result: list[Span] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(end, result[-1][1])
        else:
            result.append((start, end))
    return result


def remove_spans(text: AnyStr, spans: Sequence[Span]) -> AnyStr:
    """Remove the given spans from the text. The spans must already be sorted and merged."""
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(text)]
    return text[:0].join(text[start:end] for start, end in zip(starts, ends))
