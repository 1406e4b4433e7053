"""Column expressions for strings of space-separated event tokens, such as ``Y10' G20' P85'``.

Tokens are matched to event kinds by case-sensitive prefix. ``OG`` and ``MP`` therefore do not count
as goals, while a goal token with a malformed minute does.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

GOAL = "G"
PENALTY_GOAL = "P"
OWN_GOAL = "OG"
YELLOW_CARD = "Y"
RED_CARD = "R"
SUBSTITUTED_IN = "I"
SUBSTITUTED_OUT = "O"
GOALS = (GOAL, PENALTY_GOAL)

_TOKEN_START, _TOKEN_END = "(?<![^ ])", "(?![^ ])"
_EVENT_PATTERN = r"\A([A-Za-z]+)([0-9]{1,3})(?:\+([0-9]{1,2}))?'\z"


def has_token(events: Column, kinds: Sequence[str]) -> Column:
    """Check whether ``events`` contains a token of any given kind. Cheap enough to run on every scanned row."""
    return reduce(
        or_, (events.startswith(kind) | events.contains(f" {kind}") for kind in kinds)
    )


def distinct_tokens(events: Column) -> Column:
    """Return the distinct non-empty tokens."""
    return F.array_remove(F.array_distinct(F.split(events, " ")), "")


def extract_tokens(events: Column, kinds: Sequence[str]) -> Column:
    """Extract all tokens of the given kinds, including duplicates."""
    return F.regexp_extract_all(
        events, F.lit(f"{_TOKEN_START}(?:{'|'.join(kinds)})[^ ]*"), 0
    )


def count_tokens(events: Column, kinds: Sequence[str]) -> Column:
    """Count the distinct tokens of the given kinds. Return 0 for null input."""
    # Most values contain a single token, so skip the regex for those.
    count = F.when(
        events.contains(" "), F.size(F.array_distinct(extract_tokens(events, kinds)))
    ).otherwise(1)
    return F.when(has_token(events, kinds), count).otherwise(0)


def _build_timed_pattern(kinds: Sequence[str]) -> Column:
    return F.lit(f"{_TOKEN_START}(?:{'|'.join(kinds)})([0-9]{{1,3}})'{_TOKEN_END}")


def extract_timed_tokens(events: Column, kinds: Sequence[str]) -> Column:
    """Extract the distinct tokens that consist solely of a given kind, a minute and an apostrophe."""
    return F.array_distinct(
        F.regexp_extract_all(events, _build_timed_pattern(kinds), 0)
    )


def first_minute(events: Column, kinds: Sequence[str]) -> Column:
    """Return the earliest minute among the tokens that ``extract_timed_tokens`` matches, or null if there are none."""
    return F.array_min(
        F.regexp_extract_all(events, _build_timed_pattern(kinds), 1).cast("array<int>")
    )


def _extract_int(token: Column, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(token, pattern, group), F.lit("")).cast("int")


def extract_minute(token: Column, kinds: Sequence[str]) -> Column:
    """Extract the one- to three-digit minute directly after the kind prefix, or null. ``G90+2'`` yields 90."""
    return _extract_int(token, rf"\A(?:{'|'.join(kinds)})([0-9]{{1,3}})(?![0-9])", 1)


def parse_token(token: Column) -> dict[str, Column]:
    """Parse a token like ``G90+2'`` into ``event_kind``, ``event_minute`` and ``added_minutes``; nulls if malformed."""
    minute = _extract_int(token, _EVENT_PATTERN, 2)
    return {
        "event_kind": F.nullif(F.regexp_extract(token, _EVENT_PATTERN, 1), F.lit("")),
        "event_minute": minute,
        "added_minutes": F.when(
            minute.isNotNull(), F.zeroifnull(_extract_int(token, _EVENT_PATTERN, 3))
        ),
    }
