"""Helpers for literal values in query plans."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence[str | int | None], element_type: str) -> Column:
    """Build an array literal, passing all values to the JVM in one call. ``lit`` makes several calls per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
