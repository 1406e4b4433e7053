"""Arithmetic on ``TIMESTAMP_NTZ`` values. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def interval_since_year_one(timestamp: Column) -> Column:
    """Return the interval from 0001-01-01 00:00:00 to ``timestamp``."""
    return timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to an exact decimal number of seconds."""
    return interval.cast("decimal(20, 6)")


def week_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to Monday 00:00 of its week."""
    return F.trunc(timestamp.cast("date"), "week").cast("timestamp_ntz")
