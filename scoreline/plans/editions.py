"""The edition dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions.text import edition_name
from scoreline.operators.periods import yearly_window
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import EDITION_KEY, PLACING_COLUMNS


def _display_name() -> Column:
    return edition_name(F.col("country"), F.col("edition_year")).alias("wc_name")


def build_edition_lookup(editions: DataFrame) -> DataFrame:
    """Build a lookup of edition name, host and raw placings for joining to fact tables."""
    return editions.select(
        *EDITION_KEY,
        _display_name(),
        F.col("country").alias("wc_country"),
        *PLACING_COLUMNS,
    )


def edition_table(editions: DataFrame, rules: Rulebook) -> DataFrame:
    """Return the editions with a sequence number per competition, a display name and a host-won flag.

    Placings are mapped to successor states first. The winner is then compared with the full host string, so a
    winning co-host is not flagged.
    """
    return rules.merge_placings(editions).select(
        "*",
        F.row_number().over(yearly_window()).alias("ranking_wc"),
        _display_name(),
        F.expr("IF(winner = country, 1, 0) AS champion_same_country"),
    )
