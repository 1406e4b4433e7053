"""Window helpers that order a competition's editions by year.

Each window partition has at most one row per calendar year, so it stays small regardless of the archive's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scoreline.sources.schemas import EDITION_KEY


def yearly_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by competition and ``keys`` and ordered by year. Expects one row per year."""
    return Window.partitionBy("competition_id", *keys).orderBy("edition_year")


def get_next_editions(editions: DataFrame) -> DataFrame:
    """Return each edition's key with ``next_year``, the year of the competition's next edition, if any."""
    return editions.select(
        *EDITION_KEY, F.lead("edition_year").over(yearly_window()).alias("next_year")
    )
