"""Column expressions for names, labels and numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED_NUMBER_PATTERN = r"\A(?:[0-9]{1,15}|[0-9]{1,3}(?:\.[0-9]{3}){1,4})\z"


def first_word(text: Column) -> Column:
    """Return the text before the first space: empty if the text starts with a space, null if it is null."""
    return F.substring_index(text, " ", 1)


def edition_name(country: Column, year: Column) -> Column:
    """Build an edition's display name, such as ``Veldoria 2006``. Return null if the host country is null."""
    return F.concat(country, F.lit(" "), year.cast("string"))


def parse_dotted_number(text: Column) -> Column:
    """Parse an integer like ``1.204.377`` or ``1204377``, ignoring surrounding spaces. Other formats return null."""
    stripped = F.trim(text)
    return F.when(
        stripped.rlike(_DOTTED_NUMBER_PATTERN),
        F.replace(stripped, F.lit(".")).try_cast("bigint"),
    )
