"""Hash-based sampling that is deterministic across reruns and task retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a seeded 64-bit hash of the columns. Sorting by it gives a pseudorandom row order."""
    return F.xxhash64(F.lit(seed).cast("long"), *columns)


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a uniform pseudorandom value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(seeded_hash(seed, *columns), 12) + 0.5) / 2.0**52


def gumbel(seed: int, *columns: Column | str) -> Column:
    """Return standard Gumbel noise. With 52 random bits it is never below -3.7."""
    return -F.log(-F.log(uniform(seed, *columns)))


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Return a uniform sample of ``max_rows`` rows, or all rows if there are no more than that."""
    random_value = uniform(seed, key)
    fraction = 2 * max_rows / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(max_rows)
