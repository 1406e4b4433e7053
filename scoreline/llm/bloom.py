"""A size-bounded, blocked Bloom filter for dropping most non-matching rows before a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the filter at 32 MiB. Having more keys than blocks only raises the false positive rate.
MAX_CELLS = 1 << 22
CELLS_PER_KEY = 4

# The low bits of a hash select a 64-bit block (cell). The six bits at each of these offsets select a bit within it.
BIT_SHIFTS = (40, 48, 56)


def broadcast_bloom_filter(df: DataFrame, hash_col: str) -> Broadcast:
    """Build and broadcast a Bloom filter from a column of 64-bit hashes."""
    n_blocks = min(MAX_CELLS, 1 << (CELLS_PER_KEY * df.count()).bit_length())
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in BIT_SHIFTS
    )
    indices, masks = (
        df.groupBy(F.col(hash_col).bitwiseAND(n_blocks - 1))
        .agg(F.bit_or(F.expr(mask_sql)))
        .toArrow()
        .columns
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[indices.to_numpy()] = masks.to_numpy()
    return df.sparkSession.sparkContext.broadcast(blocks)


def probe_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed hashes that may be in the filter."""
    blocks = bloom_filter[hashes & (len(bloom_filter) - 1)]
    indices = np.flatnonzero(blocks)
    for shift in BIT_SHIFTS:
        is_set = (blocks[indices] >> ((hashes[indices] >> shift) & 63)) & 1
        indices = indices[is_set == 1]
    return indices


def might_contain(bloom_filter: Broadcast, hashes: Column) -> Column:
    """Check whether each hash may be in the broadcast filter. Hashes must be non-null."""

    @F.arrow_udf("boolean")
    def probe_batch(batch: pa.Array) -> pa.Array:
        is_candidate = np.zeros(len(batch), bool)
        is_candidate[probe_filter(bloom_filter.value, batch.to_numpy())] = True
        return pa.array(is_candidate)

    # Mark the UDF nondeterministic so the optimizer keeps this filter ahead of the join.
    return probe_batch.asNondeterministic()(hashes)
