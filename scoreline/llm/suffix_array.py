"""Two-stage suffix sorting (based on Itoh and Tanaka, 1999) for a single block of bytes within a task.

Only S-type suffixes (those smaller than the next suffix, about half of the total) are sorted by byte comparison.
The order of the remaining L-type suffixes is induced in a single scan over the first-byte buckets.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_EMPTY_INDICES = np.empty(0, np.int64)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: those whose leading run of equal bytes is followed by a larger byte."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _with_inducers(suffix_mask: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend the mask from each selected L-type suffix through the next S-type suffix, from which it is induced."""
    positions = np.arange(1, len(suffix_mask) + 1, dtype=np.int32)
    last_selected = np.maximum.accumulate(positions * suffix_mask)
    previous_s_type = np.append(0, np.maximum.accumulate(positions * is_s_type)[:-1])
    return last_selected > previous_s_type


def _bucket_by_first_byte(
    data: np.ndarray, suffixes: np.ndarray
) -> dict[int, np.ndarray]:
    """Bucket suffixes by their first byte, preserving input order within each bucket."""
    first_bytes = data[suffixes]
    bucketed = suffixes[np.argsort(first_bytes, kind="stable")]
    counts = np.bincount(first_bytes)
    unique_bytes = np.flatnonzero(counts)
    ends = np.cumsum(counts[unique_bytes]).tolist()
    return {
        byte: bucketed[start:end]
        for byte, start, end in zip(unique_bytes.tolist(), [0, *ends], ends)
    }


def _induced_sort(
    data: np.ndarray, sorted_s_suffixes: np.ndarray, is_pending: np.ndarray
) -> np.ndarray:
    """Induce the order of the pending L-type suffixes from the sorted S-type suffixes.

    Buckets are scanned in ascending order, appending each suffix's pending predecessor to the predecessor's bucket.
    L-type suffixes are larger than their successors, so they fall in the current bucket or a later one. Within a
    bucket they precede the S-type suffixes.
    """
    s_buckets = _bucket_by_first_byte(data, sorted_s_suffixes)
    l_buckets = {}
    order = [_EMPTY_INDICES]
    for byte in np.flatnonzero(np.bincount(data)).tolist():
        frontiers = [np.concatenate(l_buckets.get(byte, [_EMPTY_INDICES]))]
        while len(predecessors := frontiers[-1] - 1):
            frontiers.append(
                predecessors[is_pending[predecessors] & (data[predecessors] == byte)]
            )
        order.append(np.concatenate([*frontiers, s_buckets.get(byte, _EMPTY_INDICES)]))
        predecessors = order[-1] - 1
        for target_byte, suffixes in _bucket_by_first_byte(
            data, predecessors[is_pending[predecessors] & (data[predecessors] > byte)]
        ).items():
            l_buckets.setdefault(target_byte, []).append(suffixes)
    return np.concatenate(order)


def suffix_array(
    block: bytes, suffix_mask: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``block`` selected by ``suffix_mask`` by their first ``depth`` bytes.

    Each selected suffix must have at least ``depth`` bytes. Returns the start offsets in suffix order and the longest
    common prefix (LCP) length of each adjacent pair, capped at ``depth``.
    """
    # The padding starts with an S-type sentinel suffix so that every induction chain terminates.
    data = np.frombuffer(block + b"\x00" + b"\xff" * depth, np.uint8)
    suffix_mask = np.append(suffix_mask, np.zeros(depth + 1, bool))
    prefixes = sliding_window_view(data, depth)

    is_s_type = _s_type_mask(data)
    is_required = _with_inducers(suffix_mask, is_s_type)
    s_suffixes = np.flatnonzero(is_required & is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(prefixes[s_suffixes].view(f"V{depth}").ravel(), kind="stable")
    ]
    order = _induced_sort(data, s_suffixes, is_required & ~is_s_type)
    order = order[suffix_mask[order]]

    sorted_prefixes = prefixes[order]
    mismatches = sorted_prefixes[1:] != sorted_prefixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    return order, np.where(
        mismatches[np.arange(len(mismatches)), first_mismatch], first_mismatch, depth
    )
