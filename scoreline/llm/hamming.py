"""Hamming-distance edges between 64-bit codes, using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign partition i a threshold t_i >= -1, with the thresholds summing to
distance - m + 1. Two codes within the distance then differ in at most t_i bits of some partition i. Any such
allocation is exact, so each code uses the one with the fewest estimated candidates: it skips (-1) a partition where
its value is frequent and raises the threshold of another.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.constants import constant_array
from scoreline.llm.tasks import Batches, aggregate_counts
from scoreline.sources.workspace import materialize

N_BITS = 64
MAX_DISTANCE = 4
# Maximum width of a partition slice. Each slice gets an exact histogram of its values.
SLICE_BITS = 11

BitPositions = Sequence[int]


def _to_bit_matrix(codes: np.ndarray) -> np.ndarray:
    return (codes[:, None] >> np.arange(N_BITS)) & 1


def _build_bitmask(bits: BitPositions) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == N_BITS - 1 else 1 << bit for bit in bits)


def _build_flip_masks(bits: BitPositions, flip_counts: range) -> list[int]:
    """Return an XOR mask for every combination of ``bits`` whose size is in ``flip_counts``."""
    return [
        _build_bitmask(flipped_bits)
        for n_flips in flip_counts
        for flipped_bits in combinations(bits, n_flips)
    ]


def _count_probes(width: int, threshold: int) -> int:
    return sum(comb(width, n_flips) for n_flips in range(threshold + 1))


def _split_into_slices(bits: BitPositions) -> list[np.ndarray]:
    return np.array_split(bits, ceil(len(bits) / SLICE_BITS))


def _slice_values(bit_matrix: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return bit_matrix[:, bits] @ (1 << np.arange(len(bits)))


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds[partition, code] and the total cost per code, using dynamic programming.

    costs[partition, t + 1, code] is the cost of threshold t, for t from -1 up to the distance.
    """
    _, n_thresholds, n_codes = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        total_costs = np.full((n_thresholds, n_thresholds, n_codes), np.inf)
        for allocated in range(n_thresholds):
            total_costs[allocated:, allocated] = (
                min_costs[: n_thresholds - allocated] + partition_costs[allocated]
            )
        min_costs = total_costs.min(axis=1)
        backpointers.append(total_costs.argmin(axis=1))
    remaining = np.full(n_codes, n_thresholds - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, np.arange(n_codes)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1, min_costs[-1]


def choose_partition_count(n_codes: int, distance: int) -> int:
    """Return the number of bit partitions that minimises the estimated rows per code.

    Narrower partitions need fewer probes, but yield more false-positive candidates as the number of codes grows.
    """

    def estimate_rows_per_code(n_partitions: int) -> float:
        width = N_BITS // n_partitions
        costs = [
            [_count_probes(width, threshold) * (1 + n_codes / 2**width)]
            for threshold in range(-1, distance + 1)
        ]
        return (
            n_partitions + allocate_thresholds(np.array([costs] * n_partitions))[1][0]
        )

    return min(range(1, distance + 2), key=estimate_rows_per_code)


def group_correlated_bits(covariance: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Greedily build ``n_partitions`` equal-width partitions, always adding the bit most correlated with the rest."""
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    unassigned, partitions = list(range(N_BITS)), []
    for n_remaining in range(n_partitions, 0, -1):
        partition: list[int] = []
        for _ in range(len(unassigned) // n_remaining):
            partition.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, partition or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(partition)
    return partitions


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions and the Hamming distance distribution of each of its slices.

    For each slice, shares[d, value] is the fraction of all codes that differ from that value in d bits.
    """

    bits: list[int]
    shares: list[np.ndarray]

    @classmethod
    def from_histograms(
        cls, bits: list[int], histograms: np.ndarray, distance: int
    ) -> BitPartition:
        """Build a partition from the value histogram of each slice."""
        shares = []
        for slice_bits, histogram in zip(_split_into_slices(bits), histograms):
            values = np.arange(1 << len(slice_bits))
            flip_masks = [
                np.array(
                    _build_flip_masks(range(len(slice_bits)), range(d, d + 1)), int
                )
                for d in range(distance + 1)
            ]
            counts = np.stack(
                [histogram[values ^ masks[:, None]].sum(axis=0) for masks in flip_masks]
            )
            shares.append(counts / max(histogram.sum(), 1))
        return cls(bits, shares)

    def costs(self, bit_matrix: np.ndarray, n_codes: int) -> np.ndarray:
        """Return probes plus estimated candidates per threshold (from -1) and code, assuming independent slices."""
        n_distances = len(self.shares[0])
        counts = np.zeros((n_distances, len(bit_matrix)))
        counts[0] = n_codes
        for slice_bits, shares in zip(_split_into_slices(self.bits), self.shares):
            distance_probs = shares[:, _slice_values(bit_matrix, slice_bits)]
            counts = np.stack(
                [
                    (counts[: d + 1] * distance_probs[d::-1]).sum(axis=0)
                    for d in range(n_distances)
                ]
            )
        n_probes = np.array(
            [
                [_count_probes(len(self.bits), threshold)]
                for threshold in range(n_distances)
            ]
        )
        return np.vstack([np.zeros(len(bit_matrix)), n_probes + counts.cumsum(axis=0)])


def fit_partitions(
    codes: DataFrame, n_codes: int, distance: int, n_partitions: int
) -> list[BitPartition]:
    """Fit the bit partitions and their statistics in two passes over all codes, each with a fixed-size accumulator."""

    def count_bit_pairs(cooccurrences: np.ndarray, batch: pa.RecordBatch) -> None:
        bit_matrix = _to_bit_matrix(batch["code"].to_numpy()).astype(float)
        cooccurrences += (bit_matrix.T @ bit_matrix).astype(np.int64)

    joint_probs = aggregate_counts(codes, count_bit_pairs, (N_BITS, N_BITS)) / max(
        n_codes, 1
    )
    bit_groups = group_correlated_bits(
        joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal()),
        n_partitions,
    )

    def count_slice_values(histograms: np.ndarray, batch: pa.RecordBatch) -> None:
        bit_matrix = _to_bit_matrix(batch["code"].to_numpy())
        for bits, slice_histograms in zip(bit_groups, histograms):
            for slice_bits, histogram in zip(
                _split_into_slices(bits), slice_histograms
            ):
                histogram += np.bincount(
                    _slice_values(bit_matrix, slice_bits), minlength=len(histogram)
                )

    histograms = aggregate_counts(
        codes,
        count_slice_values,
        (n_partitions, ceil(N_BITS / SLICE_BITS), 1 << SLICE_BITS),
    )
    return [
        BitPartition.from_histograms(bits, counts, distance)
        for bits, counts in zip(bit_groups, histograms)
    ]


def _build_probes(
    codes: DataFrame, n_codes: int, partitions: Sequence[BitPartition]
) -> DataFrame:
    """Return one row for each partition (``part``) and ``bucket`` that a ``code`` must probe."""

    def generate_probes(batches: Batches) -> Batches:
        for batch in batches:
            batch_codes = batch["code"].to_numpy()
            bit_matrix = _to_bit_matrix(batch_codes)
            thresholds, _ = allocate_thresholds(
                np.stack([p.costs(bit_matrix, n_codes) for p in partitions])
            )
            for part, partition in enumerate(partitions):
                for threshold in np.unique(thresholds[part]).tolist():
                    queries = batch_codes[thresholds[part] == threshold]
                    for mask in _build_flip_masks(partition.bits, range(threshold + 1)):
                        columns = [
                            queries,
                            np.full(len(queries), part, np.int32),
                            (queries ^ mask) & _build_bitmask(partition.bits),
                        ]
                        yield pa.record_batch(columns, names=["code", "part", "bucket"])

    return codes.mapInArrow(generate_probes, "code BIGINT, part INT, bucket BIGINT")


def _find_edges_via_midpoints(codes: DataFrame, distance: int) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``distance``, in constant rows per code.

    Any such pair has a midpoint within half the distance (rounded up) of both codes. Every code around a midpoint is
    within ``distance`` of one that lies within the rounded-down half, so each is linked to that representative
    instead of pairwise.
    """
    flip_masks = constant_array(
        _build_flip_masks(range(N_BITS), range(distance - distance // 2 + 1)), "bigint"
    )
    exploded = codes.select("code", F.explode(flip_masks).alias("flip"))
    midpoint_window = Window.partitionBy(F.col("code").bitwiseXOR(F.col("flip")))
    representative = F.min(
        F.when(F.bit_count("flip") <= distance // 2, F.col("code"))
    ).over(midpoint_window)
    return exploded.select(representative.alias("a"), F.col("code").alias("b")).filter(
        "a != b"
    )


def find_hamming_edges(
    codes: DataFrame,
    distance: int,
    *,
    max_bucket: int = 64,
    n_partitions: int | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) with exactly the same connected components as all pairs within ``distance`` bits.

    ``codes`` must have distinct, non-null ``code`` values and is scanned several times. Candidates are verified on all
    64 bits. A hot bucket with more than ``max_bucket`` codes, such as a large cluster of near-duplicates, would yield
    quadratically many candidates; codes that belong to it or probe it are linked through midpoints instead, which is
    also exact.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {MAX_DISTANCE}")
    codes = codes.select("code")
    n_codes = codes.count()
    partitions = fit_partitions(
        codes,
        n_codes,
        distance,
        n_partitions or choose_partition_count(n_codes, distance),
    )

    join_keys = ["part", "bucket"]
    buckets = F.array(
        *(
            F.col("code").bitwiseAND(_build_bitmask(partition.bits))
            for partition in partitions
        )
    )
    index = codes.select("code", F.posexplode(buckets).alias(*join_keys))
    probes = materialize(_build_probes(codes, n_codes, partitions), "probes")
    hot_buckets = materialize(
        index.groupBy(join_keys)
        .count()
        .filter(F.col("count") > max_bucket)
        .drop("count"),
        "crowded",
    )

    verified_pairs = (
        probes.join(hot_buckets, join_keys, "left_anti")
        .withColumnRenamed("code", "a")
        .join(
            index.join(hot_buckets, join_keys, "left_anti").withColumnRenamed(
                "code", "b"
            ),
            join_keys,
        )
        .filter(f"a < b AND bit_count(a ^ b) <= {distance}")
    )
    hot_bucket_codes = (
        index.unionByName(probes)
        .join(hot_buckets, join_keys, "left_semi")
        .select("code")
        .distinct()
    )
    return (
        verified_pairs.select("a", "b")
        .union(_find_edges_via_midpoints(hot_bucket_codes, distance))
        .distinct()
    )
