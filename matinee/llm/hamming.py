"""Hamming-distance self-join of 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and give each a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Two fingerprints within the distance are then within the threshold in at least one partition.
Any such allocation is correct, so each fingerprint uses the one with the lowest estimated cost.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.corpus import stored

FINGERPRINT_BITS = 64
BUCKET_LIMIT = 32
_SLICE_BITS = 11


def _to_bit_matrix(fingerprints: pa.Array) -> np.ndarray:
    return np.unpackbits(
        fingerprints.to_numpy().view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _extract_codes(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack the bits at the given positions into one integer code per row."""
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _enumerate_flip_masks(width: int, min_flips: int, max_flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with ``min_flips`` to ``max_flips`` bits set, inclusive."""
    bit_sets = (
        bits
        for num_flips in range(min_flips, max_flips + 1)
        for bits in combinations(range(width), num_flips)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _summed(fingerprints: DataFrame, count_fn, size: int) -> np.ndarray:
    """Apply ``count_fn`` to the bit matrix of each batch and sum the resulting count vectors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (count_fn(_to_bit_matrix(batch["fingerprint"])) for batch in batches),
            np.zeros(size),
        )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "n": sums[sums != 0]})

    totals = (
        fingerprints.mapInArrow(sum_partition, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["cell"].to_numpy(), totals["n"].to_numpy(), size)


def _compute_bit_correlations(fingerprints: DataFrame, count: int) -> np.ndarray:
    def count_cooccurrences(bits: np.ndarray) -> np.ndarray:
        return (bits.T.astype(float) @ bits).ravel()

    joint_probs = (
        _summed(
            fingerprints, count_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS
        ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
        / count
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev)


def group_bits(correlations: np.ndarray, num_partitions: int) -> list[np.ndarray]:
    """Split the bits into partitions of nearly equal width, greedily adding the most correlated unassigned bit.

    This concentrates skew in a few partitions, where a low threshold can avoid it.
    """
    abs_correlations = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in map(len, np.array_split(np.arange(FINGERPRINT_BITS), num_partitions)):
        group = [
            unassigned.pop(
                abs_correlations[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(np.array(group))
    return groups


class CostEstimator:
    """Estimates probes plus candidates per threshold from exact histograms of each partition's bit slices.

    The slices of a partition are assumed to be independent. Their histograms have a fixed size.
    """

    def __init__(
        self,
        fingerprints: DataFrame,
        count: int,
        groups: list[np.ndarray],
        distance: int,
    ):
        self._count, self._distance = count, distance
        self._slices = [
            np.array_split(group, -(-len(group) // _SLICE_BITS)) for group in groups
        ]
        self._probes = [
            np.cumsum(
                [
                    len(_enumerate_flip_masks(len(group), d, d))
                    for d in range(distance + 1)
                ]
            )
            for group in groups
        ]
        slices = [
            bit_slice for group_slices in self._slices for bit_slice in group_slices
        ]
        codes = np.arange(1 << _SLICE_BITS)

        def compute_histograms(bits: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    np.bincount(_extract_codes(bits, bit_slice), minlength=len(codes))
                    for bit_slice in slices
                ]
            )

        slice_freqs = (
            _summed(fingerprints, compute_histograms, len(slices) * len(codes)).reshape(
                len(slices), -1
            )
            / count
        )
        neighbours_by_distance = [
            codes[:, None] ^ _enumerate_flip_masks(_SLICE_BITS, d, d)
            for d in range(distance + 1)
        ]
        self._share_at_distance = {
            bit_slice[0]: np.array(
                [freqs[neighbours].sum(axis=1) for neighbours in neighbours_by_distance]
            )
            for bit_slice, freqs in zip(slices, slice_freqs)
        }

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Return estimated costs indexed by partition, threshold + 1 and fingerprint."""

        def convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.array(
                [(left[: d + 1] * right[d::-1]).sum(axis=0) for d in range(len(left))]
            )

        costs = np.zeros((len(self._slices), self._distance + 2, len(bits)))
        for cost, group_slices, probe_counts in zip(costs, self._slices, self._probes):
            distance_probs = reduce(
                convolve,
                (
                    self._share_at_distance[bit_slice[0]][
                        :, _extract_codes(bits, bit_slice)
                    ]
                    for bit_slice in group_slices
                ),
            )
            cost[1:] = probe_counts[:, None] + self._count * distance_probs.cumsum(
                axis=0
            )
        return costs


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds by partition and fingerprint, given costs from ``CostEstimator``.

    Thresholds start at -1, and a budget of exactly ``distance + 1`` increments is allocated among them. Dynamic
    programming over the partitions tracks the minimum cost for each amount of budget used.
    """
    num_partitions, num_thresholds, num_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        costs_by_budget = [
            cost[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_thresholds)
        ]
        min_costs = np.array([candidates.min(axis=0) for candidates in costs_by_budget])
        backpointers.append(
            np.array([candidates.argmin(axis=0) for candidates in costs_by_budget])
        )
    allocation = np.zeros((num_partitions, num_fingerprints), np.int64)
    allocation[0] = num_thresholds - 1
    for partition in range(num_partitions - 1, 0, -1):
        allocation[partition] = backpointers[partition - 1][
            allocation[0], np.arange(num_fingerprints)
        ]
        allocation[0] -= allocation[partition]
    return allocation - 1


def _plan_probes(
    fingerprints: DataFrame, groups: list[np.ndarray], estimator: CostEstimator
) -> DataFrame:
    """Return one row per fingerprint and bit partition, with its code and threshold."""

    def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _to_bit_matrix(batch["fingerprint"])
            for part, thresholds in enumerate(
                allocate_thresholds(estimator.costs(bits))
            ):
                bucket_columns = {
                    "part": np.full(len(batch), part),
                    "code": _extract_codes(bits, groups[part]),
                }
                yield pa.record_batch(
                    {
                        "fingerprint": batch["fingerprint"],
                        **bucket_columns,
                        "threshold": thresholds,
                    }
                )

    return stored(
        fingerprints.mapInArrow(
            plan_batches, "fingerprint long, part long, code long, threshold long"
        )
    )


def _flip_masks_literal(width: int, max_flips: int):
    """Return the masks from ``_enumerate_flip_masks`` as an array literal."""
    return F.split(
        F.lit(",".join(map(str, _enumerate_flip_masks(width, 0, max_flips)))), ","
    ).cast("array<long>")


def _probes(
    probe_plan: DataFrame, groups: list[np.ndarray], distance: int
) -> DataFrame:
    """Explode each fingerprint into one row per code within its threshold."""
    masks = F.coalesce(
        *(
            F.when(
                (F.col("part") == part) & (F.col("threshold") == threshold),
                _flip_masks_literal(len(group), threshold),
            )
            for part, group in enumerate(groups)
            for threshold in range(distance + 1)
        )
    )
    exploded = probe_plan.select(
        "fingerprint", "part", "code", F.explode(masks).alias("mask")
    )
    return exploded.selectExpr("fingerprint", "part", "code ^ mask AS code")


def _find_links_via_midpoints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return links with the same connected components as all matching pairs, at a fixed cost per fingerprint.

    Two fingerprints match if some midpoint lies within half the distance of both, rounded down for one and up for
    the other. All fingerprints around a midpoint are linked to the smallest one within the rounded-down radius.
    """
    expanded = fingerprints.select(
        "fingerprint",
        F.explode(
            _flip_masks_literal(FINGERPRINT_BITS, distance - distance // 2)
        ).alias("mask"),
    )
    expanded = expanded.withColumn(
        "point", F.col("fingerprint").bitwiseXOR(F.col("mask"))
    )
    inner_fingerprint = F.when(
        F.bit_count("mask") <= distance // 2, F.col("fingerprint")
    )
    midpoints = expanded.groupBy("point").agg(
        F.min(inner_fingerprint).alias("a"),
        F.collect_list("fingerprint").alias("around"),
    )
    return (
        midpoints.filter(F.size("around") > 1)
        .select("a", F.explode("around").alias("b"))
        .filter("a != b")
    )


def find_hamming_links(
    fingerprints: DataFrame,
    distance: int,
    num_partitions: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return links ``(a, b)`` within ``distance`` that give the same connected components as all such pairs.

    Distinct fingerprints are indexed by their code in each bit partition. A probe fetches one bucket, whose members
    are then verified. A bucket larger than ``bucket_limit`` is a dense cluster with a quadratic number of pairs, so
    its members and the fingerprints that probe it are linked through midpoints instead. Neither that limit nor
    ``num_partitions`` affects the components. Two partitions keep false-positive candidates rare up to about 10^10
    fingerprints.
    """
    if distance < 0 or not 1 <= num_partitions <= FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must not be negative, and there are 1 to {FINGERPRINT_BITS} partitions."
        )
    fingerprints = fingerprints.select("fingerprint")
    count = max(fingerprints.count(), 1)
    groups = group_bits(_compute_bit_correlations(fingerprints, count), num_partitions)
    probe_plan = _plan_probes(
        fingerprints, groups, CostEstimator(fingerprints, count, groups, distance)
    )
    bucket_keys = ["part", "code"]
    oversized_buckets = stored(
        probe_plan.groupBy(*bucket_keys)
        .count()
        .filter(F.col("count") > bucket_limit)
        .select(*bucket_keys)
    )
    index = (
        probe_plan.join(oversized_buckets, bucket_keys, "left_anti")
        .groupBy(*bucket_keys)
        .agg(F.collect_list("fingerprint").alias("members"))
        .unionByName(oversized_buckets, allowMissingColumns=True)
    )
    fingerprint = F.col("fingerprint")
    verified = F.filter(
        "members",
        lambda candidate: (candidate < fingerprint)
        & (F.bit_count(candidate.bitwiseXOR(fingerprint)) <= distance),
    )
    hits = _probes(probe_plan, groups, distance).join(
        index.hint("shuffle_hash"), bucket_keys
    )
    hits = stored(
        hits.select(fingerprint, verified.alias("close")).filter(
            "close IS NULL OR size(close) > 0"
        )
    )
    dense_fingerprints = (
        hits.filter("close IS NULL")
        .select(fingerprint)
        .union(probe_plan.join(oversized_buckets, bucket_keys).select(fingerprint))
        .distinct()
    )
    return hits.select(fingerprint.alias("a"), F.explode("close").alias("b")).union(
        _find_links_via_midpoints(dense_fingerprints, distance)
    )
