"""Exact Hamming distance self-join of 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into partitions, each with a threshold of at least -1. If the sum of (threshold + 1) over all
partitions equals the maximum distance + 1, any two fingerprints within the maximum distance are within the threshold
in at least one partition. Any such allocation is valid, so each fingerprint uses the one with the lowest estimated
candidate cost. It can therefore skip partitions where its value is frequent and probe a larger radius where it is rare.

Statistics are computed over all fingerprints, and their size is independent of the row count.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import Limits
from doorpulse.llm.components import compute_star_edges
from doorpulse.llm.text import ranges, runs
from doorpulse.operators.spread.joins import skew_aware_join

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 64

_FIELD_BITS = 16
_PAIRS_PER_BATCH = 1 << 19
_ROLES = ("probing", "listed")
_ENTRIES_SCHEMA = (
    "bucket long, fingerprint long, node long, listed boolean, probing boolean"
)


def partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost, assuming uniformly distributed bits.

    Larger inputs favour fewer, wider partitions.
    """

    def estimate_cost(count: int) -> float:
        width = BITS // count
        levels = [
            len(range(partition_idx, max_distance + 1, count))
            for partition_idx in range(count)
        ]
        n_probes = sum(
            math.comb(width, distance) for level in levels for distance in range(level)
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(2, min(max(max_distance, 1) + 1, BITS) + 1), key=estimate_cost)


def group_bits(agreement: np.ndarray, count: int) -> list[np.ndarray]:
    """Greedily group correlated bits into ``count`` partitions, so that skew is confined to a few of them."""
    correlation = np.abs(agreement).astype(float)
    unassigned, partitions = list(range(BITS)), []
    for partition_idx in range(count):
        bits = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(bits) < len(range(partition_idx, BITS, count)):
            bits.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, bits)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(bits))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds for a batch of fingerprints by dynamic programming over the bit partitions.

    ``costs`` is indexed as ``[partition, threshold + 1, fingerprint]``, for thresholds from -1 to the maximum distance.
    """
    _, n_levels, n_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining_budget = np.full(n_fingerprints, n_levels - 1)
    levels = []
    for choice in reversed(choices):
        levels.append(choice[remaining_budget, np.arange(n_fingerprints)])
        remaining_budget = remaining_budget - levels[-1]
    return np.array([remaining_budget, *reversed(levels)]) - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the statistics used to estimate their candidate counts.

    Histograms are computed per field of at most 16 bits, and the fields of a partition are assumed independent.
    ``shells[partition][field][distance, value]`` is the fraction of fingerprints at exactly that distance from the value.
    """

    partitions: list[np.ndarray]
    shells: list[list[np.ndarray]]
    n_fingerprints: int
    max_distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        distances = range(self.max_distance + 1)
        costs = np.zeros(
            (len(self.partitions), self.max_distance + 2, len(fingerprints))
        )
        for cost, bits, tables in zip(costs, self.partitions, self.shells):
            pmf, *other_pmfs = (
                table[:, _project_bits(fingerprints, field)]
                for table, field in zip(tables, _split_into_fields(bits))
            )
            for other_pmf in other_pmfs:
                pmf = np.array(
                    [
                        (pmf[: total + 1] * other_pmf[total::-1]).sum(axis=0)
                        for total in distances
                    ]
                )
            n_probes = np.array(
                [[math.comb(len(bits), distance)] for distance in distances], float
            )
            cost[1:] = np.cumsum(
                self.n_fingerprints * pmf + PROBE_COST * n_probes, axis=0
            )
        return allocate_thresholds(costs)

    def entries(
        self, fingerprints: np.ndarray, nodes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield entries that index each fingerprint once per bit partition and probe all buckets within its threshold."""
        for partition_idx, (bits, thresholds) in enumerate(
            zip(self.partitions, self.thresholds(fingerprints))
        ):
            buckets = partition_idx << 32 | _project_bits(fingerprints, bits)
            for distance in range(max(thresholds.max(), 0) + 1):
                flip_masks = [
                    sum(1 << bit for bit in flipped)
                    for flipped in combinations(range(len(bits)), distance)
                ]
                active_rows = np.flatnonzero((thresholds >= distance) | (distance == 0))
                for batch_slice in runs(
                    np.full(len(active_rows), len(flip_masks)), _PAIRS_PER_BATCH
                ):
                    row_idx = np.repeat(active_rows[batch_slice], len(flip_masks))
                    yield pa.record_batch(
                        {
                            "bucket": (
                                buckets[active_rows[batch_slice], None]
                                ^ np.array(flip_masks, np.int64)
                            ).ravel(),
                            "fingerprint": fingerprints[row_idx],
                            "node": nodes[row_idx],
                            "listed": np.full(len(row_idx), distance == 0),
                            "probing": thresholds[row_idx] >= distance,
                        }
                    )


def plan_probes(fingerprints_df: DataFrame, max_distance: int) -> ProbePlan:
    """Build a probe plan from the bit correlations and per-field histograms of the ``fingerprint`` column."""

    def compute_agreement(fingerprints: np.ndarray) -> np.ndarray:
        signs = (fingerprints[:, None] >> np.arange(BITS) & 1) * 2.0 - 1
        return (signs.T @ signs).astype(np.int64).ravel()

    agreement = _sum_batch_counts(
        fingerprints_df, compute_agreement, BITS * BITS
    ).reshape(BITS, BITS)
    n_fingerprints = int(agreement[0, 0])
    partitions = group_bits(agreement, partition_count(n_fingerprints, max_distance))
    fields = [field for bits in partitions for field in _split_into_fields(bits)]
    end_offsets = np.cumsum([1 << len(field) for field in fields])

    def compute_histograms(fingerprints: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_project_bits(fingerprints, bits), minlength=1 << len(bits))
                for bits in fields
            ]
        )

    frequencies = iter(
        np.split(
            _sum_batch_counts(fingerprints_df, compute_histograms, end_offsets[-1])
            / max(n_fingerprints, 1),
            end_offsets[:-1],
        )
    )
    distributions = [
        [
            _compute_distance_distributions(next(frequencies), max_distance)
            for _ in _split_into_fields(bits)
        ]
        for bits in partitions
    ]
    return ProbePlan(partitions, distributions, n_fingerprints, max_distance)


def find_hamming_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints_df`` has one row per distinct ``fingerprint``, with its ``node``. Each task emits a spanning forest
    of its verified pairs rather than the pairs themselves. Skewed buckets are salted into sub-buckets of bounded
    size, and each pair of sub-buckets is compared in a separate group.
    """
    # Broadcast a plain dict: broadcasts pickle classes by reference, and executors may not have this package installed.
    plan_bc = fingerprints_df.sparkSession.sparkContext.broadcast(
        vars(plan_probes(fingerprints_df, max_distance))
    )

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = ProbePlan(**plan_bc.value)
        for batch in batches:
            yield from plan.entries(
                batch["fingerprint"].to_numpy(), batch["node"].to_numpy()
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = np.empty((0, 2), np.int64)
        for batch in batches:
            for pairs in _find_close_pairs(
                batch["probing"], batch["listed"], max_distance
            ):
                edges = compute_star_edges(np.concatenate([edges, pairs]))
                if len(edges) > _PAIRS_PER_BATCH // 8:
                    yield pa.record_batch({"node": edges[:, 0], "other": edges[:, 1]})
                    edges = edges[:0]
        yield pa.record_batch({"node": edges[:, 0], "other": edges[:, 1]})

    entries = fingerprints_df.select("fingerprint", "node").mapInArrow(
        generate_entries, _ENTRIES_SCHEMA
    )
    rows_per_salt = max(Limits.of(fingerprints_df).block_rows // 8, 1)
    skewed_buckets = (
        entries.groupBy("bucket")
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("shares"))
        .filter("shares > 1")
    )
    n_salts = F.coalesce("shares", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), n_salts)
    other_salt = F.col("partner")
    member = F.struct("fingerprint", "node")
    return (
        skew_aware_join(
            entries, skewed_buckets, ["bucket"], "shares", "left", row_bytes=32
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .groupBy("bucket", F.least(salt, other_salt), F.greatest(salt, other_salt))
        .agg(
            F.count("*").alias("size"),
            *(
                F.collect_list(F.when(F.col(role), member)).alias(role)
                for role in _ROLES
            )
        )
        .filter("size > 1")
        .select(*_ROLES)
        .mapInArrow(verify_candidates, "node long, other long")
    )


def _find_close_pairs(
    probing: pa.ListArray, listed: pa.ListArray, max_distance: int
) -> Iterator[np.ndarray]:
    probe_fingerprints, probe_nodes = (
        field.to_numpy() for field in probing.flatten().flatten()
    )
    indexed_fingerprints, indexed_nodes = (
        field.to_numpy() for field in listed.flatten().flatten()
    )
    n_probes, n_indexed = (
        side.value_lengths().to_numpy().astype(np.int64) for side in (probing, listed)
    )
    starts = np.repeat(np.cumsum(n_indexed) - n_indexed, n_probes)
    counts = np.repeat(n_indexed, n_probes)
    for batch_slice in runs(counts, _PAIRS_PER_BATCH):
        probe_idx = np.repeat(
            np.arange(batch_slice.start, batch_slice.stop), counts[batch_slice]
        )
        candidate_idx = ranges(starts[batch_slice], counts[batch_slice])
        distance = np.bitwise_count(
            (probe_fingerprints[probe_idx] ^ indexed_fingerprints[candidate_idx]).view(
                np.uint64
            )
        )
        is_match = (distance > 0) & (distance <= max_distance)
        yield np.column_stack(
            [probe_nodes[probe_idx[is_match]], indexed_nodes[candidate_idx[is_match]]]
        )


def _split_into_fields(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _FIELD_BITS))


def _project_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (fingerprints[:, None] >> bits & 1) @ (1 << np.arange(len(bits)))


def _compute_distance_distributions(
    frequencies: np.ndarray, max_distance: int
) -> np.ndarray:
    distributions = np.zeros((max_distance + 1, len(frequencies)), np.float32)
    distributions[0] = frequencies
    for bit in range(len(frequencies).bit_length() - 1):
        distributions[1:] += distributions[:-1, np.arange(len(frequencies)) ^ 1 << bit]
    return distributions


def _sum_batch_counts(
    fingerprints_df: DataFrame, count: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count`` to each batch of fingerprints and sum the resulting integer arrays of length ``size``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (count(batch[0].to_numpy()) for batch in batches), np.zeros(size, np.int64)
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "amount": total[total != 0]}
        )

    partial_sums = fingerprints_df.select("fingerprint").mapInArrow(
        aggregate_partition, "cell long, amount long"
    )
    sums = partial_sums.groupBy("cell").sum("amount").toArrow()
    total = np.zeros(size, np.int64)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total
