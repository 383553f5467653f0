"""Hamming distance self-join on 64-bit fingerprints, using the generalised pigeonhole principle.

Based on Qin et al., "GPH: similarity search in Hamming space" (2018). The bits are split into
partitions, each with a threshold of at least -1. If the sum of (threshold + 1) exceeds the maximum
distance, any two fingerprints within that distance are within the threshold in some partition.
Thresholds are chosen per fingerprint to minimise estimated cost, so partitions where its value is
frequent can be skipped. The estimates only affect performance: there are no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
    xxhash64,
)

from starcart.functions.columns import sum_or_zero
from starcart.llm.arrays import to_numpy, lengths_to_offsets, sum_counters
from starcart.llm.corpus import compute_group_count, hash_group
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize, materialize_observed

BITS = 64
# Approximate cost of shuffling one probe, measured in fingerprint comparisons.
_PROBE_COST = 200
# Maximum number of bits per exact histogram, which bounds the size of the statistics.
_COUNTED_BITS = 16
_ROWS_PER_TASK = 500_000


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _project_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _probe_count(width: int, threshold: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(threshold + 1))


def choose_part_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniformly distributed fingerprints.

    Fewer, wider partitions need more probes but keep buckets small on a large corpus.
    """

    def estimate_cost(parts: int) -> float:
        width = BITS // parts
        allocations = map(len, np.array_split(range(max_distance + 1), parts))
        num_probes = sum(
            _probe_count(width, allocation - 1) for allocation in allocations
        )
        return num_probes * (_PROBE_COST + num_fingerprints / 2**width)

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def group_bits(cooccurrence: np.ndarray, total: int, parts: int) -> list[np.ndarray]:
    """Greedily group correlated bit positions into evenly sized partitions.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits set. Concentrating the skew in a
    few partitions keeps the others selective.
    """
    joint_probs = cooccurrence / max(total, 1)
    bit_probs = np.diag(joint_probs)
    std_product = np.sqrt(
        np.outer(bit_probs * (1 - bit_probs), bit_probs * (1 - bit_probs))
    )
    covariance = np.abs(joint_probs - np.outer(bit_probs, bit_probs))
    corr = np.divide(
        covariance, std_product, out=np.ones_like(joint_probs), where=std_product > 0
    )

    unused, groups = list(range(BITS)), []
    for width in map(len, np.array_split(range(BITS), parts)):
        group = []
        while len(group) < width:
            group.append(
                unused.pop(corr[np.ix_(unused, group or unused)].sum(axis=1).argmax())
            )
        groups.append(np.array(group))
    return groups


def _counts_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Count the histogram's observations at each exact Hamming distance from each value."""
    counts = np.zeros((max_distance + 1, len(histogram)), np.float32)
    counts[0] = histogram
    values = np.arange(len(histogram))
    for bit in range(len(histogram).bit_length() - 1):
        counts[1:] += counts[:-1, values ^ (1 << bit)]
    return counts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost thresholds with full recall, per fingerprint and bit partition.

    ``costs[part, threshold + 1, fingerprint]`` covers thresholds from -1 to the maximum distance.
    Dynamic programming adds one partition at a time, tracking the best allocation of each budget.
    """
    parts, num_budgets, size = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_budgets)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    allocations = np.empty((size, parts), int)
    remaining = np.full(size, num_budgets - 1)
    for part in range(parts - 1, 0, -1):
        allocations[:, part] = choices[part - 1][remaining, np.arange(size)]
        remaining -= allocations[:, part]
    allocations[:, 0] = remaining
    return allocations - 1


@dataclass(frozen=True)
class _BitPartition:
    """A group of bit positions, split into runs short enough for exact counts by distance."""

    runs: list[np.ndarray]
    counts: list[np.ndarray]
    total: int

    @property
    def positions(self) -> np.ndarray:
        return np.concatenate(self.runs)

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the cost of each threshold from -1 upwards, assuming independent runs."""
        hits, *other_runs = [
            counts[:, _project_bits(bits, run)]
            for run, counts in zip(self.runs, self.counts)
        ]
        distances = range(len(hits))
        for run_hits in other_runs:
            hits = np.array(
                [(hits[: d + 1] * run_hits[d::-1]).sum(axis=0) for d in distances]
            )
            hits /= self.total
        num_probes = np.array(
            [[_probe_count(len(self.positions), d)] for d in distances], float
        )
        return np.vstack(
            [np.zeros(len(bits)), hits.cumsum(axis=0) + _PROBE_COST * num_probes]
        )

    def flips(self, num_flips: int) -> np.ndarray:
        """Return all XOR masks that flip exactly ``num_flips`` bits of a projected value."""
        bit_subsets = combinations(range(len(self.positions)), num_flips)
        return np.array(
            [sum(1 << bit for bit in subset) for subset in bit_subsets], np.int64
        )


def _build_bit_partitions(
    fingerprints: DataFrame, max_distance: int, parts: int | None
) -> list[_BitPartition]:
    """Partition the bits and compute their value histograms in two passes over the fingerprints."""

    def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
        bits = unpack_bits(to_numpy(batch[0])).astype(np.float64)
        return np.append(bits.T @ bits, len(bits)).astype(np.int64)

    counters = sum_counters(fingerprints, count_bit_pairs, BITS * BITS + 1)
    cooccurrence = counters[:-1].reshape(BITS, BITS)
    total = int(counters[-1])
    groups = group_bits(
        cooccurrence, total, parts or choose_part_count(total, max_distance)
    )
    part_runs = [
        np.array_split(group, math.ceil(len(group) / _COUNTED_BITS)) for group in groups
    ]
    all_runs = [run for runs in part_runs for run in runs]
    offsets = lengths_to_offsets([1 << len(run) for run in all_runs])

    def count_values(batch: pa.RecordBatch) -> np.ndarray:
        bits = unpack_bits(to_numpy(batch[0]))
        indices = [
            offset + _project_bits(bits, run) for offset, run in zip(offsets, all_runs)
        ]
        return np.bincount(np.concatenate(indices), minlength=offsets[-1])

    histograms = iter(
        np.split(sum_counters(fingerprints, count_values, offsets[-1]), offsets[1:-1])
    )
    return [
        _BitPartition(
            runs,
            [_counts_by_distance(next(histograms), max_distance) for _ in runs],
            total,
        )
        for runs in part_runs
    ]


def _build_bucket_entries(
    fingerprints: DataFrame, parts: list[_BitPartition]
) -> DataFrame:
    """Emit each fingerprint's index and probe entries per bit partition, keyed by ``bucket``."""

    def make_entries(
        buckets: np.ndarray, values: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        flags = np.full(len(values), is_probe)
        return pa.record_batch(
            {"bucket": buckets, "fingerprint": values, "is_probe": flags}
        )

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_numpy(batch[0])
            bits = unpack_bits(values)
            thresholds = allocate_thresholds(
                np.array([part.costs(bits) for part in parts])
            )
            for part_index, part in enumerate(parts):
                buckets = _project_bits(bits, part.positions) | (
                    part_index << BITS // 2
                )
                yield make_entries(buckets, values, is_probe=False)
                for num_flips in range(thresholds[:, part_index].max(initial=-1) + 1):
                    probing = thresholds[:, part_index] >= num_flips
                    for mask in part.flips(num_flips):
                        yield make_entries(
                            buckets[probing] ^ mask, values[probing], is_probe=True
                        )

    return fingerprints.mapInArrow(
        generate_entries, "bucket long, fingerprint long, is_probe boolean"
    )


def _tile_skewed_buckets(entries: DataFrame, tile_size: int) -> DataFrame:
    """Salt skewed buckets into a grid so each probe/index pair lands in exactly one ``tile``."""
    bucket_sizes, metrics = materialize_observed(
        entries.groupBy("bucket").agg(
            count_if("is_probe").alias("probes"),
            count_if(~col("is_probe")).alias("filed"),
        ),
        entries=sum_or_zero(expr("probes + filed")),
    )
    grid_sizes = materialize(
        bucket_sizes.filter(greatest("probes", "filed") > tile_size).select(
            "bucket",
            *[ceil(col(side) / tile_size).alias(side) for side in ("probes", "filed")],
        )
    )
    num_rows = greatest("probes", lit(1))
    num_columns = greatest("filed", lit(1))
    is_probe = col("is_probe")
    replica_id = col("other")
    row = when(is_probe, hash_group(num_rows, "fingerprint")).otherwise(replica_id)
    column = when(is_probe, replica_id).otherwise(
        hash_group(num_columns, "fingerprint")
    )
    num_tasks = compute_group_count(
        entries.sparkSession, metrics["entries"], _ROWS_PER_TASK
    )
    replica_ids = sequence(lit(0), when(is_probe, num_columns).otherwise(num_rows) - 1)
    return (
        lookup_join(entries, grid_sizes, "bucket")
        .withColumn("other", explode(replica_ids))
        .select(
            xxhash64("bucket", row, column).alias("tile"), "fingerprint", "is_probe"
        )
        .withColumn("task", hash_group(num_tasks, "tile"))
    )


def spanning_links(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each node to its component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _verify_candidates(entries: pa.Table, max_distance: int) -> pa.Table:
    """Compare probes with indexed fingerprints per tile and return edges spanning the matches."""
    entries = entries.sort_by("tile")
    tiles, values, is_probe = (
        to_numpy(entries[n]) for n in ("tile", "fingerprint", "is_probe")
    )
    common_tiles = np.intersect1d(tiles[is_probe], tiles[~is_probe])

    def split_by_tile(mask: np.ndarray) -> Iterator[np.ndarray]:
        selected_tiles = tiles[mask]
        selected_values = values[mask]
        bounds = [
            np.searchsorted(selected_tiles, common_tiles, side)
            for side in ("left", "right")
        ]
        return (selected_values[start:stop] for start, stop in zip(*bounds))

    tile_edges = [np.empty((2, 0), np.int64)]
    for probes, indexed in zip(split_by_tile(is_probe), split_by_tile(~is_probe)):
        distances = np.bitwise_count((probes[:, None] ^ indexed).view(np.uint64))
        rows, columns = np.nonzero(distances <= max_distance)
        edges = np.array([probes[rows], indexed[columns]])
        tile_edges.append(
            spanning_links(edges) if len(rows) > len(probes) + len(indexed) else edges
        )
    return pa.table(list(spanning_links(np.hstack(tile_edges))), names=["a", "b"])


def find_hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    parts: int | None = None,
    tile_size: int = 1024,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full match graph.

    A cluster of near duplicates yields about one edge per member and tile, not one per pair.

    Args:
        fingerprints: a single column of distinct, non-null longs. It is scanned four times.
        max_distance: maximum Hamming distance between matching fingerprints.
        parts: number of bit partitions; defaults to the lowest-cost number for the input size.
        tile_size: approximate number of fingerprints on each side of a comparison tile.
    """
    if not (0 <= max_distance < BITS and 2 <= (parts or 2) <= BITS):
        raise ValueError(f"the distance must be below {BITS}, with 2 to {BITS} parts")
    entries = _build_bucket_entries(
        fingerprints, _build_bit_partitions(fingerprints, max_distance, parts)
    )
    by_task = _tile_skewed_buckets(entries, tile_size).groupBy("task")
    return by_task.applyInArrow(
        lambda tiles: _verify_candidates(tiles, max_distance), "a long, b long"
    )
