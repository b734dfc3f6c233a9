"""Hamming-distance linking of 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, so that the thresholds
sum to ``distance - m + 1``. Two fingerprints within ``distance`` are then within the threshold on
at least one partition (Qin et al., 2018). Correlated bits are grouped into the same partition, and
thresholds are chosen per fingerprint to minimise the expected number of candidates: partitions
where its key is frequent are skipped, and the others are probed with a larger radius.

The estimates affect only performance. Every link is found regardless of their accuracy.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from trainyard.llm.components import union_pairs
from trainyard.llm.texts import map_group_blocks
from trainyard.operators.joins import join_lookup
from trainyard.operators.sums import sum_partitions
from trainyard.scratch import materialize
from trainyard.tasks import map_batches

FINGERPRINT_BITS = 64
SLICE_ROWS = 1024

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100.0

# Candidate counts are estimated from one histogram per *field* (up to 16 bits of a partition).
_FIELD_BITS = 16
_BLOCK_ROWS = 1 << 15
_ROW_SCHEMA = "bucket long, fingerprint long, indexed boolean, probing boolean"


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions, with statistics for estimating candidate counts.

    For each field, ``shells[distance, value]`` is the fraction of all fingerprints at exactly that
    Hamming distance from the value.
    """

    bits: Sequence[int]
    shells: Sequence[np.ndarray]

    def candidate_shares(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the selectivity per radius and fingerprint, assuming independent fields."""
        fields = zip(self.shells, _fields(self.bits))
        distributions = (
            shells[:, _bucket_keys(bits, field)] for shells, field in fields
        )
        return np.cumsum(functools.reduce(_convolve, distributions), axis=0)


def link_similar_fingerprints(
    fingerprints: DataFrame,
    distance: int = 3,
    partitions: int | None = None,
    probe_cost: float = PROBE_COST,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return ``left``/``right`` edges that connect fingerprints within Hamming ``distance``.

    ``fingerprints`` must be materialized, with distinct values in its ``fingerprint`` column. Each
    task returns a spanning forest of its verified links rather than all pairs, which preserves the
    connected components. The default number of bit ``partitions`` depends on the row count. The
    probes and index entries of a skewed bucket are split into slices of about ``slice_rows`` rows,
    and each pair of slices is verified independently.
    """
    if (
        not 0 <= distance < FINGERPRINT_BITS
        or not 2 <= (partitions or 2) <= FINGERPRINT_BITS
    ):
        raise ValueError(
            f"distance must lie from 0 to {FINGERPRINT_BITS - 1}, and partitions from 2 to {FINGERPRINT_BITS}"
        )
    values = fingerprints.select("fingerprint")
    count, correlation = _bit_correlation(values)
    groups = group_correlated_bits(
        correlation, partitions or choose_partition_count(count, distance, probe_cost)
    )
    # Safe to broadcast: a few histograms of at most 2^16 bins, regardless of the row count.
    plan = values.sparkSession.sparkContext.broadcast(
        _compute_partition_stats(values, groups, count, distance)
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _bucket_rows(
                batch[0].to_numpy(), plan.value, count, distance, probe_cost
            )

    rows = materialize(map_batches(values, assign_buckets, _ROW_SCHEMA))
    verify = functools.partial(_verify_candidates, distance=distance)
    tiles = _tile_buckets(rows, slice_rows)
    return map_group_blocks(tiles, "tile", verify, "left long, right long", _BLOCK_ROWS)


def choose_partition_count(
    count: int, distance: int, probe_cost: float = PROBE_COST
) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but keep buckets small on very large tables.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        radii = [
            len(chunk) - 1
            for chunk in np.array_split(range(distance + 1), num_partitions)
        ]
        return sum(_hamming_ball_size(width, radius) for radius in radii) * (
            probe_cost + count / 2**width
        )

    return min(range(2, max(distance, 1) + 2), key=estimate_cost)


def group_correlated_bits(
    correlation: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Build each partition greedily, adding the bit most correlated with its current bits."""
    affinity = np.abs(correlation) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in map(len, np.array_split(range(FINGERPRINT_BITS), num_partitions)):
        group = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per partition and fingerprint by dynamic programming.

    ``costs[partition, threshold + 1, fingerprint]`` covers the thresholds from -1 to the distance.
    Each partition uses ``threshold + 1`` units, and the units must sum to ``distance + 1``.
    """
    num_partitions, num_thresholds, count = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = [
            min_costs[units::-1] + cost[: units + 1] for units in range(num_thresholds)
        ]
        choices.append(np.array([total.argmin(axis=0) for total in totals]))
        min_costs = np.array([total.min(axis=0) for total in totals])
    units = np.zeros((num_partitions, count), np.int64)
    units[0] = num_thresholds - 1
    for partition in reversed(range(1, num_partitions)):
        units[partition] = choices[partition - 1][units[0], np.arange(count)]
        units[0] -= units[partition]
    return units - 1


def _bit_correlation(values: DataFrame) -> tuple[int, np.ndarray]:
    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            bits = np.column_stack(
                [_unpack_bits(batch[0].to_numpy()), np.ones(len(batch))]
            )
            yield bits.T @ bits

    sums = sum_partitions(
        values, compute_gram_matrices, (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
    )
    count = int(sums[-1, -1])
    means = sums / max(count, 1)
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return count, covariance / np.outer(stddev, stddev)


def _compute_partition_stats(
    values: DataFrame, groups: Sequence[Sequence[int]], count: int, distance: int
) -> list[BitPartition]:
    """Build a ``BitPartition`` for each group from histograms of its field values."""
    fields = [field for group in groups for field in _fields(group)]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(fields), 1 << _FIELD_BITS), np.int64)
        for batch in batches:
            bits = _unpack_bits(batch[0].to_numpy())
            for row, field in zip(counts, fields):
                np.add.at(row, _bucket_keys(bits, field), 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

    partial_counts = map_batches(values, build_histograms, "cell long, count long")
    cells, counts = partial_counts.groupBy("cell").sum("count").toArrow().columns
    fractions = np.zeros((len(fields), 1 << _FIELD_BITS), np.float32)
    fractions.ravel()[cells.to_numpy()] = counts.to_numpy() / max(count, 1)
    shells = (
        _sum_by_distance(row[: 1 << len(field)], distance)
        for row, field in zip(fractions, fields)
    )
    return [
        BitPartition(group, [next(shells) for _ in _fields(group)]) for group in groups
    ]


def _sum_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    """For each distance and value, sum the bins at exactly that Hamming distance from the value."""
    shells = np.zeros((distance + 1, len(histogram)), histogram.dtype)
    shells[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        shells[1:] += shells[:-1, np.arange(len(histogram)) ^ 1 << bit]
    return shells


def _bucket_rows(
    values: np.ndarray,
    plan: Sequence[BitPartition],
    count: int,
    distance: int,
    probe_cost: float,
) -> Iterator[pa.RecordBatch]:
    """Index each fingerprint in every partition, and emit probes for keys within its thresholds."""
    bits = _unpack_bits(values)
    costs = np.zeros((len(plan), distance + 2, len(values)))
    for cost, partition in zip(costs, plan):
        probe_counts = np.array(
            [
                _hamming_ball_size(len(partition.bits), radius)
                for radius in range(distance + 1)
            ]
        )
        cost[1:] = (
            partition.candidate_shares(bits) * count
            + probe_cost * probe_counts[:, None]
        )
    for index, (partition, thresholds) in enumerate(
        zip(plan, allocate_thresholds(costs))
    ):
        buckets = _bucket_keys(bits, partition.bits) | index << FINGERPRINT_BITS // 2
        yield _rows(buckets, values, indexed=True, probing=thresholds >= 0)
        for radius in range(1, thresholds.max(initial=0) + 1):
            masks = _flip_masks(len(partition.bits), radius)
            probing = np.flatnonzero(thresholds >= radius)
            for chunk in np.array_split(
                probing, 1 + len(probing) * len(masks) // (1 << 20)
            ):
                probe_keys = (buckets[chunk, None] ^ masks).ravel()
                yield _rows(
                    probe_keys,
                    values[chunk].repeat(len(masks)),
                    indexed=False,
                    probing=True,
                )


def _rows(
    buckets: np.ndarray, values: np.ndarray, **roles: bool | np.ndarray
) -> pa.RecordBatch:
    flags = {name: np.full(len(buckets), flag) for name, flag in roles.items()}
    return pa.record_batch({"bucket": buckets, "fingerprint": values, **flags})


def _tile_buckets(rows: DataFrame, slice_rows: int) -> DataFrame:
    """Split each bucket into a grid of tiles to handle skew.

    Each probe is replicated across one grid row, and each index entry across one grid column. Most
    grids are a single tile. A large bucket with few probes is split without replicating its entries.
    """
    axes = {"lines": "probing", "columns": "indexed"}
    slice_counts = (
        ceil(count_if(role) / slice_rows).alias(axis) for axis, role in axes.items()
    )
    skewed_buckets = (
        rows.groupBy("bucket").agg(*slice_counts).filter(greatest(*axes) > 1)
    )
    height, width = (greatest(axis, lit(1)) for axis in axes)
    grid_row, grid_col = (
        pmod(xxhash64("fingerprint"), count) for count in (height, width)
    )
    probe_cells = when(
        col("probing"), sequence(grid_row * width, (grid_row + 1) * width - 1)
    )
    index_cells = when(col("indexed"), sequence(grid_col, height * width - 1, width))
    cells = array_union(probe_cells.otherwise(array()), index_cells.otherwise(array()))
    replicated = join_lookup(rows, skewed_buckets, ["bucket"]).withColumn(
        "cell", explode(cells)
    )
    return replicated.select(
        xxhash64("bucket", "cell").alias("tile"),
        "fingerprint",
        (col("indexed") & (col("cell") % width == grid_col)).alias("indexed"),
        (col("probing") & (floor(col("cell") / width) == grid_row)).alias("probing"),
    )


def _verify_candidates(block: pa.Table, distance: int) -> pa.RecordBatch:
    """Compare each probe with its tile's indexed rows, and return a spanning forest of matches."""
    tiles = block["tile"].to_numpy()
    values = block["fingerprint"].to_numpy()
    unique_values, nodes = np.unique(values, return_inverse=True)
    roots = np.arange(len(unique_values))
    indexed, probing = (
        np.flatnonzero(block[role].to_numpy()) for role in ("indexed", "probing")
    )
    starts = np.searchsorted(tiles[indexed], tiles[probing], "left")
    sizes = np.searchsorted(tiles[indexed], tiles[probing], "right") - starts
    cumulative_sizes = np.cumsum(sizes)
    split_points = np.searchsorted(
        cumulative_sizes, np.arange(1 << 20, sizes.sum(), 1 << 20)
    )
    for chunk in np.split(np.arange(len(probing)), split_points):
        offsets = starts[chunk] - (np.cumsum(sizes[chunk]) - sizes[chunk])
        left = probing[chunk].repeat(sizes[chunk])
        right = indexed[np.arange(len(left)) + offsets.repeat(sizes[chunk])]
        is_match = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64)) <= distance
        )
        union_pairs(roots, nodes[left[is_match]], nodes[right[is_match]])
    linked = roots != np.arange(len(unique_values))
    return pa.record_batch(
        {"left": unique_values[linked], "right": unique_values[roots[linked]]}
    )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _bucket_keys(bits: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _fields(group: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(group, math.ceil(len(group) / _FIELD_BITS))


def _convolve(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    totals = range(len(first))
    return np.array(
        [(first[: total + 1] * second[total::-1]).sum(axis=0) for total in totals]
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, flipped) for flipped in range(radius + 1))


@functools.cache
def _flip_masks(width: int, flipped: int) -> np.ndarray:
    masks = itertools.combinations([1 << bit for bit in range(width)], flipped)
    return np.fromiter(map(sum, masks), np.int64)
