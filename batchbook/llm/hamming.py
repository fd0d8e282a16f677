"""Hamming-distance self-join of 64-bit codes, using the general pigeonhole principle.

Split the bits into m partitions and assign them any thresholds, each at least -1, that sum to
``max_distance - m + 1``. Two codes within ``max_distance`` are then within the threshold on at
least one partition. Each code uses the thresholds that minimize its estimated candidate count, so
it avoids probing partitions where it has a hot key. See Qin et al., "GPH: Similarity search in
Hamming space" (ICDE 2018).

The estimates only affect performance. The resulting edges are exact regardless of their accuracy.
"""

import math
from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from batchbook.llm.words import concat_ranges, splitmix64, chunk_by_weight
from batchbook.sizing import get_shuffle_partitions

CODE_BITS = 64
HISTOGRAM_BUCKETS = 2**16

# Above this many codes, random collisions cost more than probing fewer, wider bit partitions.
LARGE_CODE_COUNT = 2**27

CODES_PER_TILE = 2_048
CODES_PER_GROUP = 20_000
PAIRS_PER_BATCH = 2**20


class BitPartition(NamedTuple):
    """A subset of bit positions, with a hashed histogram estimating the number of codes per key."""

    bits: list[int]
    crowding: np.ndarray

    def keys(self, codes: np.ndarray, distance: int = 0) -> np.ndarray:
        """Return one row per code with all keys at exactly ``distance`` from the code's own key."""
        flip_masks = [
            _build_bit_mask(bits) for bits in combinations(self.bits, distance)
        ]
        return (codes[:, None] & _build_bit_mask(self.bits)) ^ np.array(
            flip_masks, np.uint64
        )

    def n_holders(self, keys: np.ndarray) -> np.ndarray:
        """Estimate the number of codes with each key."""
        return self.crowding[_histogram_bucket(keys)]

    def costs(self, codes: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate each code's cost (probes plus candidates) at every threshold from -1 upward."""
        n_exact = self.n_holders(self.keys(codes)[:, 0])
        mean_neighbor_count = self.n_holders(self.keys(codes, 1)).mean(axis=1)
        marginal_costs = [np.zeros(len(codes)), 1 + n_exact]
        marginal_costs += [
            math.comb(len(self.bits), d) * (1 + mean_neighbor_count)
            for d in range(1, max_distance + 1)
        ]
        return np.cumsum(marginal_costs, axis=0).T


def _build_bit_mask(bits) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _histogram_bucket(keys: np.ndarray) -> np.ndarray:
    return (splitmix64(keys) % HISTOGRAM_BUCKETS).astype(np.intp)


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def find_hamming_edges(
    codes: DataFrame, max_distance: int, n_parts: int | None = None
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within ``max_distance``.

    ``codes`` must be a materialized table of distinct, non-null longs in a ``code`` column. Each
    task reduces its verified pairs to a spanning forest, so a large cluster of near-duplicates
    yields few edges. The default is one bit partition per unit of distance, which leaves a single
    threshold above 0 to allocate.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    n_codes = codes.count()
    n_parts = n_parts or max(
        2, max_distance - 1 if n_codes > LARGE_CODE_COUNT else max_distance
    )
    parts = _fit_bit_partitions(codes, max(n_codes, 1), min(n_parts, max_distance + 1))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_postings(
                _to_uint64(batch["code"]), parts, max_distance
            )

    def verify_group(group: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(group, max_distance)

    n_groups = max(
        4 * get_shuffle_partitions(codes.sparkSession), n_codes // CODES_PER_GROUP
    )
    return (
        codes.mapInArrow(emit_postings, "cell long, code long, is_probe boolean")
        .groupBy(pmod("cell", lit(n_groups)))
        .applyInArrow(verify_group, "a long, b long")
    )


def _fit_bit_partitions(
    codes: DataFrame, n_codes: int, n_parts: int
) -> list[BitPartition]:
    """Choose the bit partitions and estimate their key frequencies, in two passes over the codes."""

    def count_bit_cooccurrences(batch: np.ndarray) -> np.ndarray:
        bits = ((batch[:, None] >> np.arange(CODE_BITS, dtype=np.uint64)) & 1).astype(
            float
        )
        return (bits.T @ bits).astype(np.int64)

    cooccurrence = (
        _aggregate_counts(codes, count_bit_cooccurrences, (CODE_BITS, CODE_BITS))
        / n_codes
    )
    groups = group_correlated_bits(cooccurrence, n_parts)

    def build_histograms(batch: np.ndarray) -> np.ndarray:
        buckets = [_histogram_bucket(batch & _build_bit_mask(bits)) for bits in groups]
        return np.array(
            [
                np.bincount(bucket_ids, minlength=HISTOGRAM_BUCKETS)
                for bucket_ids in buckets
            ]
        )

    # Many keys collide in each bucket. Attribute any significant excess over that baseline to a
    # single hot key.
    baseline = n_codes / HISTOGRAM_BUCKETS
    counts = _aggregate_counts(codes, build_histograms, (n_parts, HISTOGRAM_BUCKETS))
    excess_counts = (
        (counts - baseline - 3 * math.sqrt(baseline)).clip(min=0).astype(np.float32)
    )
    return [
        BitPartition(bits, excess + n_codes / 2 ** len(bits))
        for bits, excess in zip(groups, excess_counts)
    ]


def _aggregate_counts(
    codes: DataFrame, count: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``count`` to every batch of codes and sum the resulting fixed-shape count matrices."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = (count(_to_uint64(batch["code"])) for batch in batches)
        total = sum(counts, np.zeros(shape, np.int64)).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(total), "n": total[total != 0]})

    cell_counts = (
        codes.mapInArrow(aggregate_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    matrix = np.zeros(shape)
    matrix.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    return matrix


def group_correlated_bits(cooccurrence: np.ndarray, n_parts: int) -> list[list[int]]:
    """Split the bits into evenly sized partitions, given how often each pair of bits is set together.

    Correlated bits are grouped together. This confines skew to a few partitions, so codes with hot
    keys can probe the others.
    """
    bit_means = np.diag(cooccurrence)
    bit_stds = np.sqrt(bit_means * (1 - bit_means)) + 1e-9
    correlation = np.abs(cooccurrence - np.outer(bit_means, bit_means)) / np.outer(
        bit_stds, bit_stds
    )
    np.fill_diagonal(correlation, 0)

    unassigned, groups = list(range(CODE_BITS)), []
    for n_remaining in range(n_parts, 0, -1):
        size = len(unassigned) // n_remaining
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds for each code, with one row per bit partition.

    Uses dynamic programming, vectorized over all codes. ``costs[part][code, allocation]`` is the
    cost of the threshold ``allocation - 1``. A code's allocations must sum to the largest possible
    allocation, ``max_distance + 1``.
    """
    n_codes, n_allocations = costs[0].shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : total + 1] + min_costs[:, total::-1]
            for total in range(n_allocations)
        ]
        backpointers.append(
            np.column_stack([option.argmin(axis=1) for option in options])
        )
        min_costs = np.column_stack([option.min(axis=1) for option in options])

    remaining = np.full(n_codes, n_allocations - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(n_codes), remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _generate_postings(
    codes: np.ndarray, parts: list[BitPartition], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Index each code by its key in every bit partition, and probe the keys within its thresholds."""
    thresholds = allocate_thresholds(
        [part.costs(codes, max_distance) for part in parts]
    )
    for part, threshold in zip(parts, thresholds):
        yield from _salt_skewed_postings(codes, part, 0, is_probe=False)
        for distance in range(threshold.max(initial=-1) + 1):
            yield from _salt_skewed_postings(
                codes[threshold >= distance], part, distance, is_probe=True
            )


def _salt_skewed_postings(
    codes: np.ndarray, part: BitPartition, distance: int, is_probe: bool
) -> Iterator[pa.RecordBatch]:
    """Salt hot keys over a square grid, replicating indexed codes by row and probes by column."""
    keys = part.keys(codes, distance)
    codes, keys = np.repeat(codes, keys.shape[1]), keys.ravel()
    grid_sizes = (part.n_holders(keys) // CODES_PER_TILE + 1).astype(np.int64)
    for chunk in chunk_by_weight(grid_sizes, PAIRS_PER_BATCH):
        code, key, grid_size = (
            np.repeat(values[chunk], grid_sizes[chunk])
            for values in (codes, keys, grid_sizes)
        )
        salt = splitmix64(code) % grid_size.astype(np.uint64)
        replica = concat_ranges(
            np.zeros_like(grid_sizes[chunk]), grid_sizes[chunk]
        ).astype(np.uint64)
        row, column = (replica, salt) if is_probe else (salt, replica)
        cell = splitmix64(splitmix64(key, part.bits[0]) + (row << 32) + column)
        columns = [
            cell.view(np.int64),
            code.view(np.int64),
            np.full(len(code), is_probe),
        ]
        yield pa.record_batch(columns, ["cell", "code", "is_probe"])


def _verify_candidate_pairs(postings: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with the codes indexed in its cell; return the matches' spanning forest."""
    postings = postings.sort_by("cell")
    cells = postings["cell"].to_numpy()
    codes = _to_uint64(postings["code"])
    is_probe = postings["is_probe"].to_numpy()
    indexed_codes = codes[~is_probe]
    probes = codes[is_probe]
    starts = np.searchsorted(cells[~is_probe], cells[is_probe], "left")
    n_candidates = np.searchsorted(cells[~is_probe], cells[is_probe], "right") - starts

    edges = np.empty((2, 0), np.uint64)
    for chunk in chunk_by_weight(n_candidates, PAIRS_PER_BATCH):
        a = np.repeat(probes[chunk], n_candidates[chunk])
        b = indexed_codes[concat_ranges(starts[chunk], n_candidates[chunk])]
        is_match = (a > b) & (np.bitwise_count(a ^ b) <= max_distance)
        edges = _spanning_forest(np.hstack([edges, [a[is_match], b[is_match]]]))
    return pa.table(list(edges.view(np.int64)), ["a", "b"])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Link each node of a (2, n) edge array to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[root]])[:, nodes != nodes[root]]
