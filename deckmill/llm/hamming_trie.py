"""Link 64-bit fingerprints within a Hamming distance threshold using binary trie self-joins.

The join traverses pairs of trie nodes, accumulates the Hamming distance between their paths, and
prunes a pair once it exceeds the threshold. Fingerprints within distance k match exactly on at
least one of k + 1 bit blocks. There is therefore one trie per block, with that block as an
exact-match prefix; the subtrees below the prefix are independent units of work.

Each unit is a cell: a node pair keyed by the `mask` of the bits on their paths and by the two
paths, `low` and `high`. Spark repeatedly splits oversized cells, and tasks process the remaining
cells in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.llm.blocks import find_group_starts, rebatch_by_group
from deckmill.operators.components import merge_sets
from deckmill.operators.joins import skew_join
from deckmill.sources.files import Scratch

CELL_KEY = ["mask", "low", "high"]
# Per-task limits: fingerprints per in-memory cell, and node pairs expanded per batch.
CELL_SIZE = 1 << 18
PAIR_BATCH_SIZE = 1 << 15


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges spanning the connected components of fingerprints within `max_distance` bits.

    `fingerprints` must have a single bigint column of distinct values. Each task reduces its pairs
    to one edge per fingerprint, so the output does not grow quadratically for dense clusters.
    """
    if not 0 <= max_distance < 64 or cell_size < 2:
        raise ValueError(
            "the budget must be 0 to 63 bits, and a cell must hold two fingerprints"
        )
    bounds = [64 * block // (max_distance + 1) for block in range(max_distance + 2)]
    masks = np.array(
        [(1 << stop) - (1 << start) for start, stop in pairwise(bounds)], np.uint64
    )
    members = (
        fingerprints.toDF("bits")
        .withColumn("mask", F.explode(F.lit(masks.view(np.int64))))
        .selectExpr("mask", "bits & mask AS low", "bits & mask AS high", "bits")
    )
    small_cells = []
    while not (
        oversized := scratch.hold(_find_oversized_cells(members, cell_size))
    ).isEmpty():
        small_cells.append(skew_join(members, oversized, CELL_KEY, "left_anti"))
        to_split = skew_join(members, oversized.filter("paired"), CELL_KEY, "left_semi")
        members = scratch.hold(_split_cells(to_split, max_distance))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_edges(cells, max_distance)
            for cells in rebatch_by_group(batches, CELL_KEY)
        )

    return (
        reduce(DataFrame.unionByName, small_cells, members)
        .repartition(*CELL_KEY)
        .withColumn("path", F.expr("bits & mask"))
        .sortWithinPartitions(*CELL_KEY, "path", "bits")
        .mapInArrow(process_partition, "one bigint, other bigint")
    )


def _find_oversized_cells(members: DataFrame, cell_size: int) -> DataFrame:
    """Return cells larger than `cell_size`; `paired` is true if both nodes are non-empty."""
    paired = F.expr(
        "bool_or(bits & mask = low) AND bool_or(bits & mask = high) AS paired"
    )
    sizes = members.groupBy(*CELL_KEY).agg(F.count("*").alias("members"), paired)
    return sizes.filter(F.col("members") > cell_size)


def _split_cells(members: DataFrame, max_distance: int) -> DataFrame:
    """Split each cell on its most balanced bit, keeping the child cells within `max_distance`."""
    split_bits = (
        members.selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("getbit(mask, place) = 0")
        .groupBy(*CELL_KEY, "place")
        .agg(F.expr("abs(sum(2L * getbit(bits, place) - 1)) AS imbalance"))
        .groupBy(*CELL_KEY)
        .agg(F.expr("shiftleft(1L, min_by(place, imbalance * 64 + place)) AS branch"))
    )
    other_path = "low ^ high ^ (bits & mask)"
    return (
        skew_join(members, split_bits, CELL_KEY)
        .selectExpr(
            "bits",
            "mask | branch AS wider",
            "bits & (mask | branch) AS own",
            f"explode(array({other_path}, ({other_path}) | branch)) AS other",
        )
        .filter(f"bit_count(own ^ other) <= {max_distance}")
        .selectExpr(
            "wider AS mask",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "bits",
        )
    )


def _spanning_edges(cells: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    bits, mask, low, high = (cells[name].to_numpy() for name in ("bits", *CELL_KEY))
    starts = find_group_starts(cells, CELL_KEY)
    stops = np.append(starts[1:], len(cells))
    splits = starts + np.add.reduceat((bits & mask == low).astype(np.int64), starts)
    distances = np.bitwise_count((low ^ high)[starts].view(np.uint64))
    pairs = np.stack(
        [starts, splits, np.where(distances == 0, starts, splits), stops, distances]
    )
    # Flip the sign bit so that the trie's leaf order matches the signed sort order.
    leaves = (bits.view(np.uint64) ^ np.uint64(1 << 63)) & ~mask.view(np.uint64)

    parent = np.arange(len(cells))
    for leaf_pairs in _iter_leaf_pairs(leaves, pairs.astype(np.int32), max_distance):
        parent = merge_sets(parent, leaf_pairs)
    non_root = parent != np.arange(len(cells))
    return pa.record_batch({"one": bits[non_root], "other": bits[parent[non_root]]})


def _iter_leaf_pairs(
    leaves: np.ndarray, pairs: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the indices of all leaf pairs within `max_distance` under the given node pairs.

    A node is a range of the sorted leaves. Each column of `pairs` holds the start and stop of two
    nodes and the Hamming distance between their paths. The traversal is depth-first and batched.
    """
    stack = [(63, pairs)]
    while stack:
        bit_pos, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left, _, right, _, distances = pairs[:, is_leaf_pair]
        suffix_diff = (leaves[left] ^ leaves[right]) & np.uint64(
            (1 << (bit_pos + 1)) - 1
        )
        yield np.stack([left, right])[
            :, distances + np.bitwise_count(suffix_diff) <= max_distance
        ]
        if is_leaf_pair.all():
            continue

        a_start, a_stop, b_start, b_stop, distances = pairs[:, ~is_leaf_pair]
        cum_ones = np.zeros(len(leaves) + 1, np.int32)
        np.cumsum(
            (leaves >> np.uint64(bit_pos) & np.uint64(1)).astype(np.int32),
            out=cum_ones[1:],
        )
        a_split = a_stop - (cum_ones[a_stop] - cum_ones[a_start])
        b_split = b_stop - (cum_ones[b_stop] - cum_ones[b_start])
        children = np.hstack(
            [
                np.stack([a_start, a_split, b_start, b_split, distances]),
                np.stack([a_split, a_stop, b_split, b_stop, distances]),
                np.stack([a_start, a_split, b_split, b_stop, distances + 1]),
                # Skip nodes paired with themselves, where this mirrors the pair above.
                np.stack([a_split, a_stop, b_start, b_split, distances + 1])[
                    :, a_start != b_start
                ],
            ]
        )
        valid = (
            (children[0] < children[1])
            & (children[2] < children[3])
            & (children[4] <= max_distance)
        )
        children = children[:, valid]
        for start in range(0, children.shape[1], PAIR_BATCH_SIZE):
            stack.append((bit_pos - 1, children[:, start : start + PAIR_BATCH_SIZE]))
