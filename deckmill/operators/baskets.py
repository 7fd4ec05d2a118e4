"""Operators on baskets: rows with an array of distinct items, sorted consistently across rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmill.operators.batches import rebatch
from deckmill.operators.joins import skew_join
from deckmill.session import register_pickle_by_value

FINGERPRINT_COLUMNS = ["high", "low"]

# To bound memory, a task flushes its partial counts after this many baskets or pair occurrences.
BASKETS_PER_FOLD = 1 << 15
SIGHTINGS_PER_FOLD = 1 << 22

register_pickle_by_value(__name__)


def item_hashes(*columns: str) -> list[str]:
    """Return SQL expressions for two independent 64-bit hashes of an item.

    XOR-ing them over a set gives an order-independent 128-bit fingerprint without collecting
    the items. An item can be removed from the fingerprint with one more XOR.
    """
    return [f"xxhash64({seed}L, {', '.join(columns)})" for seed in (1, 2)]


def set_fingerprint(*columns: str) -> list[Column]:
    """Aggregate distinct items into `high` and `low`; equal sets get equal fingerprints."""
    named_hashes = zip(item_hashes(*columns), FINGERPRINT_COLUMNS)
    return [
        F.expr(f"bit_xor({hash_expr}) AS {name}") for hash_expr, name in named_hashes
    ]


def array_fingerprint(items: str) -> list[Column]:
    """Return the `high` and `low` fingerprint columns for an array of distinct items."""
    return [
        F.expr(f"aggregate({items}, 0L, (bits, item) -> bits ^ {hash_expr}) AS {name}")
        for hash_expr, name in zip(item_hashes("item"), FINGERPRINT_COLUMNS)
    ]


def item_counts(
    baskets: DataFrame, group: str, items: str, weight: str = "1"
) -> DataFrame:
    """Compute `support` per `group` and `item`: the total weight of baskets containing the item."""
    exploded = baskets.selectExpr(
        group, f"{weight} AS weight", f"explode({items}) AS item"
    )
    return exploded.groupBy(group, "item").agg(F.expr("sum(weight) AS support"))


def pair_counts(
    baskets: DataFrame, group: str, items: str, weight: str = "1"
) -> DataFrame:
    """Compute weighted `support` per `group` and item pair, where `item_a` precedes `item_b`.

    This is the sparse product of the basket matrix with itself. Each task counts pairs on
    dictionary-encoded items and emits only partial totals. This avoids a row per basket and
    pair, and keeps a large group distributed across the tasks that hold its baskets.
    """
    weighted = baskets.selectExpr(group, items, f"bigint({weight}) AS weight")
    partial_counts = weighted.sortWithinPartitions(group).mapInArrow(
        _count_pairs, f"{group} string, item_a string, item_b string, support bigint"
    )
    return partial_counts.groupBy(group, "item_a", "item_b").agg(
        F.expr("sum(support) AS support")
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, BASKETS_PER_FOLD):
        groups = batch[0].dictionary_encode(null_encoding="encode")
        items = batch[1].flatten().dictionary_encode()
        lengths, weights = batch[1].value_lengths().to_numpy(), batch[2].to_numpy()
        basket = np.repeat(np.arange(len(batch)), lengths)
        n_items = len(items.dictionary)
        codes = items.indices.to_numpy().astype(np.int64)
        offsets = (
            groups.indices.to_numpy().astype(np.int64)[basket] * n_items + codes
        ) * n_items
        occurrences = (
            (offsets[left] + codes[right], weights[basket[left]])
            for left, right in _iter_pair_indices(lengths, basket)
        )
        for cells, totals in _aggregate_incrementally(occurrences):
            yield pa.record_batch(
                [
                    groups.dictionary.take(cells // (n_items * n_items)),
                    items.dictionary.take(cells // n_items % n_items),
                    items.dictionary.take(cells % n_items),
                    totals,
                ],
                names=[batch.schema.names[0], "item_a", "item_b", "support"],
            )


def _sum_by_cell(cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a two-row array of distinct matrix cell indices and their total weights."""
    encoded = pa.array(cells).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), weights)
    return np.stack([encoded.dictionary.to_numpy(), totals])


def _aggregate_incrementally(
    occurrences: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Sum weights by cell incrementally, buffering only partial totals between flushes."""
    buffer, n_occurrences = [], 0
    for cells, weights in occurrences:
        buffer.append(_sum_by_cell(cells, weights))
        n_occurrences += len(cells)
        if n_occurrences >= SIGHTINGS_PER_FOLD:
            yield _sum_by_cell(*np.hstack(buffer))
            buffer, n_occurrences = [], 0
    if buffer:
        yield _sum_by_cell(*np.hstack(buffer))


def _iter_pair_indices(
    lengths: np.ndarray, basket: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flattened indices of item pairs within each basket, one offset at a time."""
    left = np.arange(len(basket))
    n_remaining = np.cumsum(lengths)[basket] - left - 1
    for offset in range(1, int(lengths.max(initial=0))):
        left = left[n_remaining[left] >= offset]
        yield left, left + offset


def frequent_pairs(
    baskets: DataFrame, basket: str, group: str, items: str, min_support: int
) -> DataFrame:
    """Find pairs in at least `min_support` baskets of a group, with `support_a` and `support_b`.

    Counting pairs is quadratic in basket length, so infrequent items are pruned first. This is
    safe because a pair is never more frequent than either of its items. `baskets` is read
    several times and should be materialized.
    """
    frequent_items = item_counts(baskets, group, items).filter(
        f"support >= {min_support}"
    )
    exploded = baskets.selectExpr(basket, group, f"explode({items}) AS item")
    pruned_baskets = (
        skew_join(exploded, frequent_items, [group, "item"], "left_semi")
        .groupBy(basket, group)
        .agg(F.expr(f"sort_array(collect_list(item)) AS {items}"))
    )
    pairs = pair_counts(pruned_baskets, group, items).filter(
        f"support >= {min_support}"
    )
    for side in "ab":
        item_supports = frequent_items.toDF(group, f"item_{side}", f"support_{side}")
        pairs = pairs.join(item_supports, [group, f"item_{side}"])
    return pairs
