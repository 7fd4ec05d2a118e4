"""Approximate nearest-neighbour search over sets by Jaccard similarity.

Queries and targets each have a unique bigint `id`, a non-empty array `items` of distinct strings,
and the `bits` column from `item_mask`. Both are read several times and should be materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmill.operators.joins import skew_join
from deckmill.session import register_pickle_by_value
from deckmill.sources.files import Scratch, materialize

# Among queries whose best match is at least `SLACK` above the minimum similarity, this fraction
# must get a target within `SLACK` of that best match.
TARGET_RECALL = 0.9
SLACK = 0.1
# Number of queries sampled to measure recall against brute force.
PROBES = 512

# A signature packs the ordering index and one byte per leading item into a single bigint.
_SIGNATURE_ITEMS = 7
_MAX_ORDERINGS = 128

register_pickle_by_value(__name__)


def item_mask() -> Column:
    """Build `bits`, a 64-bit mask with one hashed bit per item, to prune most pairs cheaply."""
    bit = "shiftleft(1L, hash(item) & 63)"
    return F.expr(f"aggregate(items, 0L, (bits, item) -> bits | {bit}) AS bits")


def nearest_sets(
    queries: DataFrame,
    targets: DataFrame,
    min_similarity: float,
    orderings: int = 48,
    probes: DataFrame | None = None,
) -> DataFrame:
    """Return at most one `target` per `query`, with exact `similarity` >= `min_similarity`.

    Each query is compared with a window of adjacent targets in each ordering. The window doubles
    until recall on the probes reaches `TARGET_RECALL` or brute force is no more expensive.
    `probes` holds the `id`s of sample queries, each weighted by how often it is listed. By
    default, `PROBES` queries are sampled.
    """
    if probes is None:
        probes = queries.select("id").orderBy(F.xxhash64("id"), "id").limit(PROBES)
    n_targets, window = targets.count(), 1
    with Scratch(queries.sparkSession, "probes") as scratch:
        probes = scratch.hold(probes.select("id"))
        probe_queries = scratch.hold(queries.join(probes, "id", "left_semi"))
        ground_truth = _brute_force(probe_queries, targets, min_similarity + SLACK)
        expected = ground_truth.selectExpr(
            "query AS id", f"similarity - {SLACK}D AS enough"
        )
        expected = scratch.hold(probes.join(expected, "id").toDF("query", "enough"))
        n_expected = expected.count()
        # Add a margin of two standard errors to account for sampling error.
        min_hits = min(
            n_expected,
            TARGET_RECALL * n_expected
            + 2 * np.sqrt(TARGET_RECALL * (1 - TARGET_RECALL) * n_expected),
        )
        while 2 * window * orderings < n_targets:
            pairs = sorted_neighbours(queries, targets, orderings, window).distinct()
            for role, sets in (("target", targets), ("query", queries)):
                pairs = skew_join(pairs, _prepare_sets(sets, role), [role])
            attempt_scratch = Scratch(queries.sparkSession, "nearest")
            matches = attempt_scratch.hold(_select_best_match(pairs, min_similarity))
            if (
                matches.join(expected, "query").filter("similarity >= enough").count()
                >= min_hits
            ):
                return matches
            attempt_scratch.remove()
            window *= 2
    return materialize(_brute_force(queries, targets, min_similarity), "nearest")


def sorted_neighbours(
    queries: DataFrame, targets: DataFrame, orderings: int, window: int = 1
) -> DataFrame:
    """Pair each query with the `window` targets on either side in MinHash signature order.

    Under a random item permutation, similar sets tend to share a prefix (Bawa et al.,
    "LSH Forest", 2005). A range sort replaces LSH buckets: it adapts to any density and
    distributes a heavily skewed signature across many tasks.
    """
    if not 0 < orderings <= _MAX_ORDERINGS:
        raise ValueError(f"orderings must be from 1 to {_MAX_ORDERINGS}")
    hashes_expr = "transform(items, item -> xxhash64(item)) AS hashes"
    sets = queries.selectExpr("id", "true AS is_query", hashes_expr).union(
        targets.selectExpr("id", "false AS is_query", hashes_expr)
    )
    signatures = sets.mapInArrow(
        lambda batches: _compute_signatures(batches, orderings),
        "signature bigint, id bigint, is_query boolean",
    )
    sort_keys = ["signature", F.xxhash64("signature", "id")]
    sorted_signatures = signatures.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_signatures.mapInArrow(
        lambda batches: _find_adjacent_targets(batches, window),
        "query bigint, target bigint",
    )


def _prepare_sets(sets: DataFrame, role: str) -> DataFrame:
    projected = sets.selectExpr("id", "items", "size(items)", "bits")
    return projected.toDF(role, f"{role}_items", f"{role}_size", f"{role}_bits")


def _brute_force(
    queries: DataFrame, targets: DataFrame, min_similarity: float
) -> DataFrame:
    # The targets are small but the cross join is CPU-heavy, so repartition them across all cores.
    repartitioned = targets.repartition(
        targets.sparkSession.sparkContext.defaultParallelism, "id"
    )
    pairs = _prepare_sets(repartitioned, "target").crossJoin(
        _prepare_sets(queries, "query")
    )
    return _select_best_match(pairs, min_similarity)


def _select_best_match(pairs: DataFrame, min_similarity: float) -> DataFrame:
    overlap = "size(array_intersect(query_items, target_items))"
    similarity = f"{overlap} / (query_size + target_size - {overlap}) AS similarity"
    best_matches = (
        pairs.filter(_bitmask_prefilter(min_similarity))
        .selectExpr("query", "target", similarity)
        .groupBy("query")
        .agg(F.expr("max(struct(similarity, target)) AS best"))
        .filter(f"best.similarity >= {min_similarity}D")
    )
    return best_matches.select("query", "best.target", "best.similarity")


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], orderings: int
) -> Iterator[pa.RecordBatch]:
    multipliers = np.random.default_rng(0).integers(1 << 62, size=orderings) * 2 + 1
    positions = np.arange(_SIGNATURE_ITEMS)
    for batch in batches:
        hashes = batch["hashes"].flatten().to_numpy()
        lengths = batch["hashes"].value_lengths().to_numpy()
        row_indices = np.repeat(np.arange(len(batch)), lengths)
        starts = np.cumsum(lengths) - lengths
        prefix_indices = starts[:, None] + np.minimum(positions, lengths[:, None] - 1)
        for ordering, multiplier in enumerate(multipliers):
            ranks = (hashes * multiplier >> 32) & 0xFFFFFFFF
            prefix_bytes = np.sort(row_indices << 32 | ranks)[prefix_indices] & 0xFF
            signature = (prefix_bytes << 8 * positions[::-1]).sum(
                axis=1
            ) | ordering << 56
            yield pa.record_batch(
                {
                    "signature": signature,
                    "id": batch["id"],
                    "is_query": batch["is_query"],
                }
            )


def _find_adjacent_targets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    targets = np.empty(0, np.int64)
    for batch in batches:
        ids = batch["id"].to_numpy()
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        prev_targets = targets[-window:]
        targets = np.concatenate([prev_targets, ids[~is_query]])
        next_target_indices = (len(prev_targets) + np.cumsum(~is_query))[is_query]
        for offset in range(-window, window):
            indices = next_target_indices + offset
            in_bounds = (indices >= 0) & (indices < len(targets))
            pairs = {
                "query": ids[is_query][in_bounds],
                "target": targets[indices[in_bounds]],
            }
            yield pa.record_batch(pairs)


def _bitmask_prefilter(similarity: float) -> str:
    """Build a SQL predicate that prunes pairs whose masks rule out reaching `similarity`.

    The number of differing bits is a lower bound on the size of the symmetric difference.
    """
    max_difference = (
        f"{(1 - similarity) / (1 + similarity) + 1e-9}D * (query_size + target_size)"
    )
    return f"bit_count(query_bits ^ target_bits) <= {max_difference}"
