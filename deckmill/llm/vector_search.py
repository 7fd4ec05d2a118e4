"""Approximate nearest neighbour search by Euclidean distance, using multi-probe cross-polytope LSH.

Each row is hashed to one bucket per table. A query probes its most likely buckets, and the
candidates found there are reranked by exact distance. The number of probes needed for the target
recall is tuned against brute-force results on a sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmill.llm.blocks import map_blocks, find_group_starts, rebatch_by_group
from deckmill.llm.cross_polytope import CrossPolytopeHash
from deckmill.operators.joins import skew_join
from deckmill.operators.ranking import top_per_group
from deckmill.sources.files import Scratch, materialize

_CELL_KEYS = ["bucket", "row_part", "query_part"]
_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Index and search parameters.

    Hash tables are sized for about `bucket_rows` rows per bucket. The data centre is estimated from
    `centre_sample` rows, and the probe count is tuned on `tuning_queries` queries to reach
    `recall`. Buckets with more than `block_size` rows or queries are searched in blocks.
    """

    tables: int = 8
    bucket_rows: int = 64
    recall: float = 0.97
    centre_sample: int = 1024
    tuning_queries: int = 128
    block_size: int = 512
    seed: int = 0


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours`, the `probes` per table, and the `recall` on the tuning queries."""

    neighbours: DataFrame
    probes: int
    recall: float


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> SearchResult:
    """Find the approximate `k` nearest rows for each query, excluding rows with the query's id.

    The result has `query_id`, a 1-based `rank`, `vec_id` and `score` (the distance in double
    precision). Ties go to the smaller id. A query gets fewer than `k` neighbours only if there are
    too few rows. Rows and queries are dropped if their id is null, or their vector is null, empty,
    all zeros or has a null or non-finite component. Shorter vectors are zero-padded. Rows or
    queries that share an id are deduplicated, keeping the minimum distance. Other columns are
    ignored. If either input is empty, the result is empty.
    """
    spark = rows.sparkSession
    with Scratch(spark, "vectors") as scratch:
        rows = scratch.hold(
            _limit_duplicate_vectors(_filter_valid_vectors(rows, vec_id, vector), k)
        )
        queries = scratch.hold(_filter_valid_vectors(queries, vec_id, vector))
        max_dim = F.max(F.size("vector"))
        (n_rows, row_dim), (query_dim,) = (
            rows.agg(F.count_distinct("id"), max_dim).first(),
            queries.agg(max_dim).first(),
        )
        if not (row_dim and query_dim):
            return SearchResult(
                _rank_neighbours(spark.createDataFrame([], _PAIR_SCHEMA), k), 0, 1.0
            )
        rows, queries = (
            _pad_vectors(df, max(row_dim, query_dim)) for df in (rows, queries)
        )

        hasher = _fit_hash(rows, n_rows, settings)
        probes, recall = _tune_probes(hasher, rows, queries, k, settings)
        candidates = _find_candidates(
            rows, queries, hasher, probes, k, settings.block_size, scratch
        )
        neighbours = scratch.hold(_rank_neighbours(candidates, k))

        # Outlier queries may get fewer than k candidates, so fall back to blockwise brute force.
        complete_ids = neighbours.filter(F.col("rank") == k).selectExpr(
            "query_id AS id"
        )
        incomplete_queries = scratch.hold(queries.join(complete_ids, "id", "left_anti"))
        if not incomplete_queries.isEmpty():
            single_bucket_hasher = replace(hasher, tables=1, bits=0)
            fallback_pairs = _find_candidates(
                rows,
                incomplete_queries,
                single_bucket_hasher,
                1,
                k,
                settings.block_size,
                scratch,
            )
            neighbours = _rank_neighbours(
                neighbours.drop("rank").unionByName(fallback_pairs), k
            )
        return SearchResult(materialize(neighbours, "neighbours"), probes, recall)


def _filter_valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    is_finite = "coalesce(abs(x) < double('inf'), false)"
    return (
        rows.select(
            F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector")
        )
        .filter(f"id IS NOT NULL AND forall(vector, x -> {is_finite})")
        .filter("exists(vector, x -> x != 0)")
        .distinct()
    )


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the `k + 1` smallest ids per distinct vector, as no others can rank in the top `k`.

    The extra row allows for excluding the query's own id.
    """
    return top_per_group(rows, ["vector"], ["id"], k + 1).drop("rank")


def _pad_vectors(rows: DataFrame, dim: int) -> DataFrame:
    zeros = F.array_repeat(
        F.col("vector")[0] - F.col("vector")[0], dim - F.size("vector")
    )
    return rows.withColumn("vector", F.concat("vector", zeros))


def _sample_vectors(rows: DataFrame, sample_size: int) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = zip(*rows.orderBy(F.xxhash64("id", "vector")).take(sample_size))
    return np.array(ids), np.array(vectors, float)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)


def _fit_hash(
    rows: DataFrame, n_rows: int, settings: SearchSettings
) -> CrossPolytopeHash:
    _, sample = _sample_vectors(rows, settings.centre_sample)
    centre = np.median(sample, axis=0)
    radius = float(np.median(np.linalg.norm(sample - centre, axis=1))) or 1.0
    bits = max(0, math.ceil(math.log2(n_rows / settings.bucket_rows)))
    return CrossPolytopeHash(centre, radius, settings.tables, bits, settings.seed)


def _tune_probes(
    hasher: CrossPolytopeHash,
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings,
) -> tuple[int, float]:
    """Tune for the target recall on sampled queries; return probes per table and actual recall."""
    query_ids, query_vectors = _sample_vectors(queries, settings.tuning_queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_top_k: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*running_top_k, batch])
            query_idx, row_idx, scores = _exact_knn(
                query_ids,
                query_vectors,
                batch["id"].to_numpy(),
                _to_matrix(batch["vector"]),
                k,
            )
            running_top_k = [batch.take(np.unique(row_idx))]
        if running_top_k:
            yield batch.take(row_idx).append_column("query", query_idx).append_column(
                "score", scores
            )

    partition_top_k = rows.mapInArrow(
        search_partition, f"{rows.schema.toDDL()}, query bigint, score double"
    )
    ground_truth = (
        top_per_group(partition_top_k, ["query"], ["score", "id"], k)
        .select("query", "vector")
        .collect()
    )
    if not ground_truth:
        return 1, 1.0
    neighbour_buckets = hasher.buckets(np.array([row.vector for row in ground_truth]))

    probes = 1
    while True:
        probed = [
            set(buckets) for buckets in hasher.buckets(query_vectors, probes).tolist()
        ]
        hits = [
            not probed[row.query].isdisjoint(buckets)
            for row, buckets in zip(ground_truth, neighbour_buckets.tolist())
        ]
        if np.mean(hits) >= settings.recall or probes >= 1 << hasher.bits:
            return probes, float(np.mean(hits))
        probes = math.ceil(probes * 1.2)


def _compute_buckets(hasher: CrossPolytopeHash, probes: int) -> Column:
    def hash_batch(vectors: pa.Array) -> pa.Array:
        buckets = hasher.buckets(_to_matrix(vectors), probes)
        offsets = np.arange(len(buckets) + 1, dtype=np.int32) * buckets.shape[1]
        return pa.ListArray.from_arrays(offsets, buckets.ravel())

    row_cost = 16 * len(hasher.centre) + 256 * probes
    return map_blocks(
        hash_batch,
        "array<bigint>",
        "vector",
        lambda batch: np.full(len(batch), row_cost),
    )


def _find_candidates(
    rows: DataFrame,
    queries: DataFrame,
    hasher: CrossPolytopeHash,
    probes: int,
    k: int,
    block_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return candidate pairs that include the `k` nearest rows in each query's probed buckets."""
    members = scratch.hold(
        rows.withColumns(
            {"is_query": F.lit(False), "bucket": _compute_buckets(hasher, 1)}
        ).union(
            queries.withColumns(
                {"is_query": F.lit(True), "bucket": _compute_buckets(hasher, probes)}
            )
        )
    ).withColumn("bucket", F.explode("bucket"))
    skewed_buckets = scratch.hold(
        members.groupBy("bucket")
        .agg(
            F.expr(f"ceil(count_if(NOT is_query) / {block_size}) AS row_parts"),
            F.expr(f"ceil(count_if(is_query) / {block_size}) AS query_parts"),
        )
        .filter("row_parts > 1 OR query_parts > 1")
    )

    # Salt skewed buckets so that each (row block, query block) pair gets its own cell.
    def explode_salts(n_salts: str, is_salted_side: str) -> Column:
        n_salts = f"greatest({n_salts}, 1)"
        salt = f"array(pmod(xxhash64(id, vector), {n_salts}))"
        return F.explode(
            F.expr(f"if({is_salted_side}, {salt}, sequence(0, {n_salts} - 1))")
        )

    cells = (
        skew_join(members, skewed_buckets, ["bucket"], "left")
        .withColumn("row_part", explode_salts("row_parts", "NOT is_query"))
        .withColumn("query_part", explode_salts("query_parts", "is_query"))
        .select(*_CELL_KEYS, "is_query", "id", "vector")
    )
    return (
        cells.repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, "is_query")
        .mapInArrow(
            lambda batches: (
                _rerank(b, k) for b in rebatch_by_group(batches, _CELL_KEYS)
            ),
            _PAIR_SCHEMA,
        )
    )


def _rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_k = top_per_group(distinct_pairs, ["query_id"], ["score", "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _rerank(cells: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return the `k` nearest rows for each query across all cells in a batch."""
    ids = cells["id"].to_numpy()
    vectors = _to_matrix(cells["vector"])
    is_query = cells["is_query"].to_numpy(zero_copy_only=False)
    cell_results = [(ids[:0], ids[:0], np.zeros(0))]
    for start, stop in pairwise([*find_group_starts(cells, _CELL_KEYS), len(cells)]):
        split = stop - np.count_nonzero(is_query[start:stop])
        if start < split < stop:
            query_idx, row_idx, scores = _exact_knn(
                ids[split:stop],
                vectors[split:stop],
                ids[start:split],
                vectors[start:split],
                k,
            )
            cell_results.append((ids[split + query_idx], ids[start + row_idx], scores))
    query_ids, vec_ids, scores = map(np.concatenate, zip(*cell_results))
    top_k = _top_k_indices(query_ids, vec_ids, scores, k)
    return pa.record_batch(
        {"query_id": query_ids, "vec_id": vec_ids, "score": scores}
    ).take(top_k)


def _exact_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, row indices and exact distances for each query's `k` nearest rows.

    A matrix product shortlists the rows that could be in the top `k`, allowing for floating-point
    error. Exact distances are computed only for those candidates.
    """
    query_sq_norms = np.square(queries).sum(axis=1)
    row_sq_norms = np.square(rows).sum(axis=1)
    sq_norm_sums = query_sq_norms[:, None] + row_sq_norms
    sq_dists = sq_norm_sums - 2 * queries @ rows.T
    tolerance = sq_norm_sums * rows.shape[1] * 1e-15
    not_self = query_ids[:, None] != row_ids
    kth = min(k, len(rows)) - 1
    cutoff = np.partition(np.where(not_self, sq_dists + tolerance, np.inf), kth)[
        :, kth, None
    ]
    query_idx, row_idx = np.nonzero(not_self & ~(sq_dists - tolerance > cutoff))

    scores = np.zeros(len(query_idx))
    for start in range(0, len(query_idx), 4096):
        chunk = slice(start, start + 4096)
        scores[chunk] = np.sqrt(
            np.square(queries[query_idx[chunk]] - rows[row_idx[chunk]]).sum(axis=1)
        )
    top_k = _top_k_indices(query_idx, row_ids[row_idx], scores, k)
    return query_idx[top_k], row_idx[top_k], scores[top_k]


def _top_k_indices(
    query_ids: np.ndarray, row_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the `k` lowest-scoring distinct (query, row) pairs for each query."""
    order = np.lexsort((scores, row_ids, query_ids))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(query_ids[order]) != 0) | (np.diff(row_ids[order]) != 0)
    order = order[is_first]
    order = order[np.lexsort((scores[order], query_ids[order]))]
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return order[ranks < k]
