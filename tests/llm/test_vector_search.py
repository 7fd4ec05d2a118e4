from __future__ import annotations

import math

import numpy as np
import pytest

from deckmill.llm import jobs
from deckmill.llm.cross_polytope import CrossPolytopeHash, hadamard
from deckmill.llm.vector_search import SearchSettings, nearest_neighbours
from tests.llm.corpus import CONFLICTING_COLUMNS, create_dataframe, write_corpus_tables
from tests.support import assert_rows_equal, read_table


def brute_force_top_k(rows, every: int = 100, k: int = 10) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    neighbours = []
    for query_id, query in zip(
        ids[ids % every == 0].tolist(), vectors[ids % every == 0]
    ):
        distances = np.linalg.norm(vectors - query, axis=1)
        nearest = [idx for idx in np.lexsort((ids, distances)) if ids[idx] != query_id][
            :k
        ]
        neighbours += [
            (query_id, rank, int(ids[idx]), float(distances[idx]))
            for rank, idx in enumerate(nearest, 1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    distances = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [row for row in actual if (row.query_id, row.vec_id) in distances]
    assert all(
        math.isclose(row.score, distances[row.query_id, row.vec_id]) for row in hits
    )
    assert len(actual) == len(expected)
    return len(hits) / len(expected)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard(np.eye(16)), np.array(signs) / 4)


def test_probes_start_at_primary_bucket_and_are_unique():
    hasher = CrossPolytopeHash(np.zeros(20), 1.0, tables=3, bits=9)
    vectors = np.random.default_rng(0).normal(size=(50, 20))
    probed = hasher.buckets(vectors, probes=40)
    assert np.array_equal(probed[:, ::40], hasher.buckets(vectors))
    assert (
        all(len(set(buckets)) == 120 for buckets in probed) and probed.max() < 3 * 2**9
    )


def test_recall_on_sample_table(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table(sample_dir, "embeddings")
    ]
    assert (
        recall(
            jobs.embedding_neighbours(spark, sample_dir).collect(),
            brute_force_top_k(rows),
        )
        >= 0.9
    )


def test_recall_on_untuned_queries_with_varied_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 24)) * rng.uniform(0.5, 3, (6000, 1)) + 5
    vectors[:2000] = vectors[0]
    vectors[2000:2600] = vectors[2000] + rng.normal(size=(600, 24)) / 1000
    rows = list(enumerate(vectors.tolist()))
    df = create_dataframe(spark, rows, "embeddings")
    settings = SearchSettings(tuning_queries=40, block_size=100)
    result = nearest_neighbours(df, df.filter("vec_id % 10 = 0"), settings=settings)
    actual = result.neighbours.collect()
    expected = brute_force_top_k(rows, every=10)
    assert recall(actual, expected) >= 0.9 and result.recall >= settings.recall
    assert result.probes < 16
    assert sorted(map(tuple, actual))[:2000] == expected[:2000]


def test_query_with_too_few_candidates_falls_back_to_full_scan(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(300, 8)).tolist()))
    df = create_dataframe(spark, rows, "embeddings")
    settings = SearchSettings(tables=1, bucket_rows=1, recall=0, block_size=70)
    result = nearest_neighbours(df, df.filter("vec_id % 100 = 0"), 40, settings)
    assert_rows_equal(result.neighbours, brute_force_top_k(rows, k=40))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(100 * idx, vector) for idx, vector in enumerate(invalid_vectors, 1)]
    rows += [
        (None, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (4, [1.0]),
        (5, [9.0, 9.0]),
    ]
    rows += [(3, [1.0, 2.0]), (2, [1.0, -2.0]), (2, [1.0, -2.0]), (5, [4.0, 4.0])]
    df = create_dataframe(
        spark, rows, "embeddings", extra=[*CONFLICTING_COLUMNS, "score"]
    )
    actual = nearest_neighbours(df, df.filter("vec_id % 100 = 0")).neighbours
    assert_rows_equal(
        actual, [(0, 1, 4, 0.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 5, 5.0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(0, [1.0])]])
def test_result_is_empty_without_queries_or_candidates(spark, tmp_path, rows):
    result = jobs.embedding_neighbours(
        spark, write_corpus_tables(tmp_path, embeddings=rows)
    )
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"] and result.isEmpty()
    )
