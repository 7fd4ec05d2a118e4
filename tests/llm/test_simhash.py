from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from deckmill.llm import jobs
from deckmill.llm.hamming_trie import CELL_SIZE, find_hamming_edges
from deckmill.llm.simhash import drop_near_duplicates
from deckmill.sources.files import Scratch
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_unchanged,
    make_document,
    create_dataframe,
    make_edge_case_documents,
    prose,
    write_corpus_tables,
)
from tests.support import assert_rows_equal


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def brute_force_components(values, max_distance: int) -> set[frozenset]:
    edges = (
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(values, edges)


@pytest.fixture(scope="module")
def corpus():
    """Return a (row, fingerprint, fingerprints in its group) tuple for each document."""
    rows = make_edge_case_documents()
    for family in range(12):
        words = prose(100 + family, 600).split(" ")
        for revision in range(6):
            # Each revision edits the previous one, so a family forms a chain.
            words[revision * 70] = f"edit{revision}"
            doc_id = (
                None if (family, revision) == (0, 2) else 1000 - 10 * family - revision
            )
            rows.append(make_document(doc_id, " ".join(words)))
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    group_by_fp = {
        fp: group
        for group in brute_force_components(set(fingerprints), 3)
        for fp in group
    }
    assert max(map(len, group_by_fp.values())) > 2
    return [(row, fp, group_by_fp[fp]) for row, fp in zip(rows, fingerprints)]


def get_min_doc_id(corpus, group) -> int | None:
    ids = [
        row[0]
        for row, _, row_group in corpus
        if row_group == group and row[0] is not None
    ]
    return min(ids, default=None)


def test_groups_match_brute_force(spark, tmp_path, corpus):
    data_dir = write_corpus_tables(tmp_path, documents=[row for row, _, _ in corpus])
    expected = [
        (row[0], f"{fp:016x}", get_min_doc_id(corpus, group))
        for row, fp, group in corpus
    ]
    assert_rows_equal(jobs.simhash_groups(spark, data_dir), expected)


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    docs = create_dataframe(
        spark,
        [row for row, _, _ in corpus],
        extra=[*CONFLICTING_COLUMNS, "fingerprint"],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    group_by_text = {row[1]: group for row, _, group in corpus}
    rows = deduplicated.collect()
    assert (
        len(rows)
        == len({group_by_text[row.text] for row in rows})
        == len(set(group_by_text.values()))
    )
    assert all(
        row.doc_id == get_min_doc_id(corpus, group_by_text[row.text]) for row in rows
    )
    assert_extra_columns_unchanged(rows)


@pytest.mark.parametrize(
    "budget, cell_size", [(0, CELL_SIZE), (3, CELL_SIZE), (3, 60), (7, 300)]
)
def test_trie_components_match_brute_force(spark, budget, cell_size):
    rng = random.Random(budget)
    values = {0, 2**63, 2**64 - 1}
    for cluster_size in (500, 30, 30, 30, 30):
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(2, 6)) for _ in range(cluster_size)
        )
        values |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    signed = np.array(list(values), np.uint64).view(np.int64).tolist()
    fingerprints = spark.createDataFrame([(value,) for value in signed], "bits bigint")
    with Scratch(spark, "test") as scratch:
        edges = find_hamming_edges(fingerprints, budget, scratch, cell_size).collect()
    assert find_connected_components(signed, edges) == brute_force_components(
        signed, budget
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        jobs.simhash_groups(
            spark, write_corpus_tables(tmp_path, documents=[])
        ).collect()
        == []
    )
