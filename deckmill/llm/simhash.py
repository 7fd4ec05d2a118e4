"""Find and remove near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmill.functions.ids import temp_column_name
from deckmill.llm.blocks import map_text_blocks, to_utf8_bytes
from deckmill.llm.expressions import quoted
from deckmill.llm.hamming_trie import find_hamming_edges
from deckmill.operators.components import connected_components
from deckmill.operators.joins import skew_join
from deckmill.operators.ranking import top_per_group
from deckmill.sources.files import Scratch, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column, as a bigint.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates. Text with fewer than `shingle_words`
    words forms a single shingle. Null or blank text has fingerprint zero.
    """
    return map_text_blocks(
        partial(_compute_fingerprints, width=shingle_words), "bigint", text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Groups are the connected components of the graph that links fingerprints within Hamming distance
    `max_distance`. Null and blank texts share a fingerprint, so they fall in the same group.
    Duplicate rows are preserved. Rows with a null id still connect their neighbours, but
    `component_id` is null only if every id in the group is null. Empty input gives empty output.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words, doc_id, text)
    members = _group_fingerprints(fingerprints, max_distance)
    component_ids = members.groupBy("group").agg(
        F.min("first.doc_id").alias("component_id")
    )
    components = skew_join(members.drop("first"), component_ids, ["group"])
    return skew_join(fingerprints, components, ["fingerprint"]).select(
        "row.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each group from `find_near_duplicate_groups`.

    Ties on id are broken by hashes of the other columns, so exactly one row per group remains.
    """
    members = _group_fingerprints(
        _fingerprint_documents(docs, shingle_words, doc_id, text), max_distance
    )
    key_col = temp_column_name()
    rank_col = temp_column_name()
    canonical_keys = members.groupBy("group").agg(F.min("first").alias(key_col))
    metadata_json = F.to_json(
        F.struct(*[quoted(name) for name in docs.columns if name != text])
    )
    deduplicated = top_per_group(
        docs.withColumn(key_col, _row_key(doc_id, text)),
        [key_col],
        [F.xxhash64(metadata_json)],
        1,
        rank_col,
    )
    return deduplicated.join(canonical_keys.select(key_col), key_col, "left_semi").drop(
        key_col, rank_col
    )


def _row_key(doc_id: str, text: str) -> Column:
    """Build a key that sorts by id, nulls last, with a text hash to distinguish duplicate ids."""
    return F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("content"),
    )


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, doc_id: str, text: str
) -> DataFrame:
    fingerprints = docs.select(_row_key(doc_id, text), simhash(text, shingle_words))
    return materialize(fingerprints.toDF("row", "fingerprint"), "fingerprints")


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum row key (`first`) and `group` id."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("row").alias("first")),
        "fingerprints",
    )
    with Scratch(fingerprints.sparkSession, "trie") as scratch:
        edges = find_hamming_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, scratch
        )
        roots = connected_components(edges).toDF("fingerprint", "root")
    return distinct_fingerprints.join(roots, "fingerprint", "left").selectExpr(
        "fingerprint", "first", "coalesce(root, fingerprint) AS group"
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for bits, text in zip(majority_bits, to_utf8_bytes(texts)):
        words = text.lower().split()
        shifted = (
            islice(words, start, None) for start in range(min(width, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            batch_bytes = hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            bit_counts += (
                np.unpackbits(batch_bytes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
            )
        bits[:] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(majority_bits).view(np.int64))
