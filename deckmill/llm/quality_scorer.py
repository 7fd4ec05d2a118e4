"""A linear text quality classifier with hashed features, trained on weak rather than manual labels.

Words and word shapes are hashed into a fixed number of buckets. These features capture more than
the labelling functions do, so the model also scores texts on which those functions abstain.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.llm.blocks import iter_blocks, map_text_blocks, to_utf8_bytes
from deckmill.llm.expressions import draw
from deckmill.llm.regression import SparseMatrix, sigmoid, fit_logistic
from deckmill.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    count_votes,
    fit_label_model,
)
from deckmill.llm.words import TokenizedTexts

# Approximate cap on the distinct texts used to fit the linear model. The label model uses all texts.
SAMPLE_SIZE = 24_000
SHARD_SIZE = 3000
# Half the hash buckets are for words and half for shapes. An extra last feature is the intercept.
NUM_HASH_FEATURES = 1 << 16
RIDGE_PENALTY = 1e-4

# A word shape collapses runs of capitals, other letters and digits; other characters are unchanged.
_WORD_SHAPE_RULES = [
    (r"\p{Lu}{2,}", "AA"),
    (r"\p{Lu}", "A"),
    (r"(?:[^\PL\p{Lu}]|\pM)+", "a"),
    (r"\pN+", "0"),
]


@dataclass(frozen=True)
class QualityScorer:
    """Hashed feature weights, and the label model whose posteriors they were trained on."""

    label_model: LabelModel
    weights: np.ndarray

    def score(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Add `score`, the probability of high quality, and `kept`, whether it meets `threshold`.

        The score depends only on the text, so identical texts score the same. Null texts and texts
        without words score 0, and empty input yields an empty DataFrame.
        """
        score = map_text_blocks(self._chances, "double", text_col)
        return docs.withColumn("score", score).withColumn(
            "kept", F.col("score") >= threshold
        )

    def _chances(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        has_words = np.bincount(features.rows, minlength=len(texts)) > 1
        return pa.array(sigmoid(features @ self.weights) * has_words)


def train_quality_scorer(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_size: int = SAMPLE_SIZE,
    text_col: str = "text",
) -> QualityScorer:
    """Estimate labelling function accuracies on all texts, then fit the scorer to the posteriors.

    Training uses a hash-based sample of `sample_size` distinct texts in expectation. Shards are
    fitted in parallel and their weights averaged (Mann et al., 2009). Texts are deduplicated and
    those without words are dropped; if none remain, all weights are zero.
    """
    vote_patterns, counts = count_votes(docs, labelling_functions, text_col)
    label_model = fit_label_model(vote_patterns, counts, labelling_functions)
    n_texts = max(int(counts.sum()), 1)
    n_shards = math.ceil(min(n_texts, sample_size) / SHARD_SIZE)

    def fit_shard(shard: pa.Table) -> pa.Table:
        texts = shard["text"].combine_chunks().sort()
        blocks = iter_blocks(texts, pc.binary_length(texts).to_numpy())
        posteriors = np.concatenate([label_model.chances(block) for block in blocks])
        sample_weights = np.full(len(texts), 1 / len(texts))
        coefs, _ = fit_logistic(
            _extract_features(texts), posteriors, sample_weights, RIDGE_PENALTY
        )
        feature_indices = np.flatnonzero(coefs)
        shard_sizes = np.full_like(feature_indices, len(texts))
        return pa.table(
            {
                "slot": feature_indices,
                "weight": coefs[feature_indices],
                "size": shard_sizes,
            }
        )

    shard_models = (
        docs.select(F.make_valid_utf8(text_col).alias("text"))
        .filter((draw(0, "text") < sample_size / n_texts) & F.col("text").rlike(r"\S"))
        .distinct()
        .withColumn("shard", F.pmod(F.xxhash64("text"), n_shards))
        .groupBy("shard")
        .applyInArrow(fit_shard, "slot bigint, weight double, size bigint")
        .toArrow()
    )
    feature_indices, coefs, shard_sizes = (
        column.to_numpy() for column in shard_models.columns
    )
    n_samples = max(shard_sizes[feature_indices == NUM_HASH_FEATURES].sum(), 1)
    return QualityScorer(
        label_model,
        np.bincount(feature_indices, coefs * shard_sizes, NUM_HASH_FEATURES + 1)
        / n_samples,
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    dict_encoded = strings.dictionary_encode()
    hashes = np.fromiter(
        map(zlib.crc32, to_utf8_bytes(dict_encoded.dictionary)), np.int64
    )
    return hashes[dict_encoded.indices.to_numpy()]


def _extract_features(texts: pa.Array) -> SparseMatrix:
    """Build a sparse matrix with one row per text and one column per feature.

    Each word increments two hash buckets: one for its lowercase form and one for its shape combined
    with its repetition flags. Values are sqrt(bucket count / word count), to normalize for length.
    """
    entries = [
        (
            np.arange(len(texts)),
            np.full(len(texts), NUM_HASH_FEATURES),
            np.ones(len(texts)),
        )
    ]
    n_buckets, row_offset = NUM_HASH_FEATURES // 2, 0
    for block in iter_blocks(texts, pc.binary_length(texts).to_numpy()):
        words = TokenizedTexts.of(block)
        shapes = words.vocabulary
        for pattern, replacement in _WORD_SHAPE_RULES:
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        repetition_flags = 2 * words.in_repeated_window() + words.repeats_previous()
        word_buckets = (
            _hash_strings(pc.utf8_lower(words.vocabulary))[words.numbers] % n_buckets
        )
        shape_buckets = (
            _hash_strings(shapes)[words.numbers] + repetition_flags
        ) % n_buckets + n_buckets
        for rows, buckets, counts in (
            words.tally(word_buckets, NUM_HASH_FEATURES),
            words.tally(shape_buckets, NUM_HASH_FEATURES),
        ):
            entries.append(
                (row_offset + rows, buckets, np.sqrt(counts / words.counts()[rows]))
            )
        row_offset += len(block)
    return SparseMatrix(
        *map(np.concatenate, zip(*entries)), (len(texts), NUM_HASH_FEATURES + 1)
    )
