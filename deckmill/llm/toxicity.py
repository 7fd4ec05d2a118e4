"""Score toxicity by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. Each text is split into
windows of a few words. A window that compresses better with the toxic dictionary than with the
ordinary one indicates toxicity. The byte savings threshold, and the mapping from toxic window count
and text length to a score, are calibrated on out-of-fold documents.

Toxic text is mostly ordinary words, so dictionaries of the most frequent strings would differ only
by noise. Each dictionary instead holds the most discriminative fragments for its class. A fragment
is part of a word or spans a word bigram, so phrases made of ordinary words can be learnt as well.
To support bigrams, each window also includes a short hash code for every word.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmill.functions.ids import temp_column_name
from deckmill.llm.blocks import map_text_blocks
from deckmill.llm.expressions import logistic
from deckmill.llm.regression import fit_logistic
from deckmill.sources.files import Scratch

# Maximum number of labelled documents sampled per class for training.
SAMPLE_SIZE = 4000
# Maximum number of fragments per dictionary.
DICTIONARY_FRAGMENTS = 8192
NUM_FOLDS = 4
WINDOW_WORDS = 8
# Fragment length, which is also the compressor's minimum match length.
FRAGMENT_BYTES = 6
# Minimum ratio of a fragment's frequency in one class to its frequency in the other.
LEANING = 8
# Candidate per-window thresholds for calibration, in bytes saved.
SAVINGS_THRESHOLDS = range(1, 9)
# Keeps the coefficients finite when the classes are perfectly separable.
RIDGE_PENALTY = 0.05

# Cap token length so that windows stay short in any writing system.
_WORD_PATTERN = re.compile(r"[^\W_]{1,32}")
# zstandard stores a block raw unless compression saves a few bytes. Compressible padding ensures
# that even a one-byte saving shows in the output length.
_PADDING = bytes(24)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two zstandard dictionaries."""

    ordinary: bytes = b""
    toxic: bytes = b""

    def window_counts(self, text: Column | str) -> Column:
        """Return an array of window counts: the total, then one per `SAVINGS_THRESHOLDS` value.

        A window counts towards a threshold if the toxic dictionary saves at least that many bytes.
        """
        return map_text_blocks(self._count, "array<bigint>", text)

    def _count(self, texts: pa.Array) -> pa.Array:
        compress_ordinary = _build_compressor(self.ordinary).compress
        compress_toxic = _build_compressor(self.toxic).compress
        counts = []
        for text in texts.to_pylist():
            words = _tokenize(text)
            codes = list(map(_encode_word, words))
            starts = range(0, len(words), WINDOW_WORDS)
            windows = (_encode_window(words, codes, start) for start in starts)
            deltas = (
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            )
            savings = [delta for delta in deltas if delta > 0]
            counts.append(
                [
                    len(starts),
                    *(
                        sum(n >= threshold for n in savings)
                        for threshold in SAVINGS_THRESHOLDS
                    ),
                ]
            )
        return pa.array(counts, pa.list_(pa.int64()))


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, a per-window savings threshold and logistic regression weights.

    The weights are the intercept and the coefficients of three features: whether any window is
    toxic, log toxic window count and log total window count. The last two apply only when at least
    one window is toxic.
    """

    dictionaries: CompressionDictionaries = CompressionDictionaries()
    min_saving: int = 1
    weights: tuple[float, ...] = (-np.inf, 0.0, 0.0, 0.0)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `n_windows`, `n_toxic_windows` and `score`, the probability that the text is toxic.

        The score depends only on the text. All texts without a toxic window, including null and
        empty ones, get the same score. Empty input gives empty output.
        """
        counts_col = temp_column_name()
        n_windows = F.col(counts_col)[0]
        n_toxic = F.col(counts_col)[self.min_saving]
        intercept, has_toxic_coef, toxic_coef, length_coef = self.weights
        weighted_sum = (
            has_toxic_coef
            + toxic_coef * F.log(n_toxic)
            + length_coef * F.log(n_windows)
        )
        score = logistic(intercept + F.when(n_toxic > 0, weighted_sum).otherwise(0.0))
        return (
            docs.withColumn(counts_col, self.dictionaries.window_counts(text))
            .withColumns(
                {"n_windows": n_windows, "n_toxic_windows": n_toxic, "score": score}
            )
            .drop(counts_col)
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on at most `sample_size` labelled documents per class, sampled by a hash of the id.

    Rows with a null id or label are ignored. Labels are deduplicated by id, and an id is toxic if
    any of its labels is. If either class has no documents, the model scores every text 0.
    """
    doc_labels = (
        labels.select(
            F.col(doc_id).alias("id"), F.col(label).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        doc_labels = scratch.hold(doc_labels)
        sample = scratch.hold(
            _sample_by_class(docs.select(doc_id, text), doc_labels, sample_size)
        )
        sample_counts = dict(sample.groupBy("toxic").count().collect())
        if len(sample_counts) < 2:
            return ToxicityModel()
        label_counts = dict(doc_labels.groupBy("toxic").count().collect())
        *cv_dictionaries, dictionaries = _train_dictionaries(
            scratch.hold(_count_fragments(sample))
        )
        out_of_fold_counts = (
            sample.filter(F.col("fold") == fold).select(
                "toxic", fold_dictionaries.window_counts("text")
            )
            for fold, fold_dictionaries in enumerate(cv_dictionaries)
        )
        is_toxic, counts = zip(
            *sorted(reduce(DataFrame.union, out_of_fold_counts).collect())
        )

    # The classes were sampled at different rates, so reweight to restore the class priors.
    sample_weights = np.array(
        [label_counts[cls] / sample_counts[cls] for cls in is_toxic]
    )
    return ToxicityModel(
        dictionaries, *_calibrate(np.array(counts), np.array(is_toxic), sample_weights)
    )


def _tokenize(text: str) -> list[bytes]:
    """Split text into lowercase words, padded so a word plus its trailing space fills a fragment.

    The leading space is not counted because a match on the previous word may have consumed it.
    """
    return [
        word.encode().ljust(FRAGMENT_BYTES - 1, b"_")
        for word in _WORD_PATTERN.findall(text.lower())
    ]


def _encode_word(word: bytes) -> bytes:
    """Hash a word to a code half the length of a fragment.

    The raw characters around a word boundary would match too many other bigrams.
    """
    return zlib.crc32(word).to_bytes(4)[: FRAGMENT_BYTES // 2]


def _encode_window(words: Sequence[bytes], codes: Sequence[bytes], start: int) -> bytes:
    """Encode a window's words, then their codes, plus the next code for the boundary bigram."""
    stop = start + WINDOW_WORDS
    return b" %b %b%b" % (
        b" ".join(words[start:stop]),
        b"".join(codes[start : stop + 1]),
        _PADDING,
    )


def _extract_ngrams(text: str) -> list[tuple[bytes, bytes]]:
    """Return each unigram and bigram, encoded as in a window, paired with the next word."""
    words = _tokenize(text)
    unigrams = (b" %b " % word for word in words)
    bigrams = map(b"".join, pairwise(map(_encode_word, words)))
    return [*zip(unigrams, [*words[1:], b""]), *zip(bigrams, [*words[2:], b""])]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # The fast strategy with a target length leaves literals raw, so only matches save bytes.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=FRAGMENT_BYTES,
        hash_log=17,
        window_log=17,
    )
    # Pad the content because the ends of a dictionary are not indexed.
    padding = b"\x01" * 8
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _sample_by_class(
    docs: DataFrame, doc_labels: DataFrame, sample_size: int
) -> DataFrame:
    ordinary, toxic = (
        doc_labels.filter(F.col("toxic") == cls)
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_size)
        for cls in (False, True)
    )
    return (
        docs.toDF("id", "text")
        .join(F.broadcast(ordinary.union(toxic)), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
        .selectExpr("toxic", "text", f"int(pmod(xxhash64(text), {NUM_FOLDS})) AS fold")
    )


def _count_fragments(sample: DataFrame) -> DataFrame:
    """Count fragments in `ordinary` and `toxic` text, with each fold held out and then overall.

    An n-gram counts once per distinct next word, so that duplicated passages and repetitive text do
    not inflate the counts for a class.
    """
    spans_type = pa.list_(pa.struct({"span": pa.binary(), "next": pa.binary()}))
    spans = map_text_blocks(
        lambda texts: pa.array(map(_extract_ngrams, texts.to_pylist()), spans_type),
        "array<struct<span binary, next binary>>",
        "text",
    )
    fragments = (
        sample.select("toxic", "fold", spans.alias("spans"))
        .selectExpr("toxic", "fold", "inline(spans)")
        .groupBy("toxic", "span", F.hash("next"))
        .agg(F.expr("bit_or(shiftleft(1, fold)) AS folds"))
        .selectExpr(
            "*", f"explode(sequence(1, length(span) - {FRAGMENT_BYTES - 1})) AS start"
        )
    )

    def count_by_split(condition: str) -> Column:
        count_exprs = (
            f"count_if({condition} AND folds != {1 << fold})"
            for fold in range(NUM_FOLDS + 1)
        )
        return F.expr(f"array({', '.join(count_exprs)})")

    fragment = F.expr(f"substring(span, start, {FRAGMENT_BYTES}) AS fragment")
    return fragments.groupBy(fragment).agg(
        count_by_split("NOT toxic").alias("ordinary"),
        count_by_split("toxic").alias("toxic"),
    )


def _train_dictionaries(counts: DataFrame) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by one pair on all folds."""
    splits = range(NUM_FOLDS + 1)
    n_fragments, *totals = counts.select(
        F.count("*"),
        *(
            F.array(*(F.sum(F.col(cls)[split]) for split in splits))
            for cls in ("ordinary", "toxic")
        ),
    ).first()
    if not n_fragments:
        return [CompressionDictionaries() for _ in splits]
    totals = np.array(totals) + 1.0

    # Prefilter at half the required ratio to keep fragments that qualify only with a fold held out.
    rates = [
        F.col(cls)[NUM_FOLDS] / total
        for cls, total in zip(("ordinary", "toxic"), totals[:, -1])
    ]
    candidates = [
        row
        for class_rate, other_rate in (rates, rates[::-1])
        for row in counts.filter(class_rate >= other_rate * LEANING / 2)
        .orderBy(class_rate.desc(), "fragment")
        .take(DICTIONARY_FRAGMENTS)
    ]
    fragments = [bytes(row.fragment) for row in candidates]
    observed = np.array([[row.ordinary, row.toxic] for row in candidates]).reshape(
        -1, 2, len(splits)
    )
    # With this many fragments, a lower log-likelihood ratio is expected to occur by chance.
    min_llr = np.log(n_fragments)
    return [
        _build_dictionaries(fragments, observed[:, :, split], totals[:, split], min_llr)
        for split in splits
    ]


def _build_dictionaries(
    fragments: Sequence[bytes], observed: np.ndarray, totals: np.ndarray, min_llr: float
) -> CompressionDictionaries:
    """Select the most discriminative fragments for each class by log-likelihood ratio (LLR).

    Both dictionaries have the same fragment limit, so neither has a size advantage.
    """
    expected = observed.sum(axis=1, keepdims=True) * totals / totals.sum()
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    llr = (observed * np.log(ratios)).sum(axis=1)
    rates = observed / totals
    is_discriminative = (observed > 0) & (rates >= LEANING * rates[:, ::-1])
    max_fragments = is_discriminative[llr >= min_llr].sum(axis=0).max()
    ranked = np.argsort(-llr, kind="stable")
    selected = (
        ranked[is_discriminative[ranked, cls]][:max_fragments] for cls in (0, 1)
    )
    return CompressionDictionaries(
        *(b"\x01".join(fragments[i] for i in indices) for indices in selected)
    )


def _calibrate(
    counts: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[int, tuple[float, ...]]:
    """Return the savings threshold and logistic regression weights with the lowest loss.

    If several thresholds tie, pick the middle one, which has the largest margin for error.
    """
    # Centre the log length so it does not act as a proxy for having a toxic window.
    mean_log_length = np.log(np.maximum(counts[:, 0], 1)).mean()
    fits = []
    for threshold in SAVINGS_THRESHOLDS:
        has_toxic = counts[:, threshold] > 0
        log_counts = (
            np.log(np.maximum(counts[:, [threshold, 0]], 1)) - [0, mean_log_length]
        ) * has_toxic[:, None]
        features = np.column_stack([np.ones(len(counts)), has_toxic, log_counts])
        coefs, loss = fit_logistic(
            features, is_toxic, sample_weights / sample_weights.mean(), RIDGE_PENALTY
        )
        coefs[1] -= coefs[3] * mean_log_length
        fits.append((loss, threshold, tuple(coefs.tolist())))
    best_fits = [fit[1:] for fit in fits if fit[0] == min(fits)[0]]
    return best_fits[len(best_fits) // 2]
