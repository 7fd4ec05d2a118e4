"""Label documents as good or bad using weak supervision, without ground-truth labels.

Each heuristic labelling function votes good, votes bad or abstains. Their accuracies are estimated
from agreement on overlapping votes using expectation-maximisation (Dawid and Skene, 1979).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmill.llm.blocks import map_text_blocks
from deckmill.llm.regression import sigmoid
from deckmill.llm.words import SYMBOL_PATTERN, TokenizedTexts, line_counts

# Ratios are unreliable below this word count, so all labelling functions abstain.
MIN_WORDS = 10
# Priors for the fraction of good documents and for labelling function accuracy on good and bad
# documents, followed by the prior strength as a pseudo-count of documents.
PRIOR_GOOD = 0.8
PRIOR_ON_GOOD = 0.98
PRIOR_ON_BAD = 0.4
PRIOR_DOCUMENTS = 10
TOLERANCE = 1e-9

# Regexes for the word categories whose ratios are used as features.
WORD_PATTERNS = {
    "symbol_words": SYMBOL_PATTERN,
    "capital_words": r"^\PL*\p{Lu}{2,}\PL*$",
    "letterless_words": r"^\PL+$",
    "emphatic_words": r"[^\pL\pM\pN)\]\x22\x27”’»]{2}$",
    "irregular_words": r"^\PL+$|\p{Lu}{3}|[^\pL\pM\pN]{3}|[^\pL\pM\pN\pP]",
}


@dataclass(frozen=True)
class LabellingFunction:
    """A threshold rule that votes good up to `good_up_to`, bad from `bad_from`, or else abstains.

    `measure` names a ratio feature between 0 and 1: a key of `WORD_PATTERNS`, `repeated_windows`,
    `stuttered_words` or `top_word` (fractions of words), or `repeated_lines` (fraction of lines).
    """

    measure: str
    good_up_to: float
    bad_from: float


LABELLING_FUNCTIONS = (
    LabellingFunction("symbol_words", 0.02, 0.1),
    LabellingFunction("capital_words", 0.05, 0.2),
    LabellingFunction("letterless_words", 0.05, 0.15),
    LabellingFunction("emphatic_words", 0.02, 0.1),
    LabellingFunction("irregular_words", 0.1, 0.2),
    LabellingFunction("repeated_windows", 0.15, 0.4),
    LabellingFunction("stuttered_words", 0.04, 0.15),
    LabellingFunction("top_word", 0.12, 0.25),
    LabellingFunction("repeated_lines", 0.1, 0.3),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labelling function's accuracy on good and bad documents."""

    labellers: Sequence[LabellingFunction]
    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def posterior(self, text_col: Column | str) -> Column:
        """Return P(good | votes) for each text, or `good_share` if all functions abstain."""
        return map_text_blocks(
            lambda texts: pa.array(self.chances(texts)), "double", text_col
        )

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probabilities for a block of texts."""
        return sigmoid(self.log_odds(_compute_votes(texts, self.labellers)))

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        """Return the log odds of the good class per row of votes (1 good, -1 bad, 0 abstain)."""
        good_vote_weights = np.log(self.on_good / (1 - self.on_bad))
        bad_vote_weights = np.log((1 - self.on_good) / self.on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return (
            prior_log_odds
            + (votes > 0) @ good_vote_weights
            + (votes < 0) @ bad_vote_weights
        )


def count_votes(
    docs_df: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    text_col: str = "text",
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vote patterns in the full corpus and the number of distinct texts with each.

    There are at most 3 ** len(labellers) patterns. Duplicates are counted once so that a heavily
    duplicated text is not mistaken for a class of its own.
    """

    def compute_vote_arrays(texts: pa.Array) -> pa.Array:
        return pa.array(_compute_votes(texts, labellers).tolist(), pa.list_(pa.int8()))

    votes_df = docs_df.select(
        map_text_blocks(compute_vote_arrays, "array<tinyint>", text_col),
        F.xxhash64(text_col),
    )
    counts_df = (
        votes_df.toDF("votes", "content")
        .groupBy("votes")
        .agg(F.count_distinct("content"))
    )
    rows = sorted(counts_df.collect())
    patterns = np.array([votes for votes, _ in rows]).reshape(-1, len(labellers))
    return patterns, np.array([count for _, count in rows])


def fit_label_model(
    patterns: np.ndarray,
    counts: np.ndarray,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
) -> LabelModel:
    """Run expectation-maximisation on the vote pattern counts until convergence."""

    def compute_smoothed_rate(
        successes: np.ndarray, failures: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + PRIOR_DOCUMENTS * prior) / (
            successes + failures + PRIOR_DOCUMENTS
        )

    is_good_vote = patterns > 0
    is_bad_vote = patterns < 0
    good_counts = bad_counts = np.zeros(len(patterns))
    while True:
        model = LabelModel(
            labellers,
            compute_smoothed_rate(good_counts.sum(), bad_counts.sum(), PRIOR_GOOD),
            compute_smoothed_rate(
                good_counts @ is_good_vote, good_counts @ is_bad_vote, PRIOR_ON_GOOD
            ),
            compute_smoothed_rate(
                bad_counts @ is_bad_vote, bad_counts @ is_good_vote, PRIOR_ON_BAD
            ),
        )
        previous_counts = np.append(good_counts, bad_counts)
        good_counts = counts * sigmoid(model.log_odds(patterns))
        bad_counts = counts - good_counts
        if (
            np.abs(np.append(good_counts, bad_counts) - previous_counts).sum()
            <= TOLERANCE * counts.sum()
        ):
            return model


def _compute_features(texts: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each text's word count and its ratio features, keyed by name."""
    tokens = TokenizedTexts.of(texts)
    counts = {
        name: tokens.total(pc.match_substring_regex(tokens.vocabulary, pattern))
        for name, pattern in WORD_PATTERNS.items()
    }
    counts["repeated_windows"] = tokens.counts(tokens.in_repeated_window())
    counts["stuttered_words"] = tokens.counts(tokens.repeats_previous())
    counts["top_word"] = np.zeros(len(texts), np.int64)
    text_indices, _, term_counts = tokens.tally(tokens.numbers, len(tokens.vocabulary))
    np.maximum.at(counts["top_word"], text_indices, term_counts)

    n_words = tokens.counts()
    ratios = {name: count / np.maximum(n_words, 1) for name, count in counts.items()}
    n_lines, n_dup_lines = line_counts(texts)
    return n_words, ratios | {"repeated_lines": n_dup_lines / np.maximum(n_lines, 1)}


def _compute_votes(
    texts: pa.Array, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    n_words, features = _compute_features(texts)
    votes = np.zeros((len(texts), len(labellers)), np.int8)
    for labeller_votes, labeller in zip(votes.T, labellers):
        labeller_votes[features[labeller.measure] <= labeller.good_up_to] = 1
        labeller_votes[features[labeller.measure] >= labeller.bad_from] = -1
    votes[n_words < MIN_WORDS] = 0
    return votes
