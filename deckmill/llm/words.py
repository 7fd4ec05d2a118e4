"""Tokenize blocks of texts into word IDs and compute the basic counts used by quality rules.

A word is a sequence of characters delimited by ASCII whitespace.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from deckmill.llm.blocks import map_text_blocks, to_struct_array, to_utf8_bytes

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a block of texts, flattened in order.

    For each word, `numbers` holds its index in `vocabulary` and `owners` the index of its text.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, len(texts)
        )

    def counts(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return each text's word count, or the sum of its per-word `weights` if given."""
        return np.bincount(self.owners, weights, self.n_texts).astype(np.int64)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Look up each word's value by vocabulary index and sum the values per text."""
        return self.counts(vocab_values.to_numpy(zero_copy_only=False)[self.numbers])

    def tally(
        self, keys: np.ndarray, n_keys: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given one key per word, return the sorted distinct (text, key) pairs and their counts."""
        pairs, pair_counts = np.unique(self.owners * n_keys + keys, return_counts=True)
        return *np.divmod(pairs, n_keys), pair_counts

    def in_repeated_window(self, width: int = REPEAT_WINDOW) -> np.ndarray:
        """Flag words in an n-gram of length `width` that occurs more than once in the same text."""
        end_text_indices = self.owners[width - 1 :]
        starts = np.flatnonzero(
            self.owners[: len(end_text_indices)] == end_text_indices
        )
        ngram_ids = self.owners[starts]
        for offset in range(width):
            extended_keys = (
                ngram_ids.astype(np.int64) * len(self.vocabulary)
                + self.numbers[starts + offset]
            )
            ngram_ids = pa.array(extended_keys).dictionary_encode().indices.to_numpy()
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        mask = np.zeros(len(self.numbers), bool)
        for offset in range(width):
            mask[repeated_starts + offset] = True
        return mask

    def repeats_previous(self) -> np.ndarray:
        """Flag words that equal the previous word in the same text."""
        return (np.diff(self.numbers, prepend=-1) == 0) & (
            np.diff(self.owners, prepend=-1) == 0
        )


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text and how many of them duplicate an earlier line."""
    counts = np.zeros((2, len(texts)), np.int64)
    for text_index, text in enumerate(to_utf8_bytes(texts)):
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts[:, text_index] = len(lines), len(lines) - len(set(lines))
    return counts[0], counts[1]


def word_statistics(text_col: Column | str) -> Column:
    """Return a struct of counts over the full text, all zero for null or empty text.

    - `n_words`: number of words.
    - `word_chars`: code points in words.
    - `n_symbols`: characters matching `SYMBOL_PATTERN`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in repeated trigrams, including first occurrences.
    """
    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_text_blocks(_compute_statistics, f"struct<{fields}>", text_col)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts.of(texts)
    return to_struct_array(
        n_words=tokens.counts(),
        word_chars=tokens.total(pc.utf8_length(tokens.vocabulary)),
        n_symbols=pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
        n_dup_lines=line_counts(texts)[1],
        n_repeat_words=tokens.counts(tokens.in_repeated_window()),
    )
