"""Add token counts and coarse, keyword-based topics to corpora that lack this metadata."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.llm.blocks import map_text_blocks, to_struct_array
from deckmill.llm.words import TokenizedTexts

DEFAULT_TOPIC = "general"
# Lowercase keywords for each topic.
TOPIC_KEYWORDS = {
    "business": "company customer investor market price profit revenue sales".split(),
    "computing": "algorithm compiler database password server software token".split(),
    "health": "disease doctor hospital medicine patient symptoms therapy".split(),
    "law": "contract copyright court law license licensed rights statute".split(),
    "science": "experiment hypothesis molecule physics research species theorem".split(),
    "sport": "championship coach goal league season team tournament".split(),
}


def tag_topics(
    docs: DataFrame,
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
    text: str = "text",
) -> DataFrame:
    """Add `n_tokens` (whitespace-delimited word count) and the `topic` with the most keyword hits.

    Ties go to the topic listed first. Text with no hits, including null or empty text, gets
    `DEFAULT_TOPIC`.
    """
    tags = map_text_blocks(
        partial(_tag_batch, keywords=keywords),
        "struct<n_tokens long, topic string>",
        text,
    )
    return docs.withColumn("topic", tags).withColumns(
        {"n_tokens": F.col("topic.n_tokens"), "topic": F.col("topic.topic")}
    )


def _tag_batch(texts: pa.Array, keywords: Mapping[str, Sequence[str]]) -> pa.Array:
    tokens = TokenizedTexts.of(texts)
    normalized_vocab = pc.utf8_lower(
        pc.ascii_trim(tokens.vocabulary, string.punctuation)
    )
    hits = np.zeros((1 + len(keywords), len(texts)), np.int64)
    for topic_hits, topic_keywords in zip(hits[1:], keywords.values()):
        is_keyword = pc.is_in(
            normalized_vocab, pa.array(topic_keywords, normalized_vocab.type)
        )
        if is_keyword.true_count:
            topic_hits[:] = tokens.total(is_keyword)
    topics = pa.array([DEFAULT_TOPIC, *keywords]).take(hits.argmax(axis=0))
    return to_struct_array(n_tokens=tokens.counts(), topic=topics)
