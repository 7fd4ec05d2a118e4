"""Jobs that run each corpus operator with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding), each as `<table>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmill.llm import pieces
from deckmill.llm.licenses import KEY_PHRASE, scan_licenses
from deckmill.llm.line_frequency import remove_frequent_lines
from deckmill.llm.mixing import Margin, fit_mixture
from deckmill.llm.piece_model import PieceModel
from deckmill.llm.quality_scorer import train_quality_scorer
from deckmill.llm.secret_examples import generate_synthetic_findings
from deckmill.llm.secret_scan import scan_secrets, train_secret_forest
from deckmill.llm.simhash import find_near_duplicate_groups
from deckmill.llm.topics import tag_topics
from deckmill.llm.toxicity import ToxicityModel, train_toxicity
from deckmill.llm.vector_search import nearest_neighbours
from deckmill.llm.warc import WarcArchive
from deckmill.llm.words import word_statistics
from deckmill.sources.files import Scratch

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "piece_bpe_32k.model"
# Sample half of all tokens, weighting sources equally and slightly upweighting the less common
# languages and topics.
MIX_TOKEN_SHARE = 0.5
MIX_EXPONENTS = {"source": 0.0, "lang": 0.8, "topic": 0.9}
QUERY_SAMPLE_INTERVAL = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the quality filters.

    A document fails if it is too short, too repetitive, or mostly boilerplate from its source.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "counts", word_statistics("text")
    )
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return remove_frequent_lines(docs).select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        "n_removed_lines",
        "n_removed_chars",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC to `folder` or a scratch folder, and read back their metadata."""
    archive = WarcArchive(spark, folder or Scratch(spark, "warc").location)
    archive.write(read_table(spark, data_dir, "pages"))
    return archive.read_pages().select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def load_tokenizer(path: str | None = None) -> PieceModel:
    """Load the model from `path`, defaulting to `TOKENIZER_FILE` under `$TOKENIZER_DIR`."""
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize each document and check whether its token ids decode to the original text."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("sent"))
    return pieces.encode(docs, load_tokenizer(tokenizer), also_decode=True).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.xxhash64("decoded_text") == F.col("sent")).alias("round_trip"),
    )


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    scored = build_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_windows",
        "n_toxic_windows",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licences per document; `base` columns and word offsets cover key phrases only."""
    phrases = F.filter("license_matches", lambda match: match["kind"] == KEY_PHRASE)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(phrases["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


def with_secrets(docs: DataFrame) -> DataFrame:
    """Scan for secrets with a forest trained on synthetic findings, using `source` as the path."""
    forest = train_secret_forest(generate_synthetic_findings(docs.sparkSession))
    return scan_secrets(docs, forest, path="source")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret locations and redacted text of each document."""
    return with_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").alias("n_secrets"),
        "secrets",
        "redacted_text",
    )


def with_mix(docs: DataFrame) -> DataFrame:
    """Tag documents with token count and topic, then sample them according to `MIX_EXPONENTS`."""
    tagged = tag_topics(docs)
    with Scratch(docs.sparkSession, "mix") as scratch:
        totals = tagged.groupBy(*MIX_EXPONENTS).agg(F.sum("n_tokens").alias("n_tokens"))
        totals = scratch.hold(totals)
        margins = [Margin.tempered(totals, *margin) for margin in MIX_EXPONENTS.items()]
        return fit_mixture(totals, margins, MIX_TOKEN_SHARE).draw(tagged)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was sampled."""
    return with_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", *MIX_EXPONENTS, "n_tokens", "probability", "sampled"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours for each `vec_id` divisible by `QUERY_SAMPLE_INTERVAL`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    ).neighbours


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the unlabelled corpus."""
    docs = read_table(spark, data_dir, "documents")
    return train_quality_scorer(docs).score(docs).select("doc_id", "score", "kept")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
