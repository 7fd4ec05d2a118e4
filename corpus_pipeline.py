"""Turn raw documents into training tokens: filter toxicity, deduplicate, redact, mix and tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last return exactly the columns of `documents`; extra columns are dropped. Nulls in any column are
preserved, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmill.llm import jobs, pieces
from deckmill.llm.simhash import drop_near_duplicates
from deckmill.sources.files import Scratch, materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Null and empty texts are treated as having no toxic windows. Duplicate rows are kept or dropped
    together.
    """
    scored = jobs.build_toxicity_model(spark, sf_dir).score(docs.select(COLUMNS))
    return scored.filter(F.col("score") < jobs.TOXICITY_THRESHOLD).select(COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest ID in each near-duplicate group.

    Exact duplicates form one group, as do all texts without words.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update `n_chars`.

    No rows are dropped, and rows without secrets are unchanged.
    """
    scanned = jobs.with_secrets(docs.select(COLUMNS))
    n_chars = F.when(F.size("secrets") > 0, F.length("redacted_text")).otherwise(
        F.col("n_chars")
    )
    return scanned.withColumns(
        {"text": F.col("redacted_text"), "n_chars": n_chars}
    ).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic weights.

    A null source or language is treated as its own category. Duplicate rows are kept or dropped
    together.
    """
    return jobs.with_mix(docs.select(COLUMNS)).filter("sampled").select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing its text with `token_ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if decoding the IDs reproduces the text. All three are null for null text.
    """
    hashed = docs.select(*COLUMNS, F.xxhash64("text").alias("sent"))
    encoded = pieces.encode(hashed, jobs.load_tokenizer(), also_decode=True)
    hash_matches = F.xxhash64("decoded_text") == F.col("sent")
    return encoded.withColumns(
        {
            "n_tokens": F.array_size("token_ids").cast("long"),
            "round_trip": F.when(F.isnotnull("token_ids"), hash_matches),
        }
    ).drop("sent", "decoded_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet to the shared directory and read back by the next
    stage, so losing an executor requires recomputing at most part of one stage.
    """
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = jobs.read_table(spark, sf_dir, "documents")
    with Scratch(spark, "pipeline") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.hold(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
