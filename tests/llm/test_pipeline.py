from __future__ import annotations

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from deckmill.llm import jobs
from deckmill.llm.secret_scan import REDACTION_MARKER
from tests.llm.corpus import (
    make_document,
    create_dataframe,
    make_edge_case_documents,
    prose,
    write_corpus_tables,
)
from tests.llm.test_toxicity import DOCUMENTS, LABELS

# Fake access token, not a real credential.
TOKEN = "3f9c1b7e5a2d4068bc91e7f3a5d20846c1b9e7d3"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    text_with_secret = f'{prose(900, 80)} token = "{TOKEN}" {prose(901, 30)}'
    near_duplicates = [
        make_document(601, prose(600, 2000)),
        make_document(602, prose(600, 2000).upper() + " more"),
    ]
    rows = [
        *DOCUMENTS,
        *make_edge_case_documents(),
        *near_duplicates,
        make_document(603, text_with_secret),
    ]
    data_dir = write_corpus_tables(tmp_path, documents=rows, labels=LABELS)

    docs = create_dataframe(spark, rows, extra=["score", "sampled", "secrets"])
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())
        assert (
            name == "sentencepiece" or docs.dtypes == create_dataframe(spark, []).dtypes
        )
    non_toxic, deduplicated, redacted, mixed, encoded = stage_outputs

    toxic_ids = {doc_id for doc_id, is_toxic in LABELS if is_toxic}
    assert Counter(non_toxic) == Counter(row for row in rows if row[0] not in toxic_ids)
    assert {row.doc_id for row in non_toxic} - {row.doc_id for row in deduplicated} == {
        2,
        3,
        8,
        602,
    }
    assert len(set(deduplicated)) == len(deduplicated) == len(redacted)
    assert set(redacted) - set(deduplicated) == {
        make_document(603, text_with_secret.replace(TOKEN, REDACTION_MARKER))
    }
    assert set() < set(mixed) < set(redacted)
    reference_encode = SentencePieceProcessor(
        model_proto=jobs.load_tokenizer().serialized
    ).encode
    assert sorted(repr((row.doc_id, row.token_ids)) for row in encoded) == sorted(
        repr((row.doc_id, None if row.text is None else reference_encode(row.text)))
        for row in mixed
    )


def test_encode_tokens_reports_round_trip_status(spark, tmp_path):
    # SentencePiece's word boundary marker (U+2581) decodes to a space, so it does not round-trip.
    texts = [prose(1, 30), "naïve 日本語 🙂", "", "one\u2581two", None]
    docs = create_dataframe(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    )
    encoded_df = corpus_pipeline.encode_tokens(spark, docs, str(tmp_path))
    round_trips = {row.doc_id: row.round_trip for row in encoded_df.collect()}
    assert round_trips == {0: True, 1: True, 2: True, 3: False, 4: None}


def test_empty_input_returns_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(
        spark, write_corpus_tables(tmp_path, documents=[], labels=[])
    )
    assert "token_ids" in result_df.columns and result_df.isEmpty()
