from __future__ import annotations

import numpy as np
import pytest

from deckmill.llm import jobs
from deckmill.llm.quality_scorer import train_quality_scorer
from deckmill.llm.weak_labels import fit_label_model
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_unchanged,
    make_document,
    create_dataframe,
    make_edge_case_documents,
    prose,
    write_corpus_tables,
)
from tests.support import read_table


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    accuracy_on_bad = np.array([0.6, 0.9, 0.85, 0.7, 0.5])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((200_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.on_bad == pytest.approx(accuracy_on_bad, abs=0.01)


def test_scorer_agrees_with_held_out_labels(spark, sample_dir):
    predictions = dict(
        jobs.quality_scores(spark, sample_dir).select("doc_id", "kept").collect()
    )
    labels = read_table(sample_dir, "labels")
    good_doc_preds, bad_doc_preds = (
        [predictions[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (1, 0)
    )
    assert np.mean(good_doc_preds) >= 0.98 and np.mean(bad_doc_preds) <= 0.1


def test_keeps_clean_documents_and_scores_edge_case_rows(spark):
    clean_rows = [
        make_document(doc_id, prose(doc_id, 30 + doc_id)) for doc_id in range(100, 300)
    ]
    docs = create_dataframe(
        spark,
        clean_rows + make_edge_case_documents(),
        extra=[*CONFLICTING_COLUMNS, "score", "kept"],
    )
    rows = train_quality_scorer(docs, sample_size=150).score(docs).collect()
    assert len(rows) == len(clean_rows) + len(make_edge_case_documents())
    assert all(
        row.kept
        for row in rows
        if row.doc_id in (6, 7, 8, 9) or (row.doc_id or 0) >= 100
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if not (row.text or "").strip()} == {0.0}
    assert_extra_columns_unchanged(rows)


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert (
        jobs.quality_scores(
            spark, write_corpus_tables(tmp_path, documents=[])
        ).collect()
        == []
    )
