from __future__ import annotations

import random
import zlib

import pytest

from deckmill.llm import jobs
from deckmill.llm.toxicity import train_toxicity
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_unchanged,
    make_document,
    create_dataframe,
    make_edge_case_documents,
    prose,
    write_corpus_tables,
)

# Made-up words used as placeholder insults in these tests.
INSULTS = ["grumblefart", "snork", "blargh", "twerpish"]


def insulting(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, n_words).split(" ")
    for position in rng.sample(range(len(words)), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 500)]
DOCUMENTS = [
    make_document(n, (insulting if toxic else prose)(n, 40 + n % 150))
    for n, toxic in LABELS
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (1, 1),
        (2, 0),
        (7, 0),
        (7, 0),
        (9, 0),
        (10, None),
        (None, 1),
        (99_999, 1),
    ]
    docs = create_dataframe(
        spark, DOCUMENTS + make_edge_case_documents(), extra=CONFLICTING_COLUMNS
    )
    return train_toxicity(
        docs,
        create_dataframe(spark, LABELS + edge_case_labels, "labels"),
        sample_size=200,
    )


def test_held_out_predictions_are_correct_despite_flipped_labels(spark, tmp_path):
    labels = [(doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in LABELS]
    data_dir = write_corpus_tables(tmp_path, documents=DOCUMENTS, labels=labels)
    rows = jobs.toxicity_scores(spark, data_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert sorted((row.doc_id, row.predicted) for row in rows) == LABELS


def test_dictionaries_are_class_specific(model):
    assert b"snork" in model.dictionaries.toxic
    assert model.dictionaries.ordinary and b"snork" not in model.dictionaries.ordinary


def test_scores_edge_case_rows(spark, model):
    rows = model.score(
        create_dataframe(
            spark, make_edge_case_documents(), extra=[*CONFLICTING_COLUMNS, "score"]
        )
    ).collect()
    assert len(rows) == len(make_edge_case_documents())
    assert all(0 <= row.score < 0.5 for row in rows)
    assert len({row.score for row in rows if row.n_toxic_windows == 0}) == 1
    assert_extra_columns_unchanged(rows)


def test_detects_insults_at_end_of_long_text_ignoring_case_and_punctuation(
    spark, model
):
    text = prose(7, 5000) + " SNORK!!! " + prose(8, 20) + " |Blargh### "
    assert (
        model.score(create_dataframe(spark, [make_document(1, text)]))
        .first()
        .n_toxic_windows
        == 2
    )


# The insult and the abusive phrase are made up; the words of the phrase are harmless on their own.
@pytest.mark.parametrize("abuse", ["zib", "go rot"])
def test_learns_short_insult_and_phrase_of_benign_words(spark, abuse):
    def make_text(seed: int, toxic: bool) -> str:
        words = prose(seed, 60).split()
        injected_words = ["go", "rot"] * 3 + [abuse] * (2 * toxic)
        for position, word in zip(
            random.Random(seed).sample(range(0, 60, 2), 8), injected_words
        ):
            words[position] = word
        return " ".join(words)

    docs = create_dataframe(
        spark, [make_document(n, make_text(n, toxic)) for n, toxic in LABELS]
    )
    model = train_toxicity(docs, create_dataframe(spark, LABELS, "labels"))
    test_docs = create_dataframe(
        spark, [make_document(n, make_text(n, n % 2)) for n in range(1000, 1040)]
    )
    for row in model.score(test_docs).collect():
        assert (row.score >= jobs.TOXICITY_THRESHOLD) == row.doc_id % 2
    shifted_docs = create_dataframe(
        spark, [make_document(n, "word " * n + abuse) for n in range(17)]
    )
    assert all(row.n_toxic_windows for row in model.score(shifted_docs).collect())


def test_scores_are_zero_when_trained_on_single_class(spark):
    docs = create_dataframe(spark, DOCUMENTS[:5])
    scored = train_toxicity(docs, create_dataframe(spark, [(100, 1)], "labels")).score(
        docs
    )
    assert [row.score for row in scored.collect()] == [0.0] * 5


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus_tables(tmp_path, documents=[], labels=[])
    assert jobs.toxicity_scores(spark, data_dir).collect() == []
