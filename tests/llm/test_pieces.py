from __future__ import annotations

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from deckmill.llm import jobs, pieces
from deckmill.llm.piece_model import PieceModel
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_unchanged,
    make_document,
    get_final_plan,
    create_dataframe,
    make_edge_case_documents,
    write_corpus_tables,
)
from tests.support import read_table

NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4


@pytest.fixture(scope="module")
def model():
    return jobs.load_tokenizer()


def load_sentencepiece_processor(model: PieceModel) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.serialized)


def build_unigram_model(folder, vocab) -> PieceModel:
    """Build a unigram model from (text, score, piece type) vocabulary entries."""
    model_proto = b""
    for text, score, piece_type in vocab:
        piece_proto = bytes([0x0A, len(text.encode())]) + text.encode()
        piece_proto += b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
        model_proto += bytes([0x0A, len(piece_proto)]) + piece_proto
    (folder / "hand.model").write_bytes(model_proto)
    return PieceModel.load(folder / "hand.model")


def generate_random_texts(alphabet: list[str], count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(count)]


def test_sample_token_ids_match_sentencepiece_and_round_trip(spark, sample_dir, model):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}
    rows = jobs.sentencepiece_round_trip(spark, sample_dir).collect()
    expected = dict(
        zip(texts, load_sentencepiece_processor(model).encode(list(texts.values())))
    )
    assert {row.doc_id: row.token_ids for row in rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize("common_words", [0, 300])
def test_edge_case_token_ids_match_sentencepiece_with_one_shuffle(
    spark, model, common_words
):
    texts = [
        char * length + "x"
        for char in " =a"
        for length in (*range(1, 50), 127, 128, 129, 1000)
    ]
    texts += generate_random_texts(
        [*"aaeinst.  \n1é▁\U000e0041𝔘", "th", "ing", "<s>", "<0x41>"], 300
    )
    rows = make_edge_case_documents() + [make_document(20, text) for text in texts]
    docs = create_dataframe(spark, rows, extra=[*CONFLICTING_COLUMNS, "token_ids"])
    encoded_df = pieces.encode(
        docs.selectExpr("*", "text AS sent"), model, common_words=common_words
    )
    actual = encoded_df.collect()
    reference_encode = load_sentencepiece_processor(model).encode
    assert len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == (
            None if row.sent is None else reference_encode(row.sent)
        ), repr(row.sent)
    assert_extra_columns_unchanged(actual)
    assert get_final_plan(encoded_df).count("Exchange hashpartitioning") == 1


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    scores = {
        "▁": -2,
        "a": -3,
        "b": -3,
        "c": -4,
        "aa": -4,
        "ab": -4.5,
        "bc": -3.25,
        "▁a": -3.5,
    }
    vocab = [
        ("<unk>", 0, UNKNOWN),
        *((text, score, NORMAL) for text, score in scores.items()),
    ]
    unigram_model = build_unigram_model(tmp_path, vocab)
    texts = generate_random_texts([*"aaabc ?"], 200) + ["a" * 301]
    docs = create_dataframe(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    actual = dict(
        pieces.encode(
            docs.select("doc_id", "text"), unigram_model, common_words=10
        ).collect()
    )
    assert actual == dict(
        enumerate(load_sentencepiece_processor(unigram_model).encode(texts))
    )
    single_doc_df = pieces.encode(
        docs.filter("doc_id = 0").select("text"), unigram_model
    )
    assert single_doc_df.collect() == [(actual[0],)]


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError):
        build_unigram_model(
            tmp_path, [("<unk>", 0, UNKNOWN), ("<tool>", 0, USER_DEFINED)]
        )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model):
    rng = random.Random(1)
    candidate_ids = [
        0,
        1,
        2,
        35,
        100,
        198,
        172,
        229,
        133,
        175,
        259,
        264,
        28705,
        5000,
        31999,
    ]
    id_sequences = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(500)]
    expected = [load_sentencepiece_processor(model).decode(id_sequences), [None] * 4]
    id_sequences += [None, [5, None], [-1], [32_000]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_sequences)), "number int, ids array<int>"
    ).coalesce(1)
    actual = dict(ids_df.select("number", pieces.decode("ids", model)).collect())
    assert actual == dict(enumerate(sum(expected, [])))


def test_empty_input_returns_empty_output(spark, tmp_path):
    data_dir = write_corpus_tables(tmp_path, documents=[])
    assert jobs.sentencepiece_round_trip(spark, data_dir).collect() == []
