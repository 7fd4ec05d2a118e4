from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from deckmill.llm import jobs
from deckmill.llm.mixing import Margin, fit_mixture
from deckmill.llm.topics import tag_topics
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_unchanged,
    make_document,
    create_dataframe,
    make_edge_case_documents,
    write_corpus_tables,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def docs(spark):
    """Documents skewed toward one source, with language correlated with source."""
    rng = random.Random(0)
    sources = rng.choices(["hot", "books", None, "tiny"], [60, 20, 19, 1], k=20_000)
    columns = {
        "doc_id": range(len(sources)),
        "source": sources,
        "lang": [
            rng.choice(["en", "en", "fr" if source == "hot" else "en", "fr"])
            for source in sources
        ],
        "topic": rng.choices(["law", "sport"], [1, 2], k=len(sources)),
        "n_tokens": [rng.randint(1, 200) for _ in sources],
    }
    return spark.createDataFrame(pa.table(columns))


def sum_tokens_by(rows, group_column: str, weight_column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += row.n_tokens * row[weight_column]
    return totals


def test_mixture_satisfies_all_margins(docs):
    margins = [
        Margin("source", {"hot": 0.4, "books": 0.3, None: 0.3}),
        Margin("lang", {"en": 0.6, "fr": 0.4}),
        Margin("topic", {"law": 0.5}, others=0.5),
    ]
    mixture = fit_mixture(docs, margins, 0.3)
    rows = mixture.draw(docs, ["doc_id"]).collect()
    token_budget = 0.3 * sum(row.n_tokens for row in rows)
    for margin in margins:
        expected, sampled = (
            sum_tokens_by(rows, margin.column, weight_column)
            for weight_column in ("probability", "sampled")
        )
        for value, share in margin.weights.items():
            assert expected[value] == pytest.approx(share * token_budget, rel=1e-6)
            assert sampled[value] == pytest.approx(share * token_budget, rel=0.06)
    assert all(0 <= row.probability <= 1 for row in rows)
    assert not any(row.sampled for row in rows if row.source == "tiny")

    resampled_df = (
        mixture.draw(docs.repartition(3), ["doc_id"]).filter("sampled").select("doc_id")
    )
    assert_rows_equal(resampled_df, [(row.doc_id,) for row in rows if row.sampled])


def test_source_smaller_than_its_target_is_fully_sampled(docs):
    margin = Margin.tempered(docs, "source", exponent=0)
    rows = fit_mixture(docs, [margin], 0.4).draw(docs, ["doc_id"]).collect()
    expected = sum_tokens_by(rows, "source", "probability")
    assert {row.probability for row in rows if row.source == "tiny"} == {1.0}
    assert [expected["books"], expected[None]] == pytest.approx([expected["hot"]] * 2)
    assert expected.total() == pytest.approx(0.4 * sum(row.n_tokens for row in rows))


def test_weights_of_unlisted_values_are_summed_into_others(docs):
    assert Margin.tempered(docs, "source", 0, named=1) == Margin(
        "source", {"hot": 1.0}, others=3.0
    )


def test_first_margin_takes_precedence_on_conflict(docs):
    margins = [Margin("lang", {"en": 1, "fr": 1}), Margin("lang", {"en": 3, "fr": 1})]
    mixture = fit_mixture(docs, margins, 0.2)
    expected = [dict(df.collect()) for df in mixture.expected]
    targets = [dict(df.collect()) for df in mixture.targets]
    assert expected[0] == pytest.approx(targets[0])
    assert expected[1] != pytest.approx(targets[1])


def test_high_cardinality_sources_are_weighted_individually(spark):
    token_counts = [100] * 2000 + [1] * 3000
    rows = [
        make_document(n, "word " * n_tokens, source=f"host{n}")
        for n, n_tokens in enumerate(token_counts)
    ]
    mixed = (
        jobs.with_mix(create_dataframe(spark, rows))
        .select("n_tokens", "probability")
        .collect()
    )
    doc_counts = Counter(
        (n_tokens, round(probability, 9)) for n_tokens, probability in mixed
    )
    assert doc_counts == {(100, 0.4925): 2000, (1, 1.0): 3000}


def test_distributed_raking_satisfies_margins_and_matches_local_raking(spark):
    cells_df = spark.range(6000, numPartitions=2).selectExpr(
        "id",
        "nullif(id DIV 4, 0) AS source",
        "id % 2 AS lang",
        "id DIV 2 % 2 AS topic",
        "(1 + id DIV 4 % 40) * (20 + id % 4 * 5 + pmod(hash(id), 5)) AS n_tokens",
    )
    margins = [
        Margin.tempered(cells_df, *margin) for margin in jobs.MIX_EXPONENTS.items()
    ]
    distributed_mixture = fit_mixture(cells_df, margins, 0.07, local_cells=0)
    for expected_df, targets_df in zip(
        distributed_mixture.expected, distributed_mixture.targets
    ):
        assert dict(expected_df.collect()) == pytest.approx(dict(targets_df.collect()))
    distributed_probs, local_probs = (
        dict(mixture.draw(cells_df, ["id"]).select("id", "probability").collect())
        for mixture in (distributed_mixture, fit_mixture(cells_df, margins, 0.07))
    )
    assert distributed_probs == pytest.approx(local_probs, rel=1e-8)
    assert (
        len(distributed_probs) == 6000
        and 0 < min(distributed_probs.values()) < max(distributed_probs.values()) == 1
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        Margin("lang", {"en": -1})


def test_assigns_topic_with_most_keyword_matches(spark):
    texts = [None, "plain words", "The Court, (court) team.", "team court"]
    tagged_df = tag_topics(
        create_dataframe(
            spark, [make_document(n, text) for n, text in enumerate(texts)]
        )
    )
    expected = [(0, 0, "general"), (1, 2, "general"), (2, 4, "law"), (3, 2, "law")]
    assert_rows_equal(tagged_df.select("doc_id", "n_tokens", "topic"), expected)


def test_edge_case_rows_get_valid_sampling_probability(spark):
    extra_columns = [*CONFLICTING_COLUMNS, "topic", "n_tokens", "sampled"]
    rows = jobs.with_mix(
        create_dataframe(spark, make_edge_case_documents(), extra=extra_columns)
    ).collect()
    assert len(rows) == len(make_edge_case_documents())
    assert all(0 <= row.probability <= 1 and row.sampled is not None for row in rows)
    assert len({(row.text, row.sampled) for row in rows if row.doc_id == 7}) == 2
    assert_extra_columns_unchanged(rows)


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert (
        jobs.source_mix(spark, write_corpus_tables(tmp_path, documents=[])).collect()
        == []
    )
