from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deckmill.llm import jobs
from deckmill.llm.line_frequency import LineThresholds, remove_frequent_lines
from deckmill.llm.words import TokenizedTexts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_unchanged,
    make_document,
    create_dataframe,
    make_edge_case_documents,
    prose,
    write_corpus_tables,
)
from tests.support import assert_rows_equal

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_words(text: str) -> int:
    words = WORD_PATTERN.findall(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def reference_statistics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    failed = len(words) < 50 or 100 * repeated_words(text) > 50 * len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    repetition_counts = len(lines) - len(set(lines)), repeated_words(text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        *repetition_counts,
        failed,
        not failed,
    )


@settings(deadline=None)
@given(st.lists(st.text("ab \n\x0b ", max_size=30), min_size=1, max_size=5))
def test_repeated_ngrams_do_not_cross_document_boundaries(texts):
    tokenized = TokenizedTexts.of(pa.array(texts))
    assert list(tokenized.counts(tokenized.in_repeated_window())) == list(
        map(repeated_words, texts)
    )


def test_word_statistics_match_reference_on_edge_cases(spark, tmp_path):
    data_dir = write_corpus_tables(tmp_path, documents=make_edge_case_documents())
    expected = [
        (row[0], *reference_statistics(row[1] or ""), 0, 0)
        for row in make_edge_case_documents()
    ]
    assert_rows_equal(jobs.line_frequency_rules(spark, data_dir), expected)


def test_removes_lines_above_either_threshold_and_flags_depleted_documents(spark):
    bodies = {doc_id: prose(100 + doc_id, 40) for doc_id in range(100, 130)}
    menus = ["Home | Page 1", "HOME - page 22!", "  home page 333"]
    rows = [
        # The line appears in three documents on one host and two on another; the host threshold is two.
        make_document(100, f"{menus[0]}\n{bodies[100]}\n{menus[0]}", source="a"),
        make_document(101, f"{menus[1]}\n{bodies[101]}\n{menus[1]}", source="a"),
        make_document(102, f"{menus[2]}\nToo little is left.", source="a"),
        *(make_document(n, f"{menus[0]}\n{bodies[n]}", source="b") for n in (103, 104)),
        # Six hosts share a line; the corpus threshold is five. Punctuation-only lines are always kept.
        *(
            make_document(n, f"{bodies[n]}\n\n---\nWe use cookies", source=str(n))
            for n in range(110, 116)
        ),
        *(
            make_document(n, f"No host\n{bodies[n]}", source=None)
            for n in range(120, 123)
        ),
        # Exact duplicates count as one document.
        *(make_document(n, bodies[125], source="a") for n in range(125, 135)),
    ]
    thresholds = LineThresholds(
        host_documents=2, corpus_documents=5, min_chars=20, min_share=0.25
    )
    docs = create_dataframe(
        spark,
        rows + rows[:1] + make_edge_case_documents(),
        extra=[*CONFLICTING_COLUMNS, "depleted"],
    )
    actual = remove_frequent_lines(docs, thresholds).collect()

    expected = {
        100: (bodies[100], 2),
        101: (bodies[101], 2),
        102: ("Too little is left.", 1),
    }
    expected |= {n: (f"{bodies[n]}\n\n---", 1) for n in range(110, 116)}
    expected |= {n: (bodies[n], 1) for n in range(120, 123)}
    assert len(actual) == len(rows) + 1 + len(make_edge_case_documents())
    for row in actual:
        assert (row.clean_text, row.n_removed_lines) == expected.get(
            row.doc_id, (row.text, 0)
        )
        assert row.depleted is (row.doc_id == 102)
    assert_extra_columns_unchanged(actual)


def test_rejects_mostly_boilerplate_document(spark, tmp_path):
    boilerplate = prose(0, 100)
    rows = [
        make_document(n, f"{boilerplate}\n{prose(n, 10 if n == 1 else 100)}")
        for n in range(1, 13)
    ]
    result_df = jobs.line_frequency_rules(
        spark, write_corpus_tables(tmp_path, documents=rows)
    )
    assert_rows_equal(
        result_df.filter("NOT kept").select("doc_id", "base_failed"), [(1, False)]
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert (
        jobs.line_frequency_rules(
            spark, write_corpus_tables(tmp_path, documents=[])
        ).collect()
        == []
    )
