from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deckmill.llm import jobs
from deckmill.llm.__main__ import main
from deckmill.llm.licenses import scan_licenses
from deckmill.llm.templates import TemplateAutomaton, split_words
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

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The copyright holder is fictional.
ISC = """// Copyright (c) 2021 Ada Example
//
// Permission to use, copy, modify, and/or distribute this software for any purpose with or without
// fee is hereby granted, provided that the above copyright notice and this permission notice appear
// in all copies.
//
// The software is provided "as is" and THE AUTHOR disclaims all warranties with regard to this
// software including all implied warranties of merchantability and fitness. In no event shall
// THE AUTHOR be liable for any special, direct, indirect, or consequential damages or any damages
// whatsoever resulting from loss of use, data or profits, whether in an action of contract,
// negligence or other tortious action, arising out of or in connection with the use or performance
// of this software."""


def get_match_spans(markup: str, text: str) -> list[tuple[int, int]]:
    matches = TemplateAutomaton.compile(markup).search(split_words(text.encode()))
    return [(match.start, match.stop) for match in matches]


def reference_key_phrases(text: str) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@settings(deadline=None, max_examples=300)
@given(st.text("abcd", max_size=12))
def test_automaton_matches_equivalent_regex(letters):
    markup = (
        "<<beginOptional>>d<<endOptional>> a <<beginOptional>>b <<beginOptional>>a<<endOptional>>"
        '<<endOptional>> <<var;name="x";original="d";match="(d( d)?)?">> c'
        " <<beginOptional>>a b<<endOptional>>"
    )
    spans = [
        (start, stop)
        for start in range(len(letters))
        for stop in range(start, len(letters) + 1)
        if re.fullmatch("d?a(ba?)?d{0,2}c(ab)?", letters[start:stop])
    ]
    nested_spans = {
        (a, b)
        for a, b in spans
        for c, d in spans
        if c <= a and b <= d and (a, b) != (c, d)
    }
    assert get_match_spans(markup, " ".join(letters)) == sorted(
        set(spans) - nested_spans
    )


def test_leading_and_trailing_variable_regions_consume_no_words():
    assert get_match_spans(
        '<<var;name="a">> x y <<var;name="b">>', "one X, y. x y two"
    ) == [(1, 3), (3, 5)]


@pytest.mark.parametrize(
    "markup",
    ["", "<<beginOptional>>a", "a<<endOptional>>", "<<beginOptional>>a<<endOptional>>"],
)
def test_rejects_invalid_template(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton.compile(markup)


def test_mandatory_wording_must_match_exactly(spark):
    expected_licenses = {
        ISC: ["isc"],
        ISC.replace("and/or", "and").partition("\n")[2]: ["isc"],
        ISC.replace("any purpose", "any peaceful purpose"): [],
        ISC.replace("special, ", ""): [],
        "It is licensed under the GNU General Public License, version 3.": ["gpl-3"],
        "under the terms of the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
        "Licensed under CC BY-SA 4.0. All rights reserved!": [
            "all-rights-reserved",
            "cc-by-sa",
        ],
    }
    docs = create_dataframe(
        spark,
        [make_document(1, text) for text in expected_licenses],
        extra=[*CONFLICTING_COLUMNS, "licenses"],
    )
    rows = scan_licenses(docs).collect()
    assert {row.text: row.licenses for row in rows} == expected_licenses
    (match,) = next(row.license_matches for row in rows if row.text == ISC)
    assert (match.start, match.stop) == (0, len(split_words(ISC.encode())))
    assert match["values"][:2] == [
        ("copyright", "c 2021 ada example"),
        ("holder", "the author"),
    ]
    assert_extra_columns_unchanged(rows)


def test_variable_region_length_is_limited_only_by_its_pattern(spark):
    # The copyright holders are fictional.
    holders = " and ".join(f"example institute {n}" for n in range(300))
    text = ISC.replace("THE AUTHOR", holders)
    row = scan_licenses(
        create_dataframe(spark, [make_document(1, f"{text}\n{text}")])
    ).first()
    n_words = len(split_words(text.encode()))
    assert row.licenses == ["isc"]
    assert [match[:2] for match in row.license_matches] == [
        (0, n_words),
        (n_words, 2 * n_words),
    ]
    assert all(
        match["values"][1:] == [("holder", holders)] * 2
        for match in row.license_matches
    )
    assert get_match_spans('a <<var;name="x";match=".{0,3}">> b', "a long b a c b") == [
        (3, 6)
    ]


def test_key_phrases_match_brute_force_reference(spark, tmp_path):
    rows = make_edge_case_documents() + [
        make_document(20, prose(1, 50_000) + " Released UNDER the\nMIT-License"),
        make_document(
            21, "cc by nc cc_by_nc, CC BY NCé; Apache License, Version 2.0 cc by"
        ),
        make_document(22, "under the mit license, apache license version 20"),
    ]
    report_df = jobs.license_report(
        spark, write_corpus_tables(tmp_path, documents=rows)
    )
    expected = [(row[0], *reference_key_phrases(row[1] or "")) for row in rows]
    assert_rows_equal(report_df.drop("score"), [(*row, row[-1]) for row in expected])
    assert report_df.filter(
        "score < 0 OR score > 1 OR (score > 0) != (labels != '')"
    ).isEmpty()


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert (
        jobs.license_report(
            spark, write_corpus_tables(tmp_path, documents=[])
        ).collect()
        == []
    )


def test_cli_writes_report(spark, tmp_path):
    data_dir = write_corpus_tables(
        tmp_path, documents=[make_document(1, "Licensed under CC BY 4.0")]
    )
    main(["license_report", data_dir, "--output", f"{data_dir}/report"])
    assert_rows_equal(
        spark.read.parquet(f"{data_dir}/report").select("doc_id", "labels"),
        [(1, "cc-by")],
    )
