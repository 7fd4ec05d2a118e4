"""Tests for JSON line validation, using Python's JSON parser as the reference."""

from __future__ import annotations

import datetime as dt
import json
import random

from deckmill.sources.load_files import parse_lines
from deckmill.sources.schemas import SCHEMAS
from tests.support import assert_rows_equal

# Synthetic deck record that the fuzz test truncates and mutates.
DECK_JSON = json.dumps(
    {
        "tournament": "Café \\ cup",
        "extra": {"a": [1.5, None, True]},
        "decklist": [{"name": "Key", "code": None, "quantity": 12, "kind": "trainer"}]
        * 2,
        "player": "ann",
    }
)


def reference_rejection_reason(line):
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return "bad_json"
    if not isinstance(record, dict):
        return "bad_json"
    if any(record.get(field) is None for field in ("tournament", "player", "decklist")):
        return "missing_field"
    is_valid_decklist = isinstance(record["decklist"], list) and all(
        isinstance(card, dict)
        and None not in (card.get("name"), card.get("kind"))
        and type(card.get("quantity")) is int
        and -(2**31) <= card["quantity"] < 2**31
        for card in record["decklist"]
    )
    return None if is_valid_decklist else "bad_card"


def test_rejection_reasons_match_strict_parser_on_corrupted_lines(spark):
    rng = random.Random(5)
    tokens = [
        *"{}[],:\"'\\ \t0-.e/",
        "",
        "null",
        "NaN",
        "9999999999",
        '"x":1',
        '{"_seal":"1"}',
    ]
    lines = [DECK_JSON[:end] for end in range(len(DECK_JSON) + 1)]
    for _ in range(6000):
        line = DECK_JSON
        for _ in range(rng.choice([1, 1, 2])):
            at = rng.randrange(len(line) + 1)
            line = (
                line[:at]
                + rng.choice(tokens)
                + line[at + rng.choice([0, 0, 1, 2, 9]) :]
            )
        lines.append(line)
    at = dt.datetime(2026, 1, 1)
    rows = [
        (line_id, 1, at, "participant_deck", line) for line_id, line in enumerate(lines)
    ]
    parsed_rows = parse_lines(
        spark.createDataFrame(rows, SCHEMAS["load_lines"])
    ).collect()
    mismatches = [
        (lines[row.line_id], row.reason)
        for row in parsed_rows
        if row.reason != reference_rejection_reason(lines[row.line_id])
    ]
    assert mismatches == []


def test_non_string_values_in_string_fields_are_read_as_json_text(spark):
    line = '{"tournament": {"a": [1]}, "Round": 3, "P1": true, "P2": "\\u00e9", "Result": -1.5}'
    rows = [(1, 1, dt.datetime(2026, 1, 1), "participant_matches", line)]
    parsed_df = parse_lines(spark.createDataFrame(rows, SCHEMAS["load_lines"]))
    fields_df = parsed_df.select("tournament", "round", "p1", "p2", "result", "reason")
    assert_rows_equal(fields_df, [('{"a":[1]}', "3", "true", "é", "-1.5", None)])


def test_numbers_in_string_fields_keep_original_formatting(spark):
    cards = '[{"name": 2.50, "code": "7.0,", "quantity": 4, "kind": [1E+2, -0]}]'
    lines = [
        '{"tournament": "a\\" 1.50,", "Round": 12345678.5, "P1": 1.50 , "P2": 1e2, "Result": -0.0}',
        f'{{"tournament": 0.10, "player": {{"a": 1.0e-3}}, "decklist": {cards}}}',
    ]
    rows = [
        (line_id, 1, dt.datetime(2026, 1, 1), f"participant_{table}", lines[line_id])
        for line_id, table in enumerate(["matches", "deck"])
    ]
    game, deck = sorted(
        parse_lines(spark.createDataFrame(rows, SCHEMAS["load_lines"])).collect()
    )
    assert (game.tournament, game.round) == ('a" 1.50,', "12345678.5")
    assert (game.p1, game.p2, game.result) == ("1.50", "1e2", "-0.0")
    assert (deck.tournament, deck.player) == ("0.10", '{"a":1.0e-3}')
    assert deck.decklist == [("2.50", "7.0,", 4, "[1E+2,-0]")]
