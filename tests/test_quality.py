"""Tests that each type of data quality check detects injected violations."""

from __future__ import annotations

import pytest

from deckmill.quality.audits import find_card_identity_violations
from deckmill.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
    passed,
    run_checks,
)
from deckmill.quality.suites import SUITES, find_check
from tests.support import assert_rows_equal

# Maps each check to its violation count and the `n` values of the violating rows.
EXPECTED_VIOLATIONS = {
    NotNull("child", "id"): (2, [4, 5]),
    NotNull("child", "n"): (0, []),
    Unique("child", "id"): (1, [1, 2, 3]),
    UniqueCombination("child", "id,kind"): (2, [1, 2, 4, 5]),
    AcceptedValues("child", "kind", ("a",)): (2, [3, 6]),
    Relationship("child", "id", "parent", severity="warn"): (3, [1, 2, 3]),
}


@pytest.fixture
def models(spark):
    rows = [
        (1, 7, "a"),
        (2, 7, "a"),
        (3, 7, "A"),
        (4, None, None),
        (5, None, None),
        (6, 8, ""),
    ]
    return {
        "child": spark.createDataFrame(rows, "n int, id int, kind string"),
        "parent": spark.createDataFrame([(8,), (8,), (None,)], "id int"),
    }


def test_every_check_reports_its_violations(models):
    expected = [
        (
            "child",
            check.column,
            check.name,
            6,
            count,
            check.severity if count else "pass",
        )
        for check, (count, _) in EXPECTED_VIOLATIONS.items()
    ]
    assert_rows_equal(run_checks(models, list(EXPECTED_VIOLATIONS)), expected)


@pytest.mark.parametrize(
    "check", EXPECTED_VIOLATIONS, ids=lambda check: f"{check.name} {check.column}"
)
def test_check_returns_violating_rows(models, check):
    assert_rows_equal(
        check.violating_rows(models).select("n"),
        [(n,) for n in EXPECTED_VIOLATIONS[check][1]],
    )


def test_suite_passes_with_only_warnings(models):
    failing_check, passing_check, *_, warning_check = EXPECTED_VIOLATIONS
    assert passed(run_checks(models, [passing_check, warning_check]))
    assert not passed(run_checks(models, [failing_check, warning_check]))


def test_suite_sizes_and_unknown_check_lookup():
    assert [len(set(suite)) for suite in SUITES.values()] == [15, 30, 19]
    with pytest.raises(ValueError, match="dim_cards.card_code"):
        find_check("dim_cards", "card_code", "not_null")


def test_detects_violations_of_each_card_identity_rule(spark):
    cards_df = spark.createDataFrame(
        [
            ("1", "Imp", "creature", None),
            ("2", "Imp", "creature", ""),
            ("3", "Lamp", "trainer", "A-1"),
            ("4", "Lamp", "trainer", None),
            ("5", "Chip", "token", "A-1"),
        ],
        "card_id string, card_name string, card_kind string, card_code string",
    )
    assert_rows_equal(
        find_card_identity_violations(cards_df, cards_df),
        [
            ("creature_without_code", "Imp", "creature", 1),
            ("code_on_other_kind", "Lamp", "trainer", 1),
            ("several_ids", "Lamp", "trainer", 2),
        ],
    )
