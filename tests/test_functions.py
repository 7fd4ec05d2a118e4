"""Tests for surrogate keys, rounding and parsing of malformed text."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import ROUND_HALF_UP, Decimal

from deckmill.functions import rates, text
from deckmill.functions.ids import NULL_PLACEHOLDER, surrogate_key
from tests.support import assert_rows_equal


def test_surrogate_key_hashes_columns_in_order(spark):
    df = spark.createDataFrame([("Ñu", 7, None)], "a string, b bigint, c string")
    expected = hashlib.md5(f"7-Ñu-{NULL_PLACEHOLDER}".encode()).hexdigest()
    assert_rows_equal(df.select(surrogate_key("b", "a", "c")), [(expected,)])


def test_ratios_match_decimal_half_up_rounding(spark):
    pairs = [
        (num, denom) for num in range(-60, 210) for denom in (1, 3, 8, 40, 200, 4000)
    ]
    pairs.append((10**13 + 1, 8 * 10**13))

    def round_ratio(num, denom):
        return float((Decimal(num) / denom).quantize(Decimal("0.01"), ROUND_HALF_UP))

    ratios_df = spark.createDataFrame(
        [*pairs, (1, 0)], "top bigint, bottom bigint"
    ).select(
        "*", rates.rounded_ratio("top", "bottom"), rates.percentage("top", "bottom")
    )
    expected = [
        (num, denom, round_ratio(num, denom), round_ratio(100 * num, denom))
        for num, denom in pairs
    ]
    assert_rows_equal(ratios_df, [*expected, (1, 0, None, None)], tolerance=0)


def test_differences_and_means_of_rounded_values_are_exact(spark):
    df = spark.createDataFrame(
        [("a", 0.1), ("a", 0.2), ("b", 0.15), ("b", None), ("c", None)],
        "k string, v double",
    )
    means_df = df.groupBy("k").agg(rates.mean_of_rounded("v"))
    assert_rows_equal(means_df, [("a", 0.15), ("b", 0.15), ("c", None)], tolerance=0)
    difference_df = spark.range(1).select(rates.rounded_difference("33.34D", "28.34D"))
    assert_rows_equal(difference_df, [(5.0,)], tolerance=0)


def test_parses_only_valid_dates_in_exact_format(spark):
    valid_dates = {
        "2024-02-29": dt.date(2024, 2, 29),
        "2026-01-31T23:59:59-11:00": dt.date(2026, 1, 31),
        "0001-01-01T": dt.date.min,
    }
    invalid_dates = [
        None,
        "",
        "2025-02-29",
        "2026-1-05",
        "2026-01-05 10:00",
        "2026-01-05\n",
        "T",
    ]
    expected = [*valid_dates.items(), *((value, None) for value in invalid_dates)]
    df = spark.createDataFrame([row[:1] for row in expected], "v string")
    assert_rows_equal(df.select("v", text.parse_timestamp_date("v")), expected)


def test_parses_win_loss_record_from_start_of_string(spark):
    expected = [
        ("3 - 0 - 12drop", 3, 0, 12),
        ("3 - 0", None, None, None),
        (" 3 - 0 - 1", None, None, None),
        ("3 - 0 - 1234567890", None, None, None),
    ]
    df = spark.createDataFrame([row[:1] for row in expected], "v string")
    assert_rows_equal(df.select("v", *text.parse_win_loss_record("v")), expected)
