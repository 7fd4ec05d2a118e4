"""Joins for hot keys, nullable keys and calendar periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.functions.ids import temp_column_name

# Dates from this year on share one join key, so that the open last period is cut into few rows.
LAST_YEAR = 2100


def skew_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts, of which one key may hold a large part, to a lookup of any size.

    Adaptive execution broadcasts the lookup if it measures small, and otherwise splits a hot
    key over many tasks. It can split only if both sides are shuffled for the join itself, which
    a lookup that was just grouped by the same key is not. Joining on the key's hash as well
    makes sure that both are.
    """
    name = temp_column_name()
    key_hash = f"xxhash64({', '.join(on)}) AS {name}"
    joined = facts.selectExpr("*", key_hash).join(
        lookup.selectExpr("*", key_hash), [name, *on], how
    )
    return joined.drop(name)


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    same_key = " AND ".join(f"{column} <=> _other_{column}" for column in keys.columns)
    others = keys.toDF(*[f"_other_{column}" for column in keys.columns])
    return rows.join(others, F.expr(same_key), how)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that agree with some row of `keys` in all its columns; null equals null."""
    return _filter_by_keys(rows, keys, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that `with_keys` leaves out."""
    return _filter_by_keys(rows, keys, "left_anti")


def as_of_join(
    facts: DataFrame, calendar: DataFrame, date: str, start: str, tie_break: str
) -> DataFrame:
    """As-of join: add to each fact the calendar row that started last on or before its date.

    Among rows of one day the least `tie_break` wins. A fact without a date, or before every
    start, gets nulls. The calendar is a lookup that does not grow with the facts, and only it
    is sorted. Its periods are cut into years, so each fact meets the few periods of its own
    year in an equi-join and is neither multiplied nor ranked.
    """
    next_start = f"lead({start}) OVER (ORDER BY {start}, {tie_break} DESC)"
    first, last, own = (
        f"least(year({day}), {LAST_YEAR})" for day in (start, "_until", date)
    )
    periods = (
        calendar.selectExpr("*", f"{next_start} AS _until")
        .filter(f"_until IS NULL OR _until > {start}")
        .selectExpr("*", f"explode(sequence({first}, {last})) AS _year")
    )
    within = (
        f"{own} = _year AND {date} >= {start} AND (_until IS NULL OR {date} < _until)"
    )
    return facts.join(periods, F.expr(within), "left").drop("_year", "_until")
