"""Approximate distinct player counts per archetype or card.

Distinct counts are not additive, so each group stores a HyperLogLog sketch of its players. Sketches
are fixed-size and mergeable, so any rollup can be computed without rescanning the decks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmill.functions.rates import sum_columns
from deckmill.plans.facts import Facts

# 2^12 registers: at most 4 KB per sketch, and a standard error of about 1.6 percent.
HLL_LG_CONFIG_K = 12


def _sketch_aggregates() -> list[Column]:
    # Hash player names first because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(player_name), {HLL_LG_CONFIG_K})"
    return [F.expr("count(*) AS decks"), F.expr(f"{sketch_expr} AS player_sketch")]


def _estimate_players() -> Column:
    return F.expr("hll_sketch_estimate(hll_union_agg(player_sketch)) AS players")


def build_archetype_sketches(facts: Facts) -> DataFrame:
    """Compute the deck count and player sketch per archetype and period."""
    return (
        facts.classified_decks("set_name")
        .groupBy("set_name", "archetype")
        .agg(*_sketch_aggregates())
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Count decks and estimate distinct players over a cube of period and archetype."""
    level = "element_at(array('set_archetype', 'set', 'archetype', 'all'), 1 + int(grouping_id()))"
    totals = sketches.cube("set_name", "archetype").agg(
        F.expr(f"{level} AS group_level"), *sum_columns("decks"), _estimate_players()
    )
    return totals.select("group_level", "set_name", "archetype", "decks", "players")


def compute_card_reach(facts: Facts, window_months: int = 3) -> DataFrame:
    """Count each card's monthly decks and estimate its distinct players over a trailing window.

    Only months in which the card was played are returned.
    """
    monthly_sketches = (
        facts.decklists("tournament_month")
        .filter("tournament_month IS NOT NULL")
        .selectExpr(
            "player_name", "tournament_month AS played", "explode(cards) AS card_name"
        )
        .groupBy("card_name", "played")
        .agg(*_sketch_aggregates())
    )
    exploded = monthly_sketches.selectExpr(
        "*", f"explode(sequence(0, {window_months - 1})) AS age"
    )
    return (
        exploded.groupBy(
            "card_name", F.expr("add_months(played, age) AS tournament_month")
        )
        .agg(F.expr("sum(decks) FILTER (WHERE age = 0) AS decks"), _estimate_players())
        .filter("decks IS NOT NULL")
    )
