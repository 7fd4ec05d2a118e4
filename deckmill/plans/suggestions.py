"""Card suggestions for the matchups that an archetype tends to lose.

Match sides are filtered to the difficult matchups and pre-aggregated per deck before being joined
to the decks' cards. The join's fan-out is aggregated again in the same task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.functions.rates import (
    percentage,
    rounded_difference,
    rounded_ratio,
    sum_columns,
)
from deckmill.operators.joins import skew_join
from deckmill.operators.ranking import top_per_group
from deckmill.operators.versions import number_rows
from deckmill.plans.facts import Facts

MATCHUP_KEYS = ["set_name", "archetype", "opponent_archetype"]

# Basic energy cards are excluded from suggestions.
BASIC_ENERGY = (
    "Fire Energy",
    "Water Energy",
    "Grass Energy",
    "Lightning Energy",
    "Psychic Energy",
    "Fighting Energy",
    "Darkness Energy",
    "Metal Energy",
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for identifying difficult matchups and selecting the cards to suggest."""

    min_matchup_sides: int = 10
    losing_below: float = 0.5
    min_card_sides: int = 3
    lift_points_above: float = 5.0
    staple_percent: int = 50
    cards_per_matchup: int = 5


def _matchup_sides(facts: Facts) -> DataFrame:
    classified_sides = facts.pairings("set_name").filter(
        "opponent_archetype IS NOT NULL"
    )
    return classified_sides.selectExpr(
        *MATCHUP_KEYS, "deck_id", "int(result = 'WIN') AS won"
    )


def _find_difficult_matchups(sides: DataFrame, limits: Thresholds) -> DataFrame:
    totals = sides.groupBy(*MATCHUP_KEYS).agg(
        F.expr("count(*) AS total_matches"),
        F.expr("sum(won) AS wins"),
        F.expr("sum(won) / count(*) AS win_rate"),
    )
    return totals.filter(
        f"total_matches >= {limits.min_matchup_sides} AND win_rate < {limits.losing_below}D"
    )


def difficult_matchups(facts: Facts, limits: Thresholds = Thresholds()) -> DataFrame:
    """Return each archetype's frequent matchups with a low `win_rate` (a fraction from 0 to 1)."""
    return _find_difficult_matchups(_matchup_sides(facts), limits)


def _aggregate_card_usage(lines: DataFrame, sides: DataFrame) -> DataFrame:
    """Return the `quantity`, `sides` and `won` totals per deck, matchup and card name.

    Few sides share both deck and matchup, so a map-side aggregation would buffer nearly all rows.
    """
    copies = lines.groupBy("deck_id", "card_name").agg(*sum_columns("quantity"))
    results = sides.groupBy("deck_id", "matchup").agg(
        F.expr("count(*) AS sides"), *sum_columns("won")
    )
    return copies.join(results, "deck_id")


def card_lift(facts: Facts, limits: Thresholds = Thresholds()) -> DataFrame:
    """Compare win rates with and without each card name per difficult matchup in a known period."""
    sides = _matchup_sides(facts).filter("set_name IS NOT NULL")
    if "pairings" not in facts.shared:
        sides = facts.keep(sides, "matchups")
    # Use a numeric matchup id in the large aggregation, where three string keys would be slow.
    numbered_matchups = number_rows(
        _find_difficult_matchups(sides, limits), MATCHUP_KEYS, "matchup", above=0
    )
    matchups = facts.keep(numbered_matchups, "difficult")
    matchup_sides = skew_join(sides, matchups, MATCHUP_KEYS).select(
        "deck_id", "matchup", "won"
    )
    card_stats = (
        facts.per_deck(_aggregate_card_usage, ["card_name"], matchup_sides)
        .groupBy("matchup", "card_name")
        .agg(
            F.expr("sum(sides) AS sample_size"),
            F.expr("sum(won) AS wins_with"),
            F.expr("sum(won * quantity) AS copies_in_wins"),
        )
        .filter(f"sample_size >= {limits.min_card_sides}")
    )
    win_rates = skew_join(card_stats, matchups, ["matchup"]).select(
        "*",
        percentage("wins_with", "sample_size").alias("win_rate_with_card"),
        percentage("wins - wins_with", "total_matches - sample_size").alias(
            "win_rate_without_card"
        ),
    )
    return win_rates.select(
        *MATCHUP_KEYS,
        "card_name",
        "sample_size",
        "win_rate_with_card",
        "win_rate_without_card",
        rounded_difference("win_rate_with_card", "win_rate_without_card").alias(
            "relevance_score"
        ),
        rounded_ratio("copies_in_wins", "wins_with", digits=1).alias(
            "suggested_quantity"
        ),
    )


def matchup_suggestions(
    facts: Facts,
    lift: DataFrame,
    staples: DataFrame,
    usage: DataFrame,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the top cards by `lift` in each matchup, excluding staples and basic energy.

    `staples` and `usage` are the archetype staples and card usage marts. A card is excluded if it
    is a staple of the archetype in any printing, or a staple across all archetypes in every
    printing and period.
    """
    archetype_staples = staples.filter(f"inclusion_rate >= {limits.staple_percent}")
    deck_count = facts.classified_decks().select(F.count("*")).scalar()
    uncommon_cards = (
        usage.groupBy("card_name")
        .agg(
            F.expr("min(decks_containing) AS decks"),
            F.expr("min(card_kind) AS card_kind"),
        )
        .filter(F.col("decks") * 100 < deck_count * limits.staple_percent)
    )
    candidates = (
        lift.filter(f"relevance_score > {limits.lift_points_above}D")
        .filter(~F.col("card_name").isin(*BASIC_ENERGY))
        .join(archetype_staples, ["archetype", "card_name"], "left_anti")
        .join(uncommon_cards, "card_name")
    )
    order = [F.desc("relevance_score"), "card_name"]
    return top_per_group(
        candidates, MATCHUP_KEYS, order, limits.cards_per_matchup
    ).selectExpr(
        *MATCHUP_KEYS,
        "card_name AS suggested_card",
        "card_kind",
        "sample_size",
        "win_rate_with_card",
        "win_rate_without_card",
        "suggested_quantity",
        "relevance_score",
    )
