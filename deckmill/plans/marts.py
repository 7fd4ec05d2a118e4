"""Data marts for match results and card usage.

Rates are percentages rounded to two decimals unless a docstring says otherwise. Where the
opponent is not needed, match sides are pre-aggregated to one row per player and tournament
before being joined to the decks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.functions.rates import (
    OUTCOME_COLUMNS,
    outcome_counts,
    percentage,
    rounded_ratio,
    sum_columns,
)
from deckmill.operators.joins import skew_join
from deckmill.plans.facts import Facts

UNKNOWN_OPPONENT = "Unknown"

_CARD_COLUMNS = ("card_name", "card_code", "card_kind")


def archetype_stats(facts: Facts) -> DataFrame:
    """Aggregate results by archetype variant and card-set period."""
    decks = facts.results("archetype", "sub_archetype", "set_name")
    played_decks = decks.filter("archetype IS NOT NULL AND total_matches IS NOT NULL")
    totals = played_decks.groupBy("set_name", "archetype", "sub_archetype").agg(
        *sum_columns(*OUTCOME_COLUMNS)
    )
    return totals.withColumn("win_rate", percentage("wins", "total_matches"))


def archetype_matchups(facts: Facts) -> DataFrame:
    """Aggregate head-to-head variant results by period; unclassified opponents are 'Unknown'."""
    matchups = facts.pairings("sub_archetype", "set_name").groupBy(
        "set_name",
        F.expr("archetype AS p1_archetype"),
        F.expr("sub_archetype AS p1_sub_archetype"),
        F.expr(f"coalesce(opponent_archetype, '{UNKNOWN_OPPONENT}') AS p2_archetype"),
        F.expr(
            f"coalesce(opponent_sub_archetype, '{UNKNOWN_OPPONENT}') AS p2_sub_archetype"
        ),
    )
    return matchups.agg(*outcome_counts()).select(
        "*",
        percentage("wins + ties", "total_matches").alias("win_ties_rate"),
        percentage("wins", "total_matches").alias("win_no_ties_rate"),
    )


def cards_used(facts: Facts) -> DataFrame:
    """Count the copies of each card and the decks containing it, per card-set period."""
    return facts.card_totals("set_name").selectExpr(
        "set_name", *_CARD_COLUMNS, "copies AS total_used", "decks AS decks_containing"
    )


def deck_analysis(facts: Facts) -> DataFrame:
    """Return each participant's results. `win_rate` is an unrounded fraction, 0 without matches."""
    return facts.results("set_name").selectExpr(
        "set_name",
        "player_name",
        "tournament_url",
        *OUTCOME_COLUMNS,
        "coalesce(wins / total_matches, 0D) AS win_rate",
    )


def tournament_analysis(facts: Facts) -> DataFrame:
    """Return each tournament with its card-set period and match side count."""
    side_counts = facts.sides.groupBy("tournament_url").agg(F.expr("count(*) AS sides"))
    tournaments = facts.tournaments_with_sets.join(
        side_counts, "tournament_url", "left"
    )
    return tournaments.selectExpr(
        *facts.tournaments.columns, "set_name", "coalesce(sides, 0) AS total_matches"
    )


def monthly_meta_shifts(facts: Facts) -> DataFrame:
    """Compute each archetype's monthly meta share and win rate.

    Unclassified decks count only towards `total_participants`.
    """
    monthly_totals = (
        facts.results("archetype", "tournament_month")
        .filter("tournament_month IS NOT NULL")
        .groupBy("tournament_month", "archetype")
        .agg(
            F.expr("count(*) AS archetype_participants"),
            F.expr(
                "sum(count(*)) OVER (PARTITION BY tournament_month) AS total_participants"
            ),
            F.expr("coalesce(sum(total_matches), 0) AS total_matches"),
            F.expr("coalesce(sum(wins), 0) AS wins"),
        )
    )
    return monthly_totals.filter("archetype IS NOT NULL").select(
        "*",
        percentage("archetype_participants", "total_participants").alias("meta_share"),
        percentage("wins", "total_matches").alias("win_rate"),
    )


def archetype_card_staples(facts: Facts) -> DataFrame:
    """Compute each card's inclusion rate and mean quantity per archetype."""
    deck_counts = (
        facts.classified_decks()
        .groupBy("archetype")
        .agg(F.expr("count(*) AS total_archetype_decks"))
    )
    return skew_join(facts.card_totals("archetype"), deck_counts, ["archetype"]).select(
        "archetype",
        *_CARD_COLUMNS,
        F.expr("decks AS decks_with_card"),
        "total_archetype_decks",
        percentage("decks", "total_archetype_decks").alias("inclusion_rate"),
        rounded_ratio("copies", "decks").alias("mean_quantity"),
    )


def player_lifetime_stats(facts: Facts) -> DataFrame:
    """Return each player's lifetime results and most-played archetype by match count."""
    by_archetype = (
        facts.results("archetype")
        .filter("total_matches IS NOT NULL")
        .groupBy("player_name", "archetype")
        .agg(*sum_columns(*OUTCOME_COLUMNS))
    )
    most_played = (
        "min(struct(-total_matches, archetype)) FILTER (WHERE archetype IS NOT NULL)"
    )
    players = by_archetype.groupBy("player_name").agg(
        *sum_columns(*OUTCOME_COLUMNS),
        F.expr(f"({most_played}).archetype AS favorite_archetype"),
    )
    return players.withColumn("win_rate", percentage("wins", "total_matches"))
