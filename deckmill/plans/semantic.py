"""Dimension and fact tables that require more than materializing a staging view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmill.functions.ids import surrogate_key
from deckmill.operators.joins import skew_join
from deckmill.plans.facts import Facts
from deckmill.plans.staging import CARD_KEYS, stage_matches
from deckmill.sources.partitions import (
    rebalance_by_partition,
    sort_for_write,
    assign_partition,
)
from deckmill.sources.schemas import MATCHES
from deckmill.sources.store import PARTITION

# Internal columns stored with the deck composition for the marts and hidden from readers.
DECK_COLUMNS = ("deck_id", "archetype", "set_name")


def _card_entry_id() -> Column:
    return surrogate_key("deck_id", *CARD_KEYS).alias("card_entry_id")


def staged_deck_cards(facts: Facts) -> DataFrame:
    """Return one row per current deck and card, identifying the deck by its raw row id."""
    return facts.cards().select(
        F.expr("deck_id AS source_participant_id"),
        _card_entry_id(),
        "card_name",
        "card_code",
        "quantity",
        "card_kind",
    )


def _select_composition(cards: DataFrame, *extra_columns: str) -> DataFrame:
    return cards.select(
        "participant_id",
        _card_entry_id(),
        "card_name",
        "card_code",
        "quantity",
        "card_kind",
        *extra_columns,
    )


def deck_composition(facts: Facts) -> DataFrame:
    """Return one row per participant and card, summing the quantities of repeated lines."""
    return _select_composition(facts.cards("participant_id"))


def by_month(df: DataFrame) -> DataFrame:
    """Rebalance rows for writing to a table partitioned by `tournament_month`."""
    return rebalance_by_partition(assign_partition(df, "tournament_month"))


def composition_by_month(facts: Facts) -> DataFrame:
    """Return the deck composition with its month partition and the available `DECK_COLUMNS`.

    This is the largest table, so each task writes its aggregated rows without another shuffle.
    """
    deck_id, *attributes = DECK_COLUMNS if "decks" in facts.shared else DECK_COLUMNS[:1]
    cards = facts.sum_lines(
        facts.lookup("participant_id", "tournament_month", *attributes), CARD_KEYS
    )
    return _select_composition(
        assign_partition(cards, "tournament_month"), deck_id, *attributes, PARTITION
    )


def matches_by_month(facts: Facts) -> DataFrame:
    """Assign match sides to month partitions without an extra shuffle.

    The surrogate keys are long, so they are computed after sorting.
    """
    months = facts.tournaments.selectExpr(
        "tournament_url AS tournament",
        "trunc(tournament_date, 'month') AS tournament_month",
    )
    sides_with_month = skew_join(
        facts.tables.current(MATCHES), months, ["tournament"], "left"
    )
    sorted_sides = sort_for_write(
        assign_partition(sides_with_month, "tournament_month"), "tournament", "p1"
    )
    return stage_matches(sorted_sides, PARTITION)


def card_catalogue(facts: Facts) -> DataFrame:
    """Return the distinct cards in current decks. Only creatures are distinguished by printing."""
    cards = facts.card_totals()
    return cards.select(
        surrogate_key(*CARD_KEYS).alias("card_id"),
        "card_name",
        "card_code",
        "card_kind",
    )


def card_set_calendar(facts: Facts) -> DataFrame:
    """Return the card-set release calendar. Each set is legal online one day before release."""
    return facts.tables["card_sets"].selectExpr(
        "set_name",
        "abbreviation AS set_abbreviation",
        "release_date",
        "date_sub(release_date, 1) AS online_start_date",
    )


def deck_archetypes(facts: Facts) -> DataFrame:
    """Return the archetype and variant of each participant whose deck matches a rule."""
    decks = facts.classified_decks("participant_id", "sub_archetype")
    return decks.select("participant_id", "archetype", "sub_archetype")
