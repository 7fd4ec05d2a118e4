"""Entry points for the warehouse jobs.

Each takes the directory of the input tables and, optionally, the directory of the store to publish
to. Without one, it publishes to a new store in the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckmill.plans import staging, suggestions
from deckmill.plans.facts import Facts
from deckmill.plans.warehouse import Warehouse, row_counts
from deckmill.sources.schemas import TOURNAMENTS
from deckmill.sources.tables import SourceTables


def build_warehouse(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build all views, dimensions, facts and marts, and return their row counts."""
    return row_counts(Warehouse.open(spark, data_dir, store_dir).build())


def build_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, model: str
) -> DataFrame:
    """Build one model from only the tables it needs, and return it in its declared sort order."""
    warehouse = Warehouse.open(spark, data_dir, store_dir)
    warehouse.build(model)
    return warehouse.ordered(model)


def stg_tournaments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create a view of the current row of each tournament."""
    return build_model(spark, data_dir, store_dir, model="stg_tournaments")


def stg_participants(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create a view of the current deck record per player and tournament."""
    return build_model(spark, data_dir, store_dir, model="stg_participants")


def stg_matches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create a view of the current row of each match side."""
    return build_model(spark, data_dir, store_dir, model="stg_matches")


def stg_deck_cards(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create a view of the cards in current decks."""
    return build_model(spark, data_dir, store_dir, model="stg_deck_cards")


def dim_tournaments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the tournaments with typed columns, and report values that cannot be parsed."""
    return build_model(spark, data_dir, store_dir, model="dim_tournaments")


def dim_participants(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish one row per player and tournament with a deck record."""
    return build_model(spark, data_dir, store_dir, model="dim_participants")


def fct_matches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each player's side of each match, with the ids of both players."""
    return build_model(spark, data_dir, store_dir, model="fct_matches")


def fct_deck_composition(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each participant's deck as one row per card."""
    return build_model(spark, data_dir, store_dir, model="fct_deck_composition")


def dim_cards(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the catalogue of the cards in current decks."""
    return build_model(spark, data_dir, store_dir, model="dim_cards")


def dim_card_sets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the release calendar of card sets."""
    return build_model(spark, data_dir, store_dir, model="dim_card_sets")


def dim_deck_archetypes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the archetype of every deck that matches a rule."""
    return build_model(spark, data_dir, store_dir, model="dim_deck_archetypes")


def mart_archetype_stats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the results of each archetype variant by card-set period."""
    return build_model(spark, data_dir, store_dir, model="mart_archetype_stats")


def mart_archetype_matchups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the head-to-head matrix of variants by card-set period."""
    return build_model(spark, data_dir, store_dir, model="mart_archetype_matchups")


def mart_cards_used(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the copy and deck counts of each card by card-set period."""
    return build_model(spark, data_dir, store_dir, model="mart_cards_used")


def mart_deck_analysis(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each participant's win-loss record in their tournament."""
    return build_model(spark, data_dir, store_dir, model="mart_deck_analysis")


def mart_tournament_analysis(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each tournament with its card-set period and match side count."""
    return build_model(spark, data_dir, store_dir, model="mart_tournament_analysis")


def mart_monthly_meta_shifts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each archetype's monthly meta share and win rate."""
    return build_model(spark, data_dir, store_dir, model="mart_monthly_meta_shifts")


def mart_archetype_card_staples(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each card's inclusion rate and mean quantity per archetype."""
    return build_model(spark, data_dir, store_dir, model="mart_archetype_card_staples")


def mart_player_lifetime_stats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each player's lifetime win-loss record and favourite archetype."""
    return build_model(spark, data_dir, store_dir, model="mart_player_lifetime_stats")


def mart_matchup_suggestions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the non-staple cards with the highest win-rate lift in each difficult matchup."""
    return build_model(spark, data_dir, store_dir, model="mart_matchup_suggestions")


def tournament_sets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign each tournament to the latest card set as of its date."""
    return Facts.open(spark, data_dir, store_dir).tournaments_with_sets.select(
        "tournament_id", "tournament_url", "tournament_date", "set_name", "release_date"
    )


def unreadable_tournament_values(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the dates and player counts of current tournaments that cannot be parsed."""
    tables = SourceTables.open(spark, data_dir, store_dir)
    return staging.unreadable_tournament_values(tables.current(TOURNAMENTS))


def difficult_matchups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the matchups that an archetype plays often and wins less than half the time."""
    return suggestions.difficult_matchups(Facts.open(spark, data_dir, store_dir))


def matchup_card_lift(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare win rates with and without each card in the difficult matchups."""
    return suggestions.card_lift(Facts.open(spark, data_dir, store_dir))
