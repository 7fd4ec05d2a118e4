"""Staging layer: the current rows of the raw tables, with typed columns and surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.functions.ids import surrogate_key
from deckmill.functions.text import card_identity, parse_timestamp_date, parse_count

CARD_KEYS = ("card_name", "card_kind", "card_code")


def stage_tournaments(current_df: DataFrame) -> DataFrame:
    """Return one row per tournament. Dates and player counts that cannot be parsed become null."""
    return current_df.select(
        surrogate_key("tournament_page").alias("tournament_id"),
        F.expr("tournament_page AS tournament_url"),
        parse_timestamp_date("data_date").alias("tournament_date"),
        F.expr("data_name AS tournament_name"),
        F.expr("data_organizer AS organizer"),
        F.expr("data_format AS format"),
        parse_count("data_players").alias("player_count"),
        F.expr("data_winner AS winner_name"),
    )


def unreadable_tournament_values(current_df: DataFrame) -> DataFrame:
    """Return one row per non-null date or player count that cannot be parsed."""
    parse_failures = current_df.select(
        F.expr("tournament_page AS tournament_url"),
        F.when(parse_timestamp_date("data_date").isNull(), F.col("data_date")).alias(
            "data_date"
        ),
        F.when(parse_count("data_players").isNull(), F.col("data_players")).alias(
            "data_players"
        ),
    )
    unpivoted = parse_failures.unpivot(
        "tournament_url", None, "column_name", "raw_value"
    )
    return unpivoted.filter("raw_value IS NOT NULL")


def stage_participants(current_df: DataFrame) -> DataFrame:
    """Return one row per player and tournament with a deck record."""
    return current_df.select(
        surrogate_key("player", "tournament").alias("participant_id"),
        surrogate_key("tournament").alias("tournament_id"),
        F.expr("player AS player_name"),
        F.expr("tournament AS tournament_url"),
        "decklist_link",
        F.expr("row_id AS source_id"),
    )


def stage_matches(current_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per side (a match from one player's perspective). Most matches have two."""
    return current_df.select(
        surrogate_key("tournament", "p1", "round").alias("match_id"),
        surrogate_key("tournament").alias("tournament_id"),
        surrogate_key("p1", "tournament").alias("participant_id"),
        surrogate_key("p2", "tournament").alias("opponent_id"),
        F.expr("tournament AS tournament_url"),
        "round",
        F.expr("p1 AS player_name"),
        F.expr("p2 AS opponent_name"),
        "result",
        *extra_columns,
    )


def stage_card_lines(raw_df: DataFrame) -> DataFrame:
    """Return card lines with their card key columns, including lines of superseded decks."""
    return raw_df.select(F.expr("parent_id AS deck_id"), *card_identity(), "quantity")
