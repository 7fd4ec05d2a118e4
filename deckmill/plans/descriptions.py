"""Descriptions of published models and columns. A column has the same meaning in every model."""

from __future__ import annotations

MODEL_DESCRIPTIONS = {
    "stg_tournaments": "The current row of each tournament, with typed columns.",
    "stg_participants": "The current deck record of each player in each tournament.",
    "stg_matches": "The current side of each game.",
    "stg_deck_cards": "The cards of the current decks, each deck named by its raw row.",
    "dim_tournaments": "One row per tournament.",
    "dim_participants": "One row per player and tournament with a deck record.",
    "fct_matches": "One row per player's view of a game.",
    "fct_deck_composition": "One row per participant and card, with repeated lines summed.",
    "dim_cards": "Every card in a current deck.",
    "dim_card_sets": "The calendar of card sets.",
    "dim_deck_archetypes": "Archetype and variant of each participant whose deck fits a rule.",
    "mart_archetype_stats": "Results of each archetype variant in each card-set period.",
    "mart_archetype_matchups": "Head-to-head results of variants in each period.",
    "mart_cards_used": "Copies of each card, and the decks that hold it, in each period.",
    "mart_deck_analysis": "Each participant's record.",
    "mart_tournament_analysis": "Each tournament with its period and its recorded sides.",
    "mart_monthly_meta_shifts": "Share of the field and win rate of each archetype by month.",
    "mart_archetype_card_staples": "How many of an archetype's decks hold each card.",
    "mart_player_lifetime_stats": "Each player's record and most played archetype.",
    "mart_matchup_suggestions": "Uncommon cards that go with winning a difficult matchup.",
}

COLUMN_DESCRIPTIONS = {
    "archetype": "Family of decks, as named by the rules.",
    "archetype_participants": "Decks of the archetype.",
    "card_code": "Printing of a creature; null for other kinds.",
    "card_entry_id": "Stable id of a card in a deck.",
    "card_id": "Stable id of a card.",
    "card_kind": "Creature, trainer or energy.",
    "card_name": "What the card is called.",
    "decklist_link": "Address of the decklist page.",
    "decks_containing": "Decks that hold the card.",
    "decks_with_card": "The archetype's decks that hold the card.",
    "favorite_archetype": "Archetype with which the player played the most games.",
    "format": "Rules of play that the organizer chose.",
    "inclusion_rate": "Percentage of the archetype's decks that hold the card.",
    "losses": "Sides lost.",
    "match_id": "Stable id of one side of a game.",
    "mean_quantity": "Mean copies in a deck that holds the card.",
    "meta_share": "Percentage of the month's decks.",
    "online_start_date": "Day from which the set is legal online.",
    "opponent_archetype": "Archetype on the other side of the table.",
    "opponent_id": "Stable id of the opponent's entry.",
    "opponent_name": "Who sat opposite; empty for a bye.",
    "organizer": "Who ran the tournament.",
    "p1_archetype": "Archetype whose results are counted.",
    "p1_sub_archetype": "Variant whose results are counted.",
    "p2_archetype": "Archetype it met, or 'Unknown'.",
    "p2_sub_archetype": "Variant it met, or 'Unknown'.",
    "participant_id": "Stable id of a player's entry in a tournament.",
    "player_count": "Players as listed; null if unreadable.",
    "player_name": "The player, as spelled on the site.",
    "quantity": "Copies of the card in the deck.",
    "release_date": "Day on which the set came out.",
    "relevance_score": "Points of win rate between decks with and without the card.",
    "result": "How the game ended for the player, as the site wrote it.",
    "round": "Stage of the tournament, as text.",
    "sample_size": "Sides played with the card.",
    "set_abbreviation": "Short code of the set.",
    "set_name": "Newest card set on the day of play; null if unknown.",
    "source_id": "Row id of the raw deck record.",
    "source_participant_id": "Row id of the raw deck record.",
    "sub_archetype": "Variant within an archetype.",
    "suggested_card": "Card that goes with better results in the matchup.",
    "suggested_quantity": "Mean copies in the decks that won.",
    "ties": "Sides tied.",
    "total_archetype_decks": "All decks of the archetype.",
    "total_matches": "Sides played, whatever their result.",
    "total_participants": "All decks of the month, classified or not.",
    "total_used": "Copies played.",
    "tournament_date": "Day of play.",
    "tournament_id": "Stable id of a tournament.",
    "tournament_month": "First day of the month of play.",
    "tournament_name": "Title given by the organizer.",
    "tournament_url": "Address of the standings page.",
    "win_no_ties_rate": "Percentage of sides won.",
    "win_rate": "Percentage of sides won; in the deck analysis a fraction from 0 to 1.",
    "win_rate_with_card": "Percentage won by decks that hold the card.",
    "win_rate_without_card": "Percentage won by decks that lack the card.",
    "win_ties_rate": "Percentage of sides won or tied.",
    "winner_name": "Who finished first.",
    "wins": "Sides won.",
}
