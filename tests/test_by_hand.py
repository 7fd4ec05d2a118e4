"""Test marts and reports against hand-computed results for small leagues."""

from __future__ import annotations

import datetime as dt

import pytest

from deckmill.cli import JOBS
from deckmill.plans.warehouse import Warehouse
from tests.support import assert_rows_equal, write_tables

LOADED_AT = dt.datetime(2026, 1, 1)
DECEMBER = dt.date(2024, 12, 1)
JANUARY = dt.date(2025, 1, 1)
FEBRUARY = dt.date(2025, 2, 1)
SETS = [("AL", "Alpha", JANUARY, None), ("BE", "Beta", dt.date(2025, 2, 10), None)]

FOX = ("Fox", "F-1", "creature")
OLD_FOX = ("Fox", "F-2", "creature")
OWL = ("Owl", "O-1", "creature")
GEM = ("Gem", None, "trainer")
ROCK = ("Rock", None, "energy")


def write_league(folder, tournaments, rules, decks, match_sides, standings=()) -> str:
    def add_load_metadata(rows):
        return [(row_id, 1, LOADED_AT, *row) for row_id, row in enumerate(rows)]

    card_rows = [
        (parent_id, position, name, code, quantity, kind)
        for parent_id, cards in enumerate(decks.values())
        for position, ((name, code, kind), quantity) in enumerate(cards)
    ]
    return write_tables(
        folder,
        tournaments=add_load_metadata(
            (url, date, *[None] * 4, size, None) for url, date, size in tournaments
        ),
        tournament_participants=add_load_metadata(
            (*row, "", *[None] * 4) for row in standings
        ),
        participant_deck=add_load_metadata((*entry, None) for entry in decks),
        participant_deck_cards=[(row_id, *row) for row_id, row in enumerate(card_rows)],
        participant_matches=add_load_metadata(match_sides),
        card_sets=SETS,
        archetype_rules=rules,
    )


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    """Write two tournaments on set release dates and one on the day before the first release."""
    return write_league(
        tmp_path_factory.mktemp("league"),
        [
            ("jan", "2025-01-01", "9"),
            ("feb", "2025-02-10T18", "8"),
            ("old", "2024-12-31", "n/a"),
        ],
        [
            (1, "Fox", None, "Foxes", "plain"),
            (2, "Owl", None, "Owls", "plain"),
            (3, "Fox", "Gem", "Foxes", "gem"),
        ],
        {
            ("jan", "ann"): [(FOX, 2), (FOX, 1), (("Gem", "G-1", "trainer"), 1)],
            ("jan", "bob"): [(OWL, 4), (GEM, 2)],
            ("jan", "cy"): [(ROCK, 1)],
            ("feb", "ann"): [(OWL, 3)],
            ("old", "dee"): [(OLD_FOX, 1)],
        },
        [
            ("jan", "1", "ann", "bob", "WIN"),
            ("jan", "1", "bob", "ann", "LOSS"),
            ("jan", "2", "ann", "bob", "WIN"),
            ("jan", "2", "bob", "ann", "TIE"),
            ("jan", "3", "ann", "cy", "LOSS"),
            ("jan", "3", "cy", "ann", "WIN"),
            ("feb", "1", "ann", "", "BYE"),
        ],
        [
            *(
                (url, f"other {n}", str(n))
                for url in ("jan", "feb")
                for n in range(1, 8)
            ),
            ("jan", "ann", "8"),
            ("jan", "bob", "9"),
            ("feb", "ann", "8"),
        ],
    )


@pytest.fixture(scope="module")
def built(spark, league):
    return Warehouse.open(spark, league).build()


# Maps each model or job to the columns to compare and the expected rows.
EXPECTED_MODELS = {
    "stg_tournaments": (
        "tournament_url tournament_date player_count",
        [
            ("jan", JANUARY, 9),
            ("feb", SETS[1][2], 8),
            ("old", dt.date(2024, 12, 31), None),
        ],
    ),
    "stg_participants": (
        "player_name source_id",
        [("ann", 0), ("bob", 1), ("cy", 2), ("ann", 3), ("dee", 4)],
    ),
    "stg_matches": ("result", [("WIN",)] * 3 + [("LOSS",)] * 2 + [("TIE",), ("BYE",)]),
    "stg_deck_cards": (
        "source_participant_id card_name card_code card_kind quantity",
        [(0, *FOX, 3), (0, *GEM, 1), (1, *OWL, 4), (1, *GEM, 2)]
        + [(2, *ROCK, 1), (3, *OWL, 3), (4, *OLD_FOX, 1)],
    ),
    "mart_archetype_stats": (
        "*",
        [
            ("Alpha", "Foxes", "gem", 3, 2, 1, 0, 66.67),
            ("Alpha", "Owls", "plain", 2, 0, 1, 1, 0.0),
            ("Beta", "Owls", "plain", 1, 0, 0, 0, 0.0),
        ],
    ),
    "mart_archetype_matchups": (
        "*",
        [
            ("Alpha", "Foxes", "gem", "Owls", "plain", 2, 2, 0, 0, 100.0, 100.0),
            ("Alpha", "Foxes", "gem", "Unknown", "Unknown", 1, 0, 1, 0, 0.0, 0.0),
            ("Alpha", "Owls", "plain", "Foxes", "gem", 2, 0, 1, 1, 50.0, 0.0),
            ("Beta", "Owls", "plain", "Unknown", "Unknown", 1, 0, 0, 0, 0.0, 0.0),
        ],
    ),
    "mart_cards_used": (
        "*",
        [
            ("Alpha", *FOX, 3, 1),
            ("Alpha", *GEM, 3, 2),
            ("Alpha", *OWL, 4, 1),
            ("Alpha", *ROCK, 1, 1),
            ("Beta", *OWL, 3, 1),
            (None, *OLD_FOX, 1, 1),
        ],
    ),
    "mart_deck_analysis": (
        "*",
        [
            ("Alpha", "ann", "jan", 3, 2, 1, 0, 2 / 3),
            ("Alpha", "bob", "jan", 2, 0, 1, 1, 0.0),
            ("Alpha", "cy", "jan", 1, 1, 0, 0, 1.0),
            ("Beta", "ann", "feb", 1, 0, 0, 0, 0.0),
            (None, "dee", "old", None, None, None, None, 0.0),
        ],
    ),
    "mart_tournament_analysis": (
        "tournament_url set_name total_matches",
        [("jan", "Alpha", 6), ("feb", "Beta", 1), ("old", None, 0)],
    ),
    "mart_monthly_meta_shifts": (
        "*",
        [
            (DECEMBER, "Foxes", 1, 1, 0, 0, 100.0, None),
            (JANUARY, "Foxes", 1, 3, 3, 2, 33.33, 66.67),
            (JANUARY, "Owls", 1, 3, 2, 0, 33.33, 0.0),
            (FEBRUARY, "Owls", 1, 1, 1, 0, 100.0, 0.0),
        ],
    ),
    "mart_archetype_card_staples": (
        "*",
        [
            ("Foxes", *FOX, 1, 2, 50.0, 3.0),
            ("Foxes", *OLD_FOX, 1, 2, 50.0, 1.0),
            ("Foxes", *GEM, 1, 2, 50.0, 1.0),
            ("Owls", *OWL, 2, 2, 100.0, 3.5),
            ("Owls", *GEM, 1, 2, 50.0, 2.0),
        ],
    ),
    "mart_player_lifetime_stats": (
        "*",
        [
            ("ann", 4, 2, 1, 0, "Foxes", 50.0),
            ("bob", 2, 0, 1, 1, "Owls", 0.0),
            ("cy", 1, 1, 0, 0, None, 100.0),
        ],
    ),
}
EXPECTED_REPORTS = {
    # The second game is excluded because the players reported conflicting results (win and tie).
    "matchup_confidence": (
        "*",
        [
            ("Alpha", "Foxes", "Owls", 1, 1, 100 / 4.8416, 100.0, "undecided"),
            ("Alpha", "Owls", "Foxes", 1, 0, 0.0, 384.16 / 4.8416, "undecided"),
        ],
    ),
    # Eighth place makes the top cut and ninth does not; an eight-player tournament has no cut.
    "top_cut_conversion": (
        "*",
        [("Alpha", "Foxes", 1, 1, 8 / 9, 9 / 8), ("Alpha", "Owls", 1, 0, 8 / 9, 0.0)],
    ),
    "consensus_decklists": (
        "set_name archetype card_name quantity",
        [
            ("Alpha", "Foxes", "Fox", 3),
            ("Alpha", "Foxes", "Gem", 1),
            (None, "Foxes", "Fox", 1),
        ]
        + [
            ("Alpha", "Owls", "Owl", 4),
            ("Alpha", "Owls", "Gem", 2),
            ("Beta", "Owls", "Owl", 3),
        ],
    ),
    "raw_table_inventory": (
        "*",
        [
            ("jan", True, 9, 3, 6, 6),
            ("feb", True, 8, 1, 1, 1),
            ("old", True, 0, 1, 1, 0),
        ],
    ),
    "unreadable_tournament_values": ("*", [("old", "data_players", "n/a")]),
    "quality_violating_rows": (
        "tournament_url player_name result",
        [("feb", "ann", "BYE")],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_MODELS)
def test_model_matches_expected_rows(built, name):
    columns, rows = EXPECTED_MODELS[name]
    assert_rows_equal(built[name].select(columns.split()), rows)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, league, name):
    columns, rows = EXPECTED_REPORTS[name]
    assert_rows_equal(JOBS[name](spark, league).select(columns.split()), rows)


def test_matchup_suggestions_at_threshold_boundaries(spark, tmp_path):
    winners = [*range(9), *range(20, 28)]
    players_by_card = {
        "Hero": range(42),
        # Win rates of 45% vs. 40% give a lift of exactly 5 points, which does not qualify.
        "Edge": range(20),
        # A card in exactly half of the archetype's decks is a staple; in one fewer, it is not.
        "Half": [*winners, 9, 10, 11, 12],
        "Almost": [*winners, 9, 10, 11],
        "Fire Energy": winners,
        "Two sides": [0, 1],
        # These cards tie for ranks 2 to 6.
        **{f"Tie {letter}": [0, 1, 2] for letter in "EDCBA"},
        "Ten": [30, 31, 32],
    }
    # (players, winners) per opponent: 40 match sides, exactly 10, only 9, and a 50% win rate.
    matchups = {
        "A": (range(40), winners),
        "B": (range(30, 40), players_by_card["Ten"]),
        "C": (range(30, 39), players_by_card["Ten"]),
        "D": (range(30, 40), range(30, 35)),
    }
    decks = {
        f"h{n}": [name for name in players_by_card if n in players_by_card[name]]
        for n in range(42)
    }
    decks |= {opponent: [opponent] for opponent in matchups}
    data_dir = write_league(
        tmp_path,
        [("cup", "2025-01-05", None)],
        [
            (rank, key_card, None, key_card, "plain")
            for rank, key_card in enumerate(["Hero", *matchups])
        ],
        {
            ("cup", player): [((name, None, "trainer"), 1) for name in decks[player]]
            for player in decks
        },
        [
            ("cup", opponent, f"h{n}", opponent, "WIN" if n in winner_ids else "LOSS")
            for opponent, (player_ids, winner_ids) in matchups.items()
            for n in player_ids
        ],
    )
    suggestions = JOBS["mart_matchup_suggestions"](spark, data_dir)
    assert_rows_equal(
        suggestions.drop("set_name", "archetype", "card_kind"),
        [
            ("A", "Almost", 20, 85.0, 0.0, 1.0, 85.0),
            *(("A", f"Tie {letter}", 3, 100.0, 37.84, 1.0, 62.16) for letter in "ABCD"),
            ("B", "Ten", 3, 100.0, 0.0, 1.0, 100.0),
        ],
    )
