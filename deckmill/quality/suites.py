"""Built-in data quality check suites for each warehouse layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deckmill.functions.text import CARD_KINDS
from deckmill.plans.warehouse import CONSUMPTION, SEMANTIC, STAGING, Warehouse
from deckmill.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
    run_checks,
)

VALID_RESULTS = ("WIN", "LOSS", "TIE")


def _not_null_checks(model: str, *columns: str) -> list[Check]:
    return [NotNull(model, column) for column in columns]


def _primary_key_checks(model: str, key: str, *required_columns: str) -> list[Check]:
    return [Unique(model, key), *_not_null_checks(model, key, *required_columns)]


def participant_fk_check(model: str) -> Relationship:
    return Relationship(model, "participant_id", "dim_participants")


def tournament_fk_check(model: str) -> Relationship:
    """Build a warn-only foreign key check, as decks and games can arrive before their tournament."""
    return Relationship(model, "tournament_id", "dim_tournaments", severity="warn")


SUITES: dict[str, tuple[Check, ...]] = {
    STAGING: (
        *_primary_key_checks(
            "stg_tournaments", "tournament_id", "tournament_url", "tournament_date"
        ),
        *_primary_key_checks("stg_participants", "participant_id", "tournament_id"),
        *_primary_key_checks("stg_matches", "match_id", "participant_id"),
        *_primary_key_checks(
            "stg_deck_cards", "card_entry_id", "source_participant_id", "card_kind"
        ),
        AcceptedValues("stg_deck_cards", "card_kind", CARD_KINDS),
    ),
    SEMANTIC: (
        *_primary_key_checks("dim_tournaments", "tournament_id"),
        *_primary_key_checks("dim_participants", "participant_id", "player_name"),
        tournament_fk_check("dim_participants"),
        Unique("fct_matches", "match_id", many_keys=True),
        *_not_null_checks("fct_matches", "match_id", "participant_id"),
        AcceptedValues("fct_matches", "result", VALID_RESULTS),
        participant_fk_check("fct_matches"),
        tournament_fk_check("fct_matches"),
        *_not_null_checks(
            "fct_deck_composition", "participant_id", "card_name", "quantity"
        ),
        participant_fk_check("fct_deck_composition"),
        *_primary_key_checks("dim_cards", "card_id", "card_name"),
        AcceptedValues("dim_cards", "card_kind", CARD_KINDS),
        *_primary_key_checks("dim_card_sets", "set_abbreviation"),
        *_not_null_checks(
            "dim_card_sets", "set_name", "release_date", "online_start_date"
        ),
        *_primary_key_checks(
            "dim_deck_archetypes", "participant_id", "archetype", "sub_archetype"
        ),
        participant_fk_check("dim_deck_archetypes"),
    ),
    CONSUMPTION: (
        *_not_null_checks("mart_archetype_stats", "archetype"),
        *_not_null_checks("mart_archetype_matchups", "p1_archetype", "p2_archetype"),
        *_not_null_checks("mart_cards_used", "card_name"),
        *_not_null_checks("mart_deck_analysis", "player_name"),
        *_primary_key_checks("mart_tournament_analysis", "tournament_id"),
        *_not_null_checks("mart_monthly_meta_shifts", "tournament_month", "archetype"),
        UniqueCombination("mart_monthly_meta_shifts", "tournament_month,archetype"),
        *_not_null_checks("mart_archetype_card_staples", "archetype", "card_name"),
        UniqueCombination(
            "mart_archetype_card_staples", "archetype,card_name,card_kind,card_code"
        ),
        *_primary_key_checks("mart_player_lifetime_stats", "player_name"),
        *_not_null_checks(
            "mart_matchup_suggestions", "set_name", "archetype", "opponent_archetype"
        ),
        *_not_null_checks("mart_matchup_suggestions", "suggested_card"),
    ),
}


def check_layers(
    warehouse: Warehouse, *layers: str, more: Sequence[Check] = ()
) -> DataFrame:
    """Run the suites for the given layers plus any checks in `more`, and return the report."""
    checks = list(
        dict.fromkeys([*(check for layer in layers for check in SUITES[layer]), *more])
    )
    if not checks:
        raise ValueError("there is nothing to check")
    required_models = dict.fromkeys(model for check in checks for model in check.models)
    return run_checks(warehouse.read(*required_models), checks)


def find_check(model: str, column: str, name: str) -> Check:
    """Look up a built-in check by model, column and check name."""
    for suite in SUITES.values():
        for check in suite:
            if (check.model, check.column, check.name) == (model, column, name):
                return check
    raise ValueError(f"no {name} check is declared for {model}.{column}")
