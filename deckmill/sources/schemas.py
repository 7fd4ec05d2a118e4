"""Explicit schemas for all input tables. Schemas are never inferred from the files."""

from __future__ import annotations

from dataclasses import dataclass

# Version ordering: for each key, the row that sorts last by these columns is current.
LOAD_ORDER = ("load_id", "row_id")

CARD_LIST_TYPE = (
    "array<struct<name: string, code: string, quantity: int, kind: string>>"
)

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def load_columns(load_id: int) -> list[str]:
    """Return SQL for `load_id` and `loaded_at`. The load ID is the load time in epoch seconds."""
    return [
        f"{load_id}L AS load_id",
        f"{EPOCH} + INTERVAL '{load_id}' SECOND AS loaded_at",
    ]


@dataclass(frozen=True)
class RawTable:
    """A table that loads are merged into. All fields are strings, as displayed on the site."""

    name: str
    fields: tuple[str, ...]
    keys: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def tournament(self) -> str:
        """The name of the tournament URL column."""
        return self.keys[0]

    @property
    def schema(self) -> str:
        fields = ", ".join(f"{field} string" for field in self.fields)
        return f"row_id bigint, load_id bigint, loaded_at timestamp_ntz, {fields}"


TOURNAMENTS = RawTable(
    name="tournaments",
    fields=(
        "tournament_page",
        "data_date",
        "data_time",
        "data_name",
        "data_organizer",
        "data_format",
        "data_players",
        "data_winner",
    ),
    keys=("tournament_page",),
    required=("tournament_page",),
)
STANDINGS = RawTable(
    name="tournament_participants",
    fields=(
        "tournament_link",
        "name",
        "place",
        "record",
        "deck",
        "points",
        "decklist_link",
        "matches",
    ),
    keys=("tournament_link", "name"),
    required=("tournament_link", "place", "name", "record"),
)
DECKS = RawTable(
    name="participant_deck",
    fields=("tournament", "player", "decklist_link"),
    keys=("tournament", "player"),
    required=("tournament", "player", "decklist"),
)
MATCHES = RawTable(
    name="participant_matches",
    fields=("tournament", "round", "p1", "p2", "result"),
    keys=("tournament", "round", "p1"),
    required=("tournament", "round", "p1", "p2", "result"),
)
RAW_TABLES = (TOURNAMENTS, STANDINGS, DECKS, MATCHES)

# The child table that holds the elements of each deck's nested `decklist`.
CARD_LINES = "participant_deck_cards"

SCHEMAS = {
    **{table.name: table.schema for table in RAW_TABLES},
    CARD_LINES: (
        "row_id bigint, parent_id bigint, list_idx int,"
        " name string, code string, quantity int, kind string"
    ),
    "site_pages": (
        "fetch_id bigint, url string, page_kind string,"
        " fetched_at timestamp_ntz, status int, html string"
    ),
    "load_lines": (
        "line_id bigint, load_id bigint, loaded_at timestamp_ntz, target_table string, line string"
    ),
    "card_sets": "abbreviation string, set_name string, release_date date, regulation string",
    "archetype_rules": (
        "meta_rank bigint, card_name_1 string, card_name_2 string,"
        " archetype string, sub_archetype string"
    ),
    "lookup_lines": "line_id bigint, file_name string, line_no int, line string",
}
