"""Parsers for scraped text. Malformed input yields null ('' for `card_name`) and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only card kind whose printing code is part of its key.
CREATURE = "creature"
CARD_KINDS = (CREATURE, "trainer", "energy")

# Maps decklist heading keywords to card kinds, in order of precedence.
HEADING_WORDS = {
    "energy": "energy",
    "trainer": "trainer",
    "creature": CREATURE,
    "créature": CREATURE,
}

# Patterns for a card line ("4 Name (SET-12)"), a printing link, and a record ("3 - 1 - 0").
CARD_LINE_PATTERN = (
    r"(?U)\A([0-9]{1,9})\s+([\p{L}\p{N}\s_'’-]+)(?:\(([\p{L}\p{N}_-]+)\))?"
)
PRINTING_LINK_PATTERN = r"/cards/([^/]+/[^/]+)\z"
RECORD_PATTERN = r"\A([0-9]{1,9}) - ([0-9]{1,9}) - ([0-9]{1,9})(?![0-9])"


def _extract_group(text: Column | str, pattern: str, index: int = 1) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, index), F.lit(""))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    return _extract_group(text, r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})\z").try_cast(
        "date"
    )


def parse_timestamp_date(text: Column | str) -> Column:
    """Parse the date part of an ISO timestamp, ignoring the time and time zone."""
    return parse_iso_date(F.substring_index(text, "T", 1))


def parse_count(text: Column | str) -> Column:
    """Parse a count consisting of one to nine ASCII digits."""
    return _extract_group(text, r"\A([0-9]{1,9})\z").cast("int")


def parse_win_loss_record(text: Column | str) -> list[Column]:
    """Parse wins, losses and ties from the start of a published record."""
    return [
        _extract_group(text, RECORD_PATTERN, index).cast("bigint")
        for index in (1, 2, 3)
    ]


def parse_card_quantity(line: Column) -> Column:
    """Parse the number of copies from a card line."""
    return _extract_group(line, CARD_LINE_PATTERN, 1).cast("int")


def card_name(line: Column) -> Column:
    """Extract the name from a card line, stopping at the first disallowed character, e.g. '.'."""
    return F.regexp_replace(
        F.regexp_extract(line, CARD_LINE_PATTERN, 2), r"(?U)(?<!\s)\s+\z", ""
    )


def parse_printing_code(line: Column, link: Column) -> Column:
    """Extract the code in parentheses after the card name, falling back to the code in its link."""
    link_code = F.translate(_extract_group(link, PRINTING_LINK_PATTERN), "/", "-")
    return F.coalesce(_extract_group(line, CARD_LINE_PATTERN, 3), link_code)


def card_kind(heading: Column) -> Column:
    """Infer the card kind from a decklist heading."""
    lowered = F.lower(heading)
    return F.coalesce(
        *[
            F.when(lowered.contains(keyword), kind)
            for keyword, kind in HEADING_WORDS.items()
        ]
    )


def card_identity() -> list[Column]:
    """Derive `card_name`, `card_kind` and `card_code` from a line's `name`, `kind` and `code`."""
    return [
        F.expr("name AS card_name"),
        F.expr("kind AS card_kind"),
        F.expr(f"if(kind = '{CREATURE}', code, NULL) AS card_code"),
    ]
