"""User-defined checks, loaded from a JSON file to supplement the built-in suites.

[{"check": "not_null", "model": "dim_tournaments", "column": "organizer", "severity": "warn"},
 {"check": "unique_combination", "model": "dim_cards", "column": "card_name,card_code"},
 {"check": "accepted_values", "model": "fct_matches", "column": "result", "values": ["WIN"]},
 {"check": "relationships", "model": "mart_cards_used", "column": "card_name",
  "parent": "dim_cards"}]
"""

from __future__ import annotations

import json
import re
from pathlib import Path

from deckmill.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
)

_CHECK_TYPES = {
    cls.name: cls
    for cls in (NotNull, AcceptedValues, Unique, UniqueCombination, Relationship)
}


def load_checks(path: str | Path | None) -> list[Check]:
    """Load checks from `path`, if given. Raises ValueError for a malformed check."""
    return (
        list(map(_parse_check, json.loads(Path(path).read_text(encoding="utf-8"))))
        if path
        else []
    )


def _parse_check(entry: dict) -> Check:
    kwargs = {
        key: tuple(value) if key == "values" else value for key, value in entry.items()
    }
    try:
        check = _CHECK_TYPES[kwargs.pop("check")](**kwargs)
    except (KeyError, TypeError) as exc:
        raise ValueError(
            f"{entry} is no complete check among {', '.join(_CHECK_TYPES)}"
        ) from exc
    if check.severity not in ("fail", "warn") or not re.fullmatch(
        r"\w+(,\w+)*", check.column
    ):
        raise ValueError(
            f"{entry} needs plain column names, and the severity fail or warn"
        )
    return check
