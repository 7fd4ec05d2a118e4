"""Update live card usage from micro-batches of deck load lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.functions.text import card_identity
from deckmill.ingestion.loads import LINE_ORDER, set_rejects_aside
from deckmill.operators.versions import latest
from deckmill.plans.staging import CARD_KEYS
from deckmill.session import run_concurrently
from deckmill.sources.load_files import parse_lines, valid_records
from deckmill.sources.schemas import DECKS
from deckmill.sources.store import Transaction
from deckmill.streaming.state import StateTable, add_counts

CARD_USAGE = "live/card_usage"
REJECTED_DECK_LINES = "rejects/streamed_deck_lines"

_COUNTED_DECKS_STATE = StateTable("state/usage_decks", *DECKS.keys)


def update_card_usage(change: Transaction, batch: DataFrame) -> None:
    """Add the card counts of incoming decks and retract those of the versions they supersede."""
    parsed = change.materialize(parse_lines(batch), "lines")

    def update_counts() -> None:
        incoming = latest(valid_records(parsed, DECKS), DECKS.keys, LINE_ORDER)
        versions = incoming.select(*DECKS.keys, *LINE_ORDER, "decklist")
        changelog = _COUNTED_DECKS_STATE.supersede(
            change, DECKS.keys, LINE_ORDER, versions
        )
        deltas = (
            changelog.selectExpr("line_id", "sign", "inline(decklist)")
            .groupBy("line_id", "sign", *card_identity())
            .agg(F.expr("sum(quantity) AS copies"))
            .groupBy(*CARD_KEYS)
            .agg(
                F.expr("sum(sign * copies) AS total_used"),
                F.expr("sum(sign) AS decks_containing"),
            )
        )
        add_counts(change, CARD_USAGE, CARD_KEYS, deltas, present_if="decks_containing")

    run_concurrently(
        change.spark,
        update_counts,
        lambda: set_rejects_aside(change, parsed, REJECTED_DECK_LINES),
    )
