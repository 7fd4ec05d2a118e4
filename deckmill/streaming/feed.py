"""Update match rows and fetch statistics from the stream of fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.operators.versions import latest
from deckmill.session import run_concurrently
from deckmill.sources import pages
from deckmill.sources.pages import FETCH_ORDER, RETRYABLE_STATUSES, SUCCESS_CONDITION
from deckmill.sources.schemas import MATCHES
from deckmill.sources.store import Transaction
from deckmill.streaming.state import StateTable

FETCH_HEALTH = "live/fetch_health"
PAGE_MATCHES = "live/page_matches"
REJECTED_PAGES = "rejects/streamed_pages"

_PLAYER_KEYS = ["tournament", "p1"]


def _url_bucketed_table(name: str, url_column: str) -> StateTable:
    """Define a state table bucketed by URL prefix, so a tournament's pages share buckets."""
    return StateTable(name, f"substring_index({url_column}, '/', 5)", url_column)


_HEALTH_STATE = StateTable(FETCH_HEALTH, "trunc(date(hour_start), 'month')")
_VERSIONS_STATE = _url_bucketed_table("state/page_versions", "url")
_REJECTS_STATE = _url_bucketed_table(REJECTED_PAGES, "url")
_GAMES_STATE = _url_bucketed_table("state/page_games", "history_url")
# Standings rows are stored twice, for lookup by source page and by linked history page.
_ENTRIES_STATE = _url_bucketed_table("state/page_entries", "tournament")
_LINKS_STATE = _url_bucketed_table("state/page_links", "history_url")
_MATCHES_STATE = StateTable(PAGE_MATCHES, *_PLAYER_KEYS)


def hourly_health(fetches: DataFrame) -> DataFrame:
    """Count fetches by hourly window, page kind and outcome.

    The streaming aggregation has no watermark, so late fetches are still counted. Its state is one
    small row per hour and page kind.
    """
    hourly = fetches.groupBy(F.window("fetched_at", "1 hour"), "page_kind").agg(
        F.expr("count(*) AS fetches"),
        F.expr(f"count_if({SUCCESS_CONDITION}) AS succeeded"),
        F.expr(f"count_if(status IN {RETRYABLE_STATUSES}) AS retryable"),
    )
    return hourly.selectExpr(
        "window.start AS hour_start",
        "page_kind",
        "fetches",
        "succeeded",
        "retryable",
        "fetches - succeeded - retryable AS failed",
    )


def store_health(change: Transaction, updated_hours: DataFrame) -> None:
    """Upsert the hourly counts updated by a batch."""
    if FETCH_HEALTH in change:
        updated_hours = change.materialize(updated_hours, "hours")
    _HEALTH_STATE.replace(
        change, updated_hours.select("hour_start", "page_kind"), updated_hours
    )


def ingest_pages(change: Transaction, batch: DataFrame) -> None:
    """Update each player's match rows from standings and history pages, in any arrival order.

    State holds the rows of the latest page for each URL. When a page is replaced, match rows are
    rebuilt from that state for every player referenced by its old or new version.
    """
    newer_pages = change.materialize(_find_newer_pages(change, batch), "fetches")
    parsed = pages.read_pages(
        batch, pages.filter_by_kind(newer_pages, "standings", "history")
    )
    parsed = change.materialize(parsed, "pages")
    urls = newer_pages.select("url")
    entries = pages.standings_rows(parsed).selectExpr(
        "tournament_link AS tournament",
        "name AS p1",
        "row_no AS entry_no",
        "matches AS history_url",
    )
    games = pages.history_rows(parsed).drop(*FETCH_ORDER)
    rejected = parsed.filter("reason IS NOT NULL").select(
        "url", "page_kind", "fetch_id", "reason"
    )
    affected_entries = entries = change.materialize(entries, "entries")
    if _ENTRIES_STATE.name in change:
        previous_entries = _ENTRIES_STATE.look_up(change, urls.toDF("tournament"))
        linked_entries = _LINKS_STATE.look_up(change, urls.toDF("history_url"))
        affected_entries = change.materialize(
            entries.union(previous_entries).union(linked_entries), "entries"
        )
    links = affected_entries.join(urls.toDF("tournament"), "tournament", "left_semi")
    run_concurrently(
        change.spark,
        lambda: _VERSIONS_STATE.replace(
            change, urls, newer_pages.select("url", *FETCH_ORDER)
        ),
        lambda: _REJECTS_STATE.replace(change, urls, rejected),
        lambda: _GAMES_STATE.replace(change, urls.toDF("history_url"), games),
        lambda: _ENTRIES_STATE.replace(change, urls.toDF("tournament"), entries),
        lambda: _LINKS_STATE.replace(
            change, links.select("tournament", "history_url"), entries
        ),
    )
    players = affected_entries.select(*_PLAYER_KEYS)
    current_entries = change.materialize(
        _ENTRIES_STATE.look_up(change, players), "entries"
    )
    player_games = current_entries.join(
        _GAMES_STATE.look_up(change, current_entries.select("history_url")),
        "history_url",
    )
    match_rows = latest(player_games, MATCHES.keys, ["entry_no", "row_no"]).select(
        *MATCHES.fields
    )
    _MATCHES_STATE.replace(change, players, match_rows)


def _find_newer_pages(change: Transaction, batch: DataFrame) -> DataFrame:
    """Index the batch's available pages, of any kind, that are newer than any stored version."""
    incoming = pages.index_fetches(batch).filter("available")
    if _VERSIONS_STATE.name not in change:
        return incoming
    version_expr = f"struct({', '.join(FETCH_ORDER)})"
    existing = _VERSIONS_STATE.look_up(change, batch.select("url"))
    joined = incoming.join(
        existing.selectExpr("url", f"{version_expr} AS known"), "url", "left"
    )
    return joined.filter(f"known IS NULL OR {version_expr} > known").drop("known")
