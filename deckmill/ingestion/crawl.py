"""Crawl ingestion: listings link to standings, which link to decklists and match histories.

Links are resolved with joins, and only the linked pages are parsed.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.functions.text import parse_timestamp_date
from deckmill.ingestion.merge import merge_records
from deckmill.session import run_concurrently
from deckmill.sources import pages
from deckmill.sources.files import materialize
from deckmill.sources.pages import FETCH_ORDER
from deckmill.sources.partitions import DEFAULT_PARTITION, assign_partition
from deckmill.sources.schemas import (
    DECKS,
    EPOCH,
    MATCHES,
    STANDINGS,
    TOURNAMENTS,
    RawTable,
    load_columns,
)
from deckmill.sources.store import TableStore, Transaction, empty_table
from deckmill.sources.tables import SourceTables

FAILED_PAGES = "rejects/pages"
REJECTED_RECORDS = "rejects/extracted_records"
UNPARSEABLE_DATES = "reports/unreadable_listing_dates"

MAX_RETRIES = 5

# Deduplication order: keep the record from the latest fetch, breaking ties by highest row number.
_PAGE_ORDER = (*FETCH_ORDER, "row_no")
_REPORT_SCHEMA = (
    "target_table string, tournament_url string, inserted bigint, replaced bigint"
)


def parse_month_start(month: str | None) -> dt.date:
    """Return the first day of a YYYY-MM month, defaulting to the current month in UTC."""
    if month is None:
        return dt.datetime.now(dt.timezone.utc).date().replace(day=1)
    if not re.fullmatch(r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"the month must be written YYYY-MM, not {month!r}")
    return dt.date.fromisoformat(f"{month}-01")


def filter_tournaments_by_month(
    listings: DataFrame, month: dt.date | None
) -> DataFrame:
    """Add `tournament_date` to the listing rows and filter them to `month`, if given."""
    with_date = listings.withColumn(
        "tournament_date", parse_timestamp_date("data_date")
    )
    if month is None:
        return with_date
    return with_date.filter(
        f"trunc(tournament_date, 'month') = DATE '{month.isoformat()}'"
    )


def unreadable_dates(listings: DataFrame) -> DataFrame:
    """Return the listing rows with unparseable dates, which every monthly run skips."""
    unparseable = listings.filter(parse_timestamp_date("data_date").isNull())
    return unparseable.select("listing_url", "row_no", "tournament_page", "data_date")


@dataclass(frozen=True)
class Extraction:
    """Records and error reports from one extraction pass over the fetched pages."""

    records: dict[RawTable, DataFrame]
    card_lines: DataFrame
    failed_pages: DataFrame
    unreadable_dates: DataFrame


def extract(
    txn: Transaction,
    fetches: DataFrame,
    month: dt.date | None,
    site: str = pages.BASE_URL,
) -> Extraction:
    """Extract a month's tournaments and their linked records; all months if `month` is None."""
    index = txn.materialize(pages.index_fetches(fetches), "fetches")

    def parse_pages(page_index: DataFrame, *kinds: str) -> DataFrame:
        return txn.materialize(
            pages.read_pages(fetches, pages.filter_by_kind(page_index, *kinds)), "pages"
        )

    def filter_index(links: DataFrame) -> DataFrame:
        return index.join(links.select("url").distinct(), "url", "left_semi")

    listing_pages = parse_pages(index, "listing")
    listings = pages.listed_tournaments(listing_pages, site)
    tournaments = filter_tournaments_by_month(listings, month)

    standings_links = _standings_links(tournaments)
    standings_pages = parse_pages(
        txn.materialize(filter_index(standings_links), "linked"), "standings"
    )
    standings = txn.materialize(
        pages.standings_rows(standings_pages, site), "standings"
    )

    detail_links = _detail_links(standings)
    detail_pages = parse_pages(
        txn.materialize(filter_index(detail_links), "linked"), "decklist", "history"
    )

    entries = standings.selectExpr("*", "tournament_link AS tournament")
    players = entries.withColumnRenamed("name", "player")
    decks = players.join(
        pages.accepted_decklists(detail_pages), "decklist_link", "left_semi"
    )
    histories = entries.selectExpr(
        "tournament", "name AS p1", "matches AS history_url"
    ).distinct()
    matches = histories.join(pages.history_rows(detail_pages), "history_url")

    parsed = listing_pages.unionByName(standings_pages).unionByName(detail_pages)
    return Extraction(
        {
            TOURNAMENTS: tournaments,
            STANDINGS: standings,
            DECKS: decks,
            MATCHES: matches,
        },
        pages.card_lines(detail_pages),
        _find_failed_pages(index, parsed, standings_links.unionByName(detail_links)),
        unreadable_dates(listings),
    )


def _standings_links(tournaments: DataFrame) -> DataFrame:
    return tournaments.selectExpr("tournament_page AS url", "'standings' AS page_kind")


def _detail_links(standings: DataFrame) -> DataFrame:
    unpivot_expr = (
        "stack(2, decklist_link, 'decklist', matches, 'history') AS (url, page_kind)"
    )
    return standings.selectExpr(unpivot_expr)


def build_frontier(fetches: DataFrame, site: str = pages.BASE_URL) -> DataFrame:
    """Return the crawl frontier: linked pages that have not been fetched successfully yet.

    `worth_retrying` is false once a page has exhausted its retries, or when its last status is
    non-retryable, such as 404.
    """
    index = materialize(pages.index_fetches(fetches), "fetches")
    link_sources = pages.filter_by_kind(index, "listing", "standings")
    parsed = materialize(pages.read_pages(fetches, link_sources), "pages")
    links = _standings_links(pages.listed_tournaments(parsed, site)).union(
        _detail_links(pages.standings_rows(parsed, site))
    )
    link_status = (
        links.filter("url IS NOT NULL")
        .distinct()
        .join(index.drop("page_kind"), "url", "left")
    )
    is_retryable = f"status = 200 OR status IN {pages.RETRYABLE_STATUSES}"
    return link_status.filter("available IS NOT TRUE").selectExpr(
        "url",
        "page_kind",
        "coalesce(fetches, 0) AS fetches",
        "status AS last_status",
        f"coalesce(fetches <= {MAX_RETRIES} AND ({is_retryable}), true) AS worth_retrying",
    )


def _find_failed_pages(
    index: DataFrame, parsed: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the listings and linked pages that failed, plus links that were never fetched."""
    links = links.filter("url IS NOT NULL").distinct()
    required_urls = links.select("url").union(
        pages.filter_by_kind(index, "listing").select("url")
    )
    never_fetched = links.join(index, "url", "left_anti").selectExpr(
        "url", "page_kind", "'not_fetched' AS reason", "0L AS fetches"
    )
    failed = pages.failed_pages(index.join(required_urls, "url", "left_semi"), parsed)
    return failed.unionByName(never_fetched)


def ingest(
    store: TableStore,
    sources: SourceTables,
    month: str | None = None,
    backfill: bool = False,
    site: str = pages.BASE_URL,
) -> DataFrame:
    """Merge one month's pages, or all pages with `backfill`, into the raw tables in one commit.

    Returns inserted and replaced key counts per table and tournament. Failed pages and invalid
    records do not fail the run; they are written to reject tables under the run's `month` (null
    for a backfill). Raw tables with no valid incoming rows are left unchanged.
    """
    fetches = sources["site_pages"]
    month_start = None if backfill else parse_month_start(month)

    def with_cards(decks: DataFrame) -> DataFrame:
        return decks.join(extraction.card_lines, "decklist_link")

    def merge_table(table: RawTable) -> DataFrame | None:
        valid = extraction.records[table].filter(
            f"NOT ({_missing_required_predicate(table)})"
        )
        if valid.isEmpty():
            return None
        incoming = valid.selectExpr("*", *load_columns(load_id))
        written = merge_records(txn, sources, table, incoming, _PAGE_ORDER, with_cards)
        return written.filter("origin <> 'kept'").selectExpr(
            f"'{table.name}' AS target_table",
            f"{table.tournament} AS tournament_url",
            "origin",
        )

    def write_rejects(name: str, df: DataFrame) -> None:
        partitioned = assign_partition(
            df.withColumn("month", F.lit(month_start).cast("date")), "month"
        )
        txn.write(
            name,
            partitioned,
            replacing=[month_start.isoformat() if month_start else DEFAULT_PARTITION],
        )

    with store.transaction() as txn:
        extraction, load_id = run_concurrently(
            store.spark,
            lambda: extract(txn, fetches, month_start, site),
            lambda: _load_id(fetches),
        )
        merged = run_concurrently(
            store.spark,
            *[partial(merge_table, table) for table in extraction.records],
            lambda: write_rejects(FAILED_PAGES, extraction.failed_pages),
            lambda: write_rejects(
                REJECTED_RECORDS, _find_invalid_records(extraction.records)
            ),
            lambda: txn.write(UNPARSEABLE_DATES, extraction.unreadable_dates),
        )[: len(extraction.records)]
    changes = [df for df in merged if df is not None]
    if not changes:
        return empty_table(store.spark, _REPORT_SCHEMA)
    return (
        reduce(DataFrame.union, changes)
        .groupBy("target_table", "tournament_url")
        .agg(
            F.expr("count_if(origin = 'inserted') AS inserted"),
            F.expr("count_if(origin = 'replaced') AS replaced"),
        )
    )


def _load_id(fetches: DataFrame) -> int:
    """Return the latest fetch time in epoch seconds, so that reruns get the same load ID."""
    return (
        fetches.selectExpr(f"timestampdiff(SECOND, {EPOCH}, max(fetched_at))").first()[
            0
        ]
        or 0
    )


def _missing_required_predicate(table: RawTable) -> str:
    return " OR ".join(
        f"{field} IS NULL" for field in table.required if field in table.fields
    )


def _find_invalid_records(records: Mapping[RawTable, DataFrame]) -> DataFrame:
    invalid = [
        df.filter(_missing_required_predicate(table)).selectExpr(
            f"'{table.name}' AS target_table",
            "fetch_id",
            "row_no",
            "'missing_field' AS reason",
            f"to_json(struct({', '.join(table.fields)})) AS record",
        )
        for table, df in records.items()
    ]
    return reduce(DataFrame.union, invalid)
