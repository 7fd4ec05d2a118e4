"""Ingestion job entry points.

Each job takes the input table directory and an optional store directory for merged tables and
rejects. If the latter is omitted, it writes to a new store in the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmill.ingestion import crawl, loads
from deckmill.ingestion.inventory import build_raw_inventory
from deckmill.ingestion.refresh import MONTHLY_MART, refresh_months
from deckmill.plans.warehouse import Warehouse
from deckmill.session import run_concurrently
from deckmill.sources import lookups, pages
from deckmill.sources.files import materialize
from deckmill.sources.load_files import (
    read_load_lines,
    nested_cards,
    parse_lines,
    valid_records,
)
from deckmill.sources.pages import FETCH_ORDER
from deckmill.sources.schemas import (
    CARD_LINES,
    DECKS,
    MATCHES,
    RAW_TABLES,
    STANDINGS,
    TOURNAMENTS,
    RawTable,
)
from deckmill.sources.store import TableStore
from deckmill.sources.tables import SourceTables, raw_name

# The month used by the README walkthrough and the `*_example_month` jobs.
EXAMPLE_MONTH = "2026-01"


def _open_store_and_sources(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> tuple[TableStore, SourceTables]:
    store = TableStore(spark, store_dir)
    return store, SourceTables(spark, data_dir, store)


def _read_pages(sources: SourceTables, *kinds: str) -> tuple[DataFrame, DataFrame]:
    """Return the URL index and the parsed pages for the given page kinds."""
    fetches = sources["site_pages"]
    index = materialize(
        pages.filter_by_kind(pages.index_fetches(fetches), *kinds), "fetches"
    )
    return index, pages.read_pages(fetches, index)


def _parse_and_report(store: TableStore, sources: SourceTables, kind: str) -> DataFrame:
    """Parse and materialize the usable pages of one kind, and write failures to a reject table."""
    index, parsed = _read_pages(sources, kind)
    parsed = materialize(parsed, "pages")
    store.publish(f"rejects/{kind}_pages", pages.failed_pages(index, parsed))
    return parsed


def extract_listing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse listing pages into tournament records, and report pages missing the listing table."""
    parsed = _parse_and_report(
        *_open_store_and_sources(spark, data_dir, store_dir), "listing"
    )
    return pages.listed_tournaments(parsed).drop(*FETCH_ORDER)


def extract_standings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse standings pages into player records with their links, and report rejected pages."""
    parsed = _parse_and_report(
        *_open_store_and_sources(spark, data_dir, store_dir), "standings"
    )
    return pages.standings_rows(parsed).drop(*FETCH_ORDER)


def extract_decklists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse decklist pages into card lines; reject and report decks with any invalid line."""
    parsed = _parse_and_report(
        *_open_store_and_sources(spark, data_dir, store_dir), "decklist"
    )
    return pages.card_lines(parsed)


def extract_match_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse history pages into one record per match. Fetched history pages are never rejected."""
    _, parsed = _read_pages(SourceTables.open(spark, data_dir, store_dir), "history")
    return pages.history_rows(parsed).drop(*FETCH_ORDER)


def extract_failures(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return a reject table of fetched URLs that ingestion must skip, with reasons."""
    store, sources = _open_store_and_sources(spark, data_dir, store_dir)
    fetches = sources["site_pages"]
    with store.transaction() as txn:
        index = txn.materialize(pages.index_fetches(fetches), "fetches")
        parsed = pages.read_pages(
            fetches, pages.filter_by_kind(index, "listing", "standings", "decklist")
        )
        return txn.write("rejects/all_pages", pages.failed_pages(index, parsed))


def crawl_frontier(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the linked pages that are still missing, and whether each should be retried."""
    return crawl.build_frontier(
        SourceTables.open(spark, data_dir, store_dir)["site_pages"]
    )


def raw_table_inventory(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report raw table row counts per tournament, to identify gaps that need a backfill."""
    return build_raw_inventory(SourceTables.open(spark, data_dir, store_dir))


def select_month(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    month: str | None = None,
    backfill: bool = False,
) -> DataFrame:
    """List the tournaments that a monthly run would load, and report unparseable dates."""
    month_start = None if backfill else crawl.parse_month_start(month)
    store, sources = _open_store_and_sources(spark, data_dir, store_dir)
    _, parsed = _read_pages(sources, "listing")
    listings = materialize(pages.listed_tournaments(parsed), "listed")
    store.publish(crawl.UNPARSEABLE_DATES, crawl.unreadable_dates(listings))
    return crawl.filter_tournaments_by_month(listings, month_start).select(
        "listing_url", "row_no", "tournament_page", "tournament_date", "data_name"
    )


def ingest_month(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    month: str | None = None,
    backfill: bool = False,
    site: str = pages.BASE_URL,
) -> DataFrame:
    """Merge a month's pages into the raw tables, and return upsert counts per tournament.

    `month` is YYYY-MM and defaults to the current month; `backfill` overrides it.
    """
    return crawl.ingest(
        *_open_store_and_sources(spark, data_dir, store_dir), month, backfill, site
    )


def ingest_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the pages of all listed tournaments, and return the updated raw table inventory."""
    store, sources = _open_store_and_sources(spark, data_dir, store_dir)
    crawl.ingest(store, sources, backfill=True)
    return build_raw_inventory(sources)


def refresh_end_to_end(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    month: str | None = None,
    backfill: bool = False,
) -> DataFrame:
    """Ingest a month and, if that succeeds, rebuild the warehouse and return archetype stats."""
    store, sources = _open_store_and_sources(spark, data_dir, store_dir)
    crawl.ingest(store, sources, month, backfill)
    return Warehouse(sources, store).build()["mart_archetype_stats"]


def select_example_month(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run `select_month` for January 2026."""
    return select_month(spark, data_dir, store_dir, month=EXAMPLE_MONTH)


def ingest_example_month(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run `ingest_month` for January 2026."""
    return ingest_month(spark, data_dir, store_dir, month=EXAMPLE_MONTH)


def refresh_example_month(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run `refresh_end_to_end` for January 2026."""
    return refresh_end_to_end(spark, data_dir, store_dir, month=EXAMPLE_MONTH)


def load_line_rejects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the load files, then write and return the rejected lines with their reasons."""
    store, sources = _open_store_and_sources(spark, data_dir, store_dir)
    with store.transaction() as txn:
        loads.set_rejects_aside(txn, parse_lines(sources["load_lines"]))
    return store.read(loads.REJECTED_LINES)


def _get_load_lines(sources: SourceTables, table: RawTable) -> DataFrame:
    return sources["load_lines"].filter(F.col("target_table") == table.name)


def load_nested_decks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Normalize all delivered deck versions into a deck table and a child card-line table."""
    store, sources = _open_store_and_sources(spark, data_dir, store_dir)
    with store.transaction() as txn:
        parsed = txn.materialize(
            parse_lines(_get_load_lines(sources, DECKS).distinct()), "lines"
        )
        decks = valid_records(parsed, DECKS)
        card_lines = nested_cards(decks).select(
            "line_id",
            "list_idx",
            "load_id",
            *DECKS.keys,
            "name",
            "code",
            "quantity",
            "kind",
        )
        written, *_ = run_concurrently(
            spark,
            lambda: txn.write("delivered/deck_cards", card_lines),
            lambda: txn.write("delivered/decks", decks.drop("decklist")),
            lambda: loads.set_rejects_aside(txn, parsed),
        )
    return written


def _merge(store: TableStore, sources: SourceTables, table: RawTable) -> DataFrame:
    """Merge one table's load lines, and return the full table with each row's `origin`."""
    is_first_merge = raw_name(table.name) not in store
    with store.transaction() as txn:
        parsed = txn.materialize(parse_lines(_get_load_lines(sources, table)), "lines")
        written = loads.merge_lines(txn, sources, parsed, [table])[table]
    if is_first_merge:
        return written
    changed = (
        written.filter("origin <> 'kept'")
        .select("row_id", "origin")
        .hint("shuffle_hash")
    )
    return (
        sources[table.name].join(changed, "row_id", "left").fillna({"origin": "kept"})
    )


def merge_tournaments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert loaded tournaments by page URL."""
    merged = _merge(*_open_store_and_sources(spark, data_dir, store_dir), TOURNAMENTS)
    return merged.select(*TOURNAMENTS.fields, "load_id", "origin")


def merge_standings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert loaded standings rows by tournament and player."""
    merged = _merge(*_open_store_and_sources(spark, data_dir, store_dir), STANDINGS)
    return merged.select(*STANDINGS.fields, "load_id", "origin")


def merge_matches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert loaded match rows by tournament, round and player."""
    merged = _merge(*_open_store_and_sources(spark, data_dir, store_dir), MATCHES)
    return merged.select(*MATCHES.fields, "load_id", "origin")


def merge_decks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert loaded decks and their card lines, and return every deck with its size."""
    store, sources = _open_store_and_sources(spark, data_dir, store_dir)
    merged = _merge(store, sources, DECKS)
    deck_sizes = (
        sources[CARD_LINES]
        .groupBy(F.expr("parent_id AS row_id"))
        .agg(F.expr("count(*) AS lines"), F.expr("sum(quantity) AS copies"))
    )
    return merged.join(deck_sizes.hint("shuffle_hash"), "row_id", "left").selectExpr(
        *DECKS.fields,
        "load_id",
        "coalesce(lines, 0) AS card_lines",
        "coalesce(copies, 0) AS total_quantity",
        "origin",
    )


def resume_interrupted_loads(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    loads_per_commit: int = 100,
) -> DataFrame:
    """Apply the pending load files to the store, and return its ledger."""
    store, sources = _open_store_and_sources(spark, data_dir, store_dir)
    return loads.apply_pending_loads(
        store, sources, sources["load_lines"], loads_per_commit
    )


def refresh_changed_months(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the pending loads, then incrementally refresh and return the monthly mart."""
    store, sources = _open_store_and_sources(spark, data_dir, store_dir)
    refresh_months(store, sources)
    return store.read(MONTHLY_MART.table)


def merge_json_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    path: str,
    table: str,
    load_id: int,
) -> DataFrame:
    """Upsert JSON-lines files into one raw table, and count the keys inserted and replaced."""
    targets = {target.name: target for target in RAW_TABLES}
    if table not in targets:
        raise ValueError(f"unknown table {table!r}; choose from {', '.join(targets)}")
    store, sources = _open_store_and_sources(spark, data_dir, store_dir)
    lines = read_load_lines(spark, path, table, load_id)
    with store.transaction() as txn:
        parsed = txn.materialize(parse_lines(lines), "lines")
        (written,) = loads.merge_lines(txn, sources, parsed, [targets[table]]).values()
    return (
        written.filter("origin <> 'kept'")
        .groupBy("origin")
        .agg(F.expr("count(*) AS keys"))
    )


def _publish_lookup(
    store: TableStore, table: str, validated: lookups.ValidatedFile
) -> DataFrame:
    with store.transaction() as txn:
        written, _ = run_concurrently(
            store.spark,
            lambda: txn.write(raw_name(table), validated.rows),
            lambda: txn.write(f"rejects/{table}", validated.rejected),
        )
    return written


def _read_lookup_lines(
    sources: SourceTables, path: str | None, file_name: str
) -> DataFrame:
    if path is None:
        return sources["lookup_lines"]
    return lookups.read_lookup_lines(sources.spark, path, file_name)


def load_set_file(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    path: str | None = None,
) -> DataFrame:
    """Load the card set calendar CSV for use by later builds in the same store.

    Reads from `path` if given, otherwise from the `lookup_lines` table.
    """
    store, sources = _open_store_and_sources(spark, data_dir, store_dir)
    lines = _read_lookup_lines(sources, path, lookups.SET_FILE)
    return _publish_lookup(store, "card_sets", lookups.read_set_file(lines))


def load_rule_file(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    path: str | None = None,
) -> DataFrame:
    """Load the archetype rules CSV for use by later builds in the same store.

    Reads from `path` if given, otherwise from the `lookup_lines` table.
    """
    store, sources = _open_store_and_sources(spark, data_dir, store_dir)
    lines = _read_lookup_lines(sources, path, lookups.RULE_FILE)
    return _publish_lookup(store, "archetype_rules", lookups.read_rule_file(lines))
