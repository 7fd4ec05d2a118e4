"""Parse fetched web pages into tournaments, standings, card lines and games.

HTML is never shuffled. Callers select pages from a narrow index of the fetches, and `read_pages`
parses those pages in the scan tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from deckmill.functions.text import (
    CARD_LINE_PATTERN,
    card_kind,
    card_name,
    parse_card_quantity,
    parse_printing_code,
)
from deckmill.operators.bloom import build_bloom_filter
from deckmill.session import register_pickle_by_value
from deckmill.sources import markup

BASE_URL = "https://play.cardhall.example"
FETCH_ORDER = ("fetched_at", "fetch_id")
SUCCESS_CONDITION = "status = 200 AND html IS NOT NULL"

# HTTP status codes for rate limiting and transient server errors.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)

# Columns required in every standings row, and the minimum number of cells in a game row.
REQUIRED_HEADERS = ("Place", "Name", "Record")
HISTORY_CELLS = 5

# Maximum number of parsed pages a task holds in memory as Python objects.
PAGE_BATCH_SIZE = 256

_ATTRIBUTES_TYPE = pa.map_(pa.string(), pa.string())
_LINKED_TEXTS_TYPE = pa.list_(pa.struct({"text": pa.string(), "href": pa.string()}))
_CONTENT_TYPES = {
    "listing": pa.list_(pa.struct({"own": _ATTRIBUTES_TYPE, "link": _ATTRIBUTES_TYPE})),
    "standings": pa.struct(
        {"headers": pa.list_(pa.string()), "rows": pa.list_(_LINKED_TEXTS_TYPE)}
    ),
    "history": pa.list_(pa.list_(pa.string())),
    "decklist": pa.list_(
        pa.struct({"heading": pa.string(), "lines": _LINKED_TEXTS_TYPE})
    ),
}

register_pickle_by_value(markup.__name__)


def index_fetches(fetches: DataFrame) -> DataFrame:
    """Return one narrow row per URL with its `fetches` count and an `available` flag.

    A URL is available if any fetch succeeded. `fetched_at`, `fetch_id`, `page_kind` and `status`
    come from its latest successful fetch, falling back to its latest fetch.
    """
    best_fetch_expr = f"max(struct({SUCCESS_CONDITION} AS available, {', '.join(FETCH_ORDER)}, page_kind, status))"
    index = fetches.groupBy("url").agg(
        F.expr("count(*) AS fetches"), F.expr(f"{best_fetch_expr} AS best")
    )
    return index.select("url", "fetches", "best.*")


def filter_by_kind(index: DataFrame, *kinds: str) -> DataFrame:
    return index.where(F.col("page_kind").isin(*kinds))


def read_pages(fetches: DataFrame, index: DataFrame) -> DataFrame:
    """Parse the available pages listed in `index`, which is evaluated several times.

    The scan is filtered by page kind, time range and a Bloom filter on the fetch IDs. A semi join
    after parsing removes the few false positives.
    """
    available = index.where("available")
    page_count, kinds, *time_range = available.selectExpr(
        "count(*)",
        "collect_set(page_kind)",
        "string(min(fetched_at))",
        "string(max(fetched_at))",
    ).first()
    in_time_range = F.col("fetched_at").between(
        *(F.lit(ts).cast("timestamp_ntz") for ts in time_range)
    )
    candidates = (
        filter_by_kind(fetches, *kinds).where(SUCCESS_CONDITION).where(in_time_range)
    )
    candidates = candidates.where(
        build_bloom_filter(available.select("fetch_id"), page_count)
    )
    parsed = _parse_html(candidates.select("url", "page_kind", *FETCH_ORDER, "html"))
    return parsed.join(available.select("fetch_id"), "fetch_id", "left_semi")


def _parse_html(pages: DataFrame) -> DataFrame:
    """Replace `html` with one content column per page kind, and add `reason` for rejected pages."""
    content_types = _CONTENT_TYPES
    readers = markup.READERS
    parse = markup.parse
    batch_size = PAGE_BATCH_SIZE

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, batch_size)
            for batch in batches
            for offset in range(0, len(batch), batch_size)
        )
        for chunk in chunks:
            kinds = chunk["page_kind"].to_pylist()
            parsed = chunk.drop_columns("html")
            for kind, reader in readers.items():
                values = [
                    reader(parse(html.as_py())) if page_kind == kind else None
                    for page_kind, html in zip(kinds, chunk["html"])
                ]
                parsed = parsed.append_column(
                    kind, pa.array(values, content_types[kind])
                )
            yield parsed

    schema = StructType(
        [field for field in pages.schema if field.name != "html"]
        + [StructField(kind, from_arrow_type(content_types[kind])) for kind in readers]
    )
    return pages.mapInArrow(parse_batches, schema).withColumn(
        "reason", _rejection_reason()
    )


def _rejection_reason() -> Column:
    missing_cell_expr = " OR ".join(
        f"array_position(standings.headers, '{header}') NOT BETWEEN 1 AND size(cells)"
        for header in REQUIRED_HEADERS
    )
    table_error = F.expr(
        f"""CASE WHEN page_kind = 'listing' AND listing IS NULL THEN 'no_table'
                 WHEN page_kind = 'standings' AND standings IS NULL THEN 'no_table'
                 WHEN exists(standings.rows, cells -> {missing_cell_expr}) THEN 'missing_column' END"""
    )

    def get_block_error(block: Column) -> Column:
        has_invalid_line = F.exists(
            block["lines"], lambda line: ~line["text"].rlike(CARD_LINE_PATTERN)
        )
        has_unknown_kind = card_kind(block["heading"]).isNull()
        return F.when(has_unknown_kind, "bad_heading").when(
            has_invalid_line, "bad_card_line"
        )

    return F.coalesce(
        table_error, F.get(F.array_compact(F.transform("decklist", get_block_error)), 0)
    )


def _filter_accepted(parsed: DataFrame, kind: str) -> DataFrame:
    return parsed.where(f"page_kind = '{kind}' AND reason IS NULL")


def _absolute_url(href_expr: str, base_url: str) -> Column:
    return F.concat(F.lit(base_url), F.expr(f"nullif({href_expr}, '')"))


def listed_tournaments(parsed: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return one unvalidated tournament record per row of each listing page."""
    rows = _filter_accepted(parsed, "listing").selectExpr(
        "*", "posexplode(listing) AS (position, row)"
    )
    attributes = ("name", "organizer", "format", "players", "winner")
    return rows.withColumn(
        "tournament_page", _absolute_url("row.link['href']", base_url)
    ).selectExpr(
        "url AS listing_url",
        "position + 1 AS row_no",
        "tournament_page",
        "row.own['data-date'] AS data_date",
        "coalesce(nullif(row.link['data-time'], ''), row.own['data-time']) AS data_time",
        *[f"row.own['data-{name}'] AS data_{name}" for name in attributes],
        *FETCH_ORDER,
    )


def standings_rows(parsed: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return a record per player on each accepted standings page, mapping headers by position."""
    tables = _filter_accepted(parsed, "standings").select(
        "url", *FETCH_ORDER, "standings.*"
    )
    # A single page can hold a large share of all players, so rebalance its rows to avoid skew.
    exploded = tables.selectExpr("*", "posexplode(rows) AS (position, cells)").drop(
        "rows"
    )
    rows = exploded.hint("rebalance", "url", "position").selectExpr(
        "url",
        *FETCH_ORDER,
        "position",
        "cells",
        "reverse(slice(headers, 1, size(cells))) AS named",
    )

    def build_cell_expr(header: str) -> str:
        """Return SQL that selects the row's last cell under `header`, or null if there is none."""
        return f"get(cells, size(named) - int(nullif(array_position(named, '{header}'), 0)))"

    return rows.withColumn(
        "decklist_link", _absolute_url(f"{build_cell_expr('List')}.href", base_url)
    ).selectExpr(
        "url AS tournament_link",
        "position + 1 AS row_no",
        *[
            f"{build_cell_expr(header)}.text AS {header.lower()}"
            for header in (*REQUIRED_HEADERS, "Deck", "Points")
        ],
        "decklist_link",
        "replace(decklist_link, '/decklist') AS matches",
        *FETCH_ORDER,
    )


def history_rows(parsed: DataFrame) -> DataFrame:
    """Return one unvalidated record per game on each history page, skipping short rows (notes)."""
    games_expr = f"filter(history, cells -> size(cells) >= {HISTORY_CELLS})"
    rows = _filter_accepted(parsed, "history").selectExpr(
        "*", f"posexplode({games_expr}) AS (position, cells)"
    )
    return rows.selectExpr(
        "url AS history_url",
        "position + 1 AS row_no",
        "cells[0] AS round",
        "cells[1] AS result",
        "cells[2] AS p2",
        *FETCH_ORDER,
    )


def accepted_decklists(parsed: DataFrame) -> DataFrame:
    """Return the `decklist_link` of each accepted decklist page, including those with no cards."""
    return _filter_accepted(parsed, "decklist").selectExpr("url AS decklist_link")


def card_lines(parsed: DataFrame) -> DataFrame:
    """Return one record per card line of each accepted decklist page, indexed within the page."""
    kinds = F.transform("decklist.heading", card_kind).alias("kinds")
    lines_expr = "transform(decklist, (block, n) -> transform(block.lines, line -> struct(n, line)))"
    rows = (
        _filter_accepted(parsed, "decklist")
        .select("url", "decklist", kinds)
        .selectExpr(
            "url", "kinds", f"posexplode(flatten({lines_expr})) AS (list_idx, entry)"
        )
    )
    text = F.col("entry.line.text")
    link = F.col("entry.line.href")
    return rows.select(
        F.expr("url AS decklist_link"),
        "list_idx",
        parse_card_quantity(text).alias("quantity"),
        card_name(text).alias("name"),
        parse_printing_code(text, link).alias("code"),
        F.expr("kinds[entry.n] AS kind"),
    )


def failed_pages(index: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the rows of `index` whose page is unavailable or was rejected."""
    with_reasons = index.join(
        parsed.where("reason IS NOT NULL").select("url", "reason"), "url", "left"
    )
    return with_reasons.where("NOT available OR reason IS NOT NULL").selectExpr(
        "url", "page_kind", "coalesce(reason, 'unavailable') AS reason", "fetches"
    )
