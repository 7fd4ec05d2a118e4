"""Tests for page extraction, using a pure-Python reference and individual HTML snippets."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from deckmill.ingestion import crawl, jobs
from deckmill.sources import markup
from tests.crawl_by_hand import ReferenceCrawl, tournament_date
from tests.odd_tables import render_page
from tests.support import assert_rows_equal, read_table, write_tables


@pytest.fixture(scope="module")
def by_hand(any_dir):
    return ReferenceCrawl(any_dir)


@pytest.mark.parametrize(
    ("job", "kind", "first_number"),
    [
        (jobs.extract_listing, "listing", 1),
        (jobs.extract_standings, "standings", 1),
        (jobs.extract_decklists, "decklist", 0),
    ],
)
def test_extracts_rows_and_reports_failed_pages(
    spark, store, by_hand, job, kind, first_number
):
    assert_rows_equal(
        job(spark, by_hand.data_dir, store.root), by_hand.numbered(kind, first_number)
    )
    expected_failures = [failure for failure in by_hand.failures if failure[1] == kind]
    assert_rows_equal(store.read(f"rejects/{kind}_pages"), expected_failures)


def test_extracts_match_history(spark, by_hand):
    assert_rows_equal(
        jobs.extract_match_history(spark, by_hand.data_dir), by_hand.numbered("history")
    )


def test_lists_all_failures(spark, by_hand):
    assert_rows_equal(jobs.extract_failures(spark, by_hand.data_dir), by_hand.failures)


def test_selects_month_and_reports_unparseable_dates(spark, store, by_hand):
    rows = [
        (url, row_number, link, tournament_date(date), name)
        for url, row_number, link, date, _, name, *_ in by_hand.numbered("listing")
    ]
    selected_df = jobs.select_month(
        spark, by_hand.data_dir, store.root, month="2026-01"
    )
    assert_rows_equal(
        selected_df, [row for row in rows if str(row[3]).startswith("2026-01")]
    )
    assert store.read(crawl.UNPARSEABLE_DATES).count() == sum(
        row[3] is None for row in rows
    )
    assert_rows_equal(
        jobs.select_month(spark, by_hand.data_dir, month="nonsense", backfill=True),
        rows,
    )


def test_crawl_frontier_lists_links_without_successful_fetch(spark, by_hand):
    links = {(row[2], "standings") for row in by_hand.numbered("listing")}
    for *_, decklist_url, history_url in by_hand.numbered("standings"):
        links |= {(decklist_url, "decklist"), (history_url, "history")}
    fetches = read_table(by_hand.data_dir, "site_pages")
    fetches.sort(key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]))
    expected = []
    for url, kind in links:
        attempts = [fetch for fetch in fetches if fetch["url"] == url]
        if url and not any(
            a["status"] == 200 and a["html"] is not None for a in attempts
        ):
            status = attempts[-1]["status"] if attempts else None
            is_retryable = len(attempts) < 6 and status in (
                None,
                200,
                429,
                500,
                502,
                503,
                504,
            )
            expected.append((url, kind, len(attempts), status, is_retryable))
    assert_rows_equal(jobs.crawl_frontier(spark, by_hand.data_dir), expected)


def test_edge_case_pages_cover_all_failure_reasons(odd_dir):
    reasons = {failure[2] for failure in ReferenceCrawl(odd_dir).failures}
    assert reasons == {
        "unavailable",
        "no_table",
        "missing_column",
        "bad_heading",
        "bad_card_line",
    }


def _write_site_pages(tmp_path, kind, **html_by_url):
    ts = dt.datetime(2026, 1, 1)
    rows = [
        (n, url, kind, ts, 200, render_page(html))
        for n, (url, html) in enumerate(html_by_url.items())
    ]
    return write_tables(tmp_path, site_pages=rows)


def _render_card_block(heading, *lines):
    cards = "".join(f"<p>{line}</p>" for line in lines)
    return f"<div class='cards'><div class='heading'>{heading}</div>{cards}</div>"


def test_parses_card_lines(spark, tmp_path):
    lines = {
        "4 Scout's Lantern (QEM-172)": (4, "Scout's Lantern", "QEM-172"),
        "2 Old Ledger (QEM 190)": (2, "Old Ledger", None),
        "1 St. Olp (QEM-122)": (1, "St", None),
        "2 Ñandú ex (X-1)": (2, "Ñandú ex", "X-1"),
        "<a href='https://x/cards/QTV/7b'>1&nbsp;Lurmume-Ko&nbsp;</a>": (
            1,
            "Lurmume-Ko",
            "QTV-7b",
        ),
        "<a href='/cards/QTV/7'>0 Own (A-1) foil</a>": (0, "Own", "A-1"),
    }
    data_dir = _write_site_pages(
        tmp_path, "decklist", deck=_render_card_block("Creature trainer", *lines)
    )
    expected = [("deck", n, *card, "trainer") for n, card in enumerate(lines.values())]
    assert_rows_equal(jobs.extract_decklists(spark, data_dir), expected)


def test_failure_reason_is_first_error_on_page(spark, tmp_path):
    data_dir = _write_site_pages(
        tmp_path,
        "decklist",
        line_first=_render_card_block("Energy", "1 Fine", "x")
        + _render_card_block("Sideboard"),
        heading_first=_render_card_block("Sideboard", "x"),
        no_heading="<div class='cards'></div>",
        no_blocks="",
    )
    assert_rows_equal(
        jobs.extract_failures(spark, data_dir).select("url", "reason"),
        [
            ("line_first", "bad_card_line"),
            ("heading_first", "bad_heading"),
            ("no_heading", "bad_heading"),
        ],
    )


def test_duplicate_header_maps_to_last_matching_cell(spark, tmp_path):
    table = (
        "<div class='standings completed'><table><tr><th>Place<th>Name<th>Record<th>Name"
        "<tr><td>1<td>early<td>r<td>late<td>extra<tr><td>2<td>early<td>r</table></div>"
    )
    df = jobs.extract_standings(
        spark, _write_site_pages(tmp_path, "standings", cup=table)
    )
    assert_rows_equal(
        df.select("place", "name", "deck"), [("1", "late", None), ("2", "early", None)]
    )


@pytest.mark.parametrize(
    ("row", "values"),
    [
        ("<td>a<td><p>b<td>c", ["a", "b", "c"]),
        ("<TD title='1 > 0'>1 < 2</TD>", ["1 < 2"]),
        ("<td><svg><title>Ann</title></svg></td>", ["Ann"]),
        ("<td><textarea rows=2>a <b> &amp; c</textarea></td>", ["a <b> & c"]),
        ("<td> a <!-- <td>x</td> --> b <br/> c </span> d</td>", ["abcd"]),
        ("<td><script>'</td><td>'</script>&#x27;&amp;lt;</td>", ["'&lt;"]),
        ("<td><i data-tooltip='?a=1&copy=2&amp;b'></i></td>", ["?a=1&copy=2&b"]),
        ("<td><i data-tooltip></i><i data-tooltip=second></i></td>", [""]),
        (
            "<td><table><tr><td>in</td><td>ner</td></tr></table></td><td>b</td>",
            ["inner", "b"],
        ),
    ],
)
def test_parses_cells_in_unusual_markup(row, values):
    html = f"<div class=history><table><tr><th>x<tr>{row}</table></div>"
    assert markup.read_history(markup.parse(html)) == [values]


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "<script>", "</x>", "<", "<i></x>"]
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.perf_counter()
    markup.parse(piece * 30_000)
    assert time.perf_counter() - start_time < 5
