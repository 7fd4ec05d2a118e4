"""Live tables end the same whatever the order of rows, their batching, and restarts."""

from __future__ import annotations

import datetime as dt
import json
import random
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from deckmill.sources.pages import BASE_URL
from deckmill.sources.store import Transaction
from deckmill.streaming import decks, feed, jobs
from tests.crawl_by_hand import ReferenceCrawl
from tests.odd_tables import generate_edge_case_tables, render_page
from tests.support import (
    append_parquet_file,
    assert_rows_equal,
    stopping,
    run_reference_sql,
    write_tables,
)

STREAMING_JOB_SOURCES = {
    jobs.stream_match_upsert: "participant_matches",
    jobs.stream_matchup_matrix: "participant_matches",
    jobs.stream_result_conflicts: "participant_matches",
    jobs.stream_card_usage: "load_lines",
    jobs.stream_page_ingestion: "site_pages",
    jobs.stream_fetch_health: "site_pages",
}


def extract_games_from_pages(data_dir):
    pages = ReferenceCrawl(data_dir).rows
    games = {
        (url, game["round"], entry["name"]): (game["p2"], game["result"])
        for url, entries in pages["standings"].items()
        for entry in entries
        for game in pages["history"].get(entry["matches"], [])
    }
    return [(*key, *game) for key, game in games.items()]


def test_pages_become_match_rows(spark, any_dir):
    assert_rows_equal(
        jobs.stream_page_ingestion(spark, any_dir), extract_games_from_pages(any_dir)
    )


@pytest.mark.parametrize("job", STREAMING_JOB_SOURCES, ids=lambda job: job.__name__)
def test_shuffled_batches_and_stops_change_nothing(
    spark, odd_dir, store, tmp_path, job
):
    tables = generate_edge_case_tables()
    rows = tables.pop(STREAMING_JOB_SOURCES[job])
    random.Random(3).shuffle(rows)
    data_dir = write_tables(tmp_path, **tables)

    def run():
        return job(spark, data_dir, store.root, files_per_batch=1)

    for part in range(3):
        append_parquet_file(data_dir, STREAMING_JOB_SOURCES[job], rows[part::4])
    # The second batch is lost just before its commit, and later replayed just after it.
    with pytest.raises(StreamingQueryException), stopping(at_commit=2):
        run()
    with pytest.raises(StreamingQueryException), stopping(at_commit=1, committed=True):
        run()
    run()
    append_parquet_file(data_dir, STREAMING_JOB_SOURCES[job], rows[3::4])
    run()

    if job is jobs.stream_page_ingestion:
        assert_rows_equal(run(), extract_games_from_pages(odd_dir))
        rejected = [
            (url, reason)
            for url, kind, reason, _ in ReferenceCrawl(odd_dir).failures
            if kind == "standings" and reason != "unavailable"
        ]
        assert_rows_equal(
            store.read(feed.REJECTED_PAGES).select("url", "reason"), rejected
        )
    else:
        assert_rows_equal(run(), run_reference_sql(job.__name__, odd_dir))
    if job is jobs.stream_card_usage:
        rejected = run_reference_sql("load_line_rejects", odd_dir)
        of_decks = [
            line for line in rejected if line["target_table"] == "participant_deck"
        ]
        assert_rows_equal(store.read(decks.REJECTED_DECK_LINES), of_decks)


@pytest.mark.parametrize("job", STREAMING_JOB_SOURCES, ids=lambda job: job.__name__)
def test_a_feed_without_files_gives_an_empty_table(spark, tmp_path, job):
    tables = generate_edge_case_tables()
    del tables[STREAMING_JOB_SOURCES[job]]
    (tmp_path / f"{STREAMING_JOB_SOURCES[job]}.parquet").mkdir()
    assert job(spark, write_tables(tmp_path, **tables)).isEmpty()


def make_tournament_rows(number: int, version: int) -> dict[str, list]:
    """The rows that one load or crawl brings for a tournament of twenty players."""
    at = dt.datetime(2026, 1, version)
    first = 100_000 * version + 100 * number
    path = f"/tournament/cup{number}"
    result = ("LOSS", "WIN")[version - 1]
    url = f"{BASE_URL}{path}/standings"
    players = list(enumerate("abcdefghijklmnopqrst", first))
    cards = [{"name": f"Card {version}", "quantity": 1, "kind": "trainer"}]
    history = render_page(
        f"<div class=history><table><tr><tr><td>1<td>{result}<td>a<td><td></table>"
    )
    entries = "".join(
        f"<tr><td>1<td>{name}<td><td><a href='{path}/{name}/decklist'></a>"
        for _, name in players
    )
    table = f"<table><tr><th>Place<th>Name<th>Record<th>List{entries}</table>"
    standings = render_page(f"<div class='standings completed'>{table}</div>")
    decks = {
        name: {"tournament": url, "player": name, "decklist": cards}
        for _, name in players
    }
    sides = [(n, name, players[(n - first) ^ 1][1], result) for n, name in players]
    return {
        "participant_deck": [(n, version, at, url, name, None) for n, name in players],
        "participant_deck_cards": [
            (n, n, 0, "Key", None, 1, "trainer") for n, _ in players
        ],
        "participant_matches": [
            (n, version, at, url, "1", *side) for n, *side in sides
        ],
        "load_lines": [
            (n, version, at, "participant_deck", json.dumps(decks[name]))
            for n, name in players
        ],
        "site_pages": [(first + 20, url, "standings", at, 200, standings)]
        + [
            (n, f"{BASE_URL}{path}/{name}", "history", at, 200, history)
            for n, name in players
        ],
    }


@pytest.mark.parametrize(
    "job", list(STREAMING_JOB_SOURCES)[:5], ids=lambda job: job.__name__
)
def test_a_correction_touches_only_the_buckets_of_its_tournament(
    spark, store, tmp_path, job
):
    cups = [make_tournament_rows(number, version=1) for number in range(12)]
    tables = {table: [row for one in cups for row in one[table]] for table in cups[0]}
    rules = [(1, "Key", None, "Keyed", "plain")]
    data_dir = write_tables(
        tmp_path, **tables, tournaments=[], card_sets=[], archetype_rules=rules
    )
    first = set(job(spark, data_dir, store.root).collect())
    before = Transaction(store)

    append_parquet_file(
        data_dir,
        STREAMING_JOB_SOURCES[job],
        make_tournament_rows(7, version=2)[STREAMING_JOB_SOURCES[job]],
    )
    own = Transaction.read_partitions
    with mock.patch.object(
        Transaction, "read_partitions", autospec=True, side_effect=own
    ) as reads:
        corrected = job(spark, data_dir, store.root)
    assert set(corrected.collect()) != first

    bucketed = [name for name in store.names() if len(before.folders(name)) > 6]
    assert bucketed
    for name in bucketed:
        rewritten = (
            before.folders(name).items() - Transaction(store).folders(name).items()
        )
        assert 1 <= len(rewritten) <= 2
    # The last read is the job returning its table.
    for _, name, *chosen in (call.args for call in reads.call_args_list[:-1]):
        assert name not in bucketed or len(chosen[0]) <= 2
