"""Tests for page and load file ingestion: correctness, idempotency and crash recovery."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from unittest import mock

import pytest

from deckmill.ingestion import crawl, jobs, loads
from deckmill.ingestion.refresh import MONTHLY_MART
from deckmill.plans import facts
from deckmill.plans import jobs as plans
from deckmill.plans.facts import Facts
from deckmill.sources.schemas import CARD_LINES, DECKS, MATCHES, RAW_TABLES, TOURNAMENTS
from deckmill.sources.store import TableStore, Transaction
from deckmill.sources.tables import SourceTables, raw_name
from tests.crawl_by_hand import ReferenceCrawl
from tests.odd_tables import generate_edge_case_tables, render_page
from tests.support import (
    SimulatedCrash,
    append_parquet_file,
    assert_rows_equal,
    read_table,
    stopping,
    run_reference_sql,
    write_tables,
)

LOADED_AT = dt.datetime(2026, 1, 1)


def normalize_raw_tables(tables) -> dict[str, Counter]:
    """Collect the raw tables without metadata columns, keying card lines by deck natural key."""
    deck_keys_df = tables[DECKS.name].selectExpr("row_id AS parent_id", *DECKS.keys)
    dfs = {table.name: tables[table.name].select(*table.fields) for table in RAW_TABLES}
    dfs[CARD_LINES] = (
        tables[CARD_LINES]
        .join(deck_keys_df, "parent_id", "left")
        .drop("parent_id", "row_id")
    )
    return {name: Counter(df.collect()) for name, df in dfs.items()}


def assert_unique_row_ids(store):
    for name in (name for name in store.names() if name.startswith("raw/")):
        row_ids = [row.row_id for row in store.read(name).select("row_id").collect()]
        assert len(row_ids) == len(set(row_ids)), name


def test_monthly_ingestion_counts_inserted_and_replaced_keys(spark, any_dir):
    reference = ReferenceCrawl(any_dir)
    existing, counts = reference.stored(), {}
    for table, records in reference.incoming("2026-01").items():
        for key in records:
            counts.setdefault((table.name, key[0]), [0, 0])[key in existing[table]] += 1
    expected = [(*group, *group_counts) for group, group_counts in counts.items()]
    assert_rows_equal(jobs.ingest_example_month(spark, any_dir), expected)


def test_backfill_reports_row_counts_per_tournament(spark, any_dir):
    merged_tables = ReferenceCrawl(any_dir).merged(month=None)
    tournaments, standings, decks, sides = (
        Counter(row[3] for row in merged_tables[table.name]) for table in RAW_TABLES
    )
    card_lines = Counter(
        merged_tables[DECKS.name][line[1]][3] for line in merged_tables[CARD_LINES]
    )
    expected = [
        (
            url,
            url in tournaments,
            standings[url],
            decks[url],
            card_lines[url],
            sides[url],
        )
        for url in {*tournaments, *standings, *decks, *sides} - {None}
    ]
    assert_rows_equal(jobs.ingest_backfill(spark, any_dir), expected)


def test_refresh_builds_from_merged_tables(spark, any_dir, tmp_path):
    lookups = {
        name: [row.values() for row in read_table(any_dir, name)]
        for name in ("card_sets", "archetype_rules")
    }
    merged_dir = write_tables(
        tmp_path, **ReferenceCrawl(any_dir).merged("2026-01"), **lookups
    )
    expected = run_reference_sql("mart_archetype_stats", merged_dir)
    assert_rows_equal(jobs.refresh_example_month(spark, any_dir), expected)


def test_ingestion_is_idempotent_across_reruns_and_crashes(
    spark, odd_dir, store, tmp_path
):
    merged_tables = SourceTables(spark, odd_dir, store)

    def build_expected_tables(month):
        data_dir = write_tables(
            tmp_path / str(month), **ReferenceCrawl(odd_dir).merged(month)
        )
        return normalize_raw_tables(SourceTables(spark, data_dir))

    with pytest.raises(SimulatedCrash), stopping(at_commit=1):
        jobs.refresh_end_to_end(spark, odd_dir, store.root, month="2026-01")
    assert store.names() == []

    jobs.ingest_month(spark, odd_dir, store.root, month="2026-01")
    expected_january = build_expected_tables("2026-01")
    assert normalize_raw_tables(merged_tables) == expected_january
    rerun_df = jobs.ingest_month(spark, odd_dir, store.root, month="2026-01")
    assert rerun_df.filter("inserted > 0").isEmpty()
    assert normalize_raw_tables(merged_tables) == expected_january

    jobs.ingest_month(spark, odd_dir, store.root, month="2026-01", backfill=True)
    assert normalize_raw_tables(merged_tables) == build_expected_tables(None)
    assert_unique_row_ids(store)
    reasons = {row.reason for row in store.read(crawl.FAILED_PAGES).collect()}
    assert {"unavailable", "not_fetched", "bad_card_line"} <= reasons
    assert {
        row.target_table for row in store.read(crawl.REJECTED_RECORDS).collect()
    } == {TOURNAMENTS.name}


@pytest.mark.parametrize(
    "month", ["2026-1", "2026-13", "2026-01-01", "", "0000-01", "2026-01\n"]
)
def test_malformed_month_raises_without_writing(spark, odd_dir, store, month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        jobs.ingest_month(spark, odd_dir, store.root, month=month)
    assert store.names() == []


def test_month_defaults_to_current_month():
    assert crawl.parse_month_start(None) == dt.datetime.now(dt.UTC).date().replace(
        day=1
    )


def test_tables_without_incoming_rows_are_not_written(spark, store, tmp_path):
    listing = render_page(
        "<table><tr><tr data-date='2026-01-05'><td><a href='/new'>x</a></table>"
    )
    tables = generate_edge_case_tables() | {
        "site_pages": [(1, "list", "listing", LOADED_AT, 200, listing)]
    }
    jobs.ingest_month(
        spark, write_tables(tmp_path, **tables), store.root, month="2026-01"
    )
    assert [name for name in store.names() if name.startswith("raw/")] == [
        "raw/tournaments"
    ]
    inserted_row = (
        store.read("raw/tournaments").filter("tournament_page LIKE '%/new'").first()
    )
    assert (inserted_row.load_id, inserted_row.loaded_at) == (1_767_225_600, LOADED_AT)


def test_loads_resume_after_each_crash(spark, odd_dir, store, tmp_path):
    expected_ledger = run_reference_sql("resume_interrupted_loads", odd_dir)
    baseline_store = TableStore(spark, str(tmp_path / "straight"))
    jobs.resume_interrupted_loads(spark, odd_dir, baseline_store.root)

    load_ids = sorted({row["load_id"] for row in expected_ledger})
    for committed_ids in (load_ids[:2], load_ids[:4]):
        with pytest.raises(SimulatedCrash), stopping(at_commit=2):
            jobs.resume_interrupted_loads(
                spark, odd_dir, store.root, loads_per_commit=2
            )
        assert_rows_equal(
            store.read(loads.LEDGER),
            [row for row in expected_ledger if row["load_id"] in committed_ids],
        )
    assert_rows_equal(
        jobs.resume_interrupted_loads(spark, odd_dir, store.root), expected_ledger
    )
    with stopping(at_commit=1):
        assert_rows_equal(
            jobs.resume_interrupted_loads(spark, odd_dir, store.root), expected_ledger
        )

    resumed, baseline = (
        SourceTables(spark, odd_dir, table_store)
        for table_store in (store, baseline_store)
    )
    assert normalize_raw_tables(resumed) == normalize_raw_tables(baseline)
    assert_unique_row_ids(store)
    assert_rows_equal(
        store.read(loads.REJECTED_LINES),
        run_reference_sql("load_line_rejects", odd_dir),
    )


@pytest.mark.parametrize("job", [jobs.merge_tournaments, jobs.merge_decks])
def test_merge_is_idempotent(spark, odd_dir, store, job):
    expected = (
        job(spark, odd_dir, store.root)
        .replace("inserted", "replaced", "origin")
        .collect()
    )
    rejected_rows = store.read(loads.REJECTED_LINES).collect()
    assert_rows_equal(job(spark, odd_dir, store.root), expected)
    assert_rows_equal(store.read(loads.REJECTED_LINES), rejected_rows)


def test_decks_and_card_lines_are_committed_atomically(spark, odd_dir, store):
    with pytest.raises(SimulatedCrash), stopping(at_commit=1):
        jobs.merge_decks(spark, odd_dir, store.root)
    assert store.names() == []
    with stopping(at_commit=2):
        jobs.merge_decks(spark, odd_dir, store.root)
    assert {raw_name(DECKS.name), raw_name(CARD_LINES)} <= set(store.names())


def test_load_nested_decks_preserves_empty_decklists(spark, odd_dir, store):
    card_lines_df = jobs.load_nested_decks(spark, odd_dir, store.root)
    decks_df = store.read("delivered/decks")
    assert card_lines_df.join(decks_df, "line_id", "left_anti").isEmpty()
    assert not decks_df.join(card_lines_df, "line_id", "left_anti").isEmpty()


def append_load_lines(data_dir, *lines) -> None:
    """Append rows to load_lines from (line_id, load_id, table, record) tuples."""
    rows = [
        (line_id, load_id, LOADED_AT, table.name, json.dumps(record))
        for line_id, load_id, table, record in lines
    ]
    append_parquet_file(data_dir, "load_lines", rows)


def test_late_arriving_lines_and_loads_match_in_order_processing(
    spark, store, tmp_path
):
    def make_tournament(page, name):
        return {"tournament_page": page, "data_name": name}

    data_dir = write_tables(tmp_path, tournaments=[])
    append_load_lines(data_dir, (10, 5, TOURNAMENTS, make_tournament("a", "new")))
    jobs.resume_interrupted_loads(spark, data_dir, store.root)
    append_load_lines(data_dir, (11, 5, TOURNAMENTS, make_tournament("b", "late")))
    append_load_lines(data_dir, (12, 4, TOURNAMENTS, make_tournament("a", "old")))
    ledger_df = jobs.resume_interrupted_loads(spark, data_dir, store.root)
    assert_rows_equal(
        ledger_df, [(4, "tournaments", 1, 0, 1, 0), (5, "tournaments", 2, 0, 1, 1)]
    )
    merged_df = store.read("raw/tournaments").select("tournament_page", "data_name")
    assert_rows_equal(merged_df, [("a", "new"), ("b", "late")])


def test_merged_tables_are_independent_of_arrival_order(
    spark, odd_dir, store, tmp_path
):
    baseline_store = TableStore(spark, str(tmp_path / "straight"))
    jobs.resume_interrupted_loads(spark, odd_dir, baseline_store.root)
    tables = generate_edge_case_tables()
    lines = tables.pop("load_lines")
    data_dir = write_tables(tmp_path, **tables)
    for offset in (1, 0):
        append_parquet_file(data_dir, "load_lines", lines[offset::2])
        ledger_df = jobs.resume_interrupted_loads(spark, data_dir, store.root)
    assert_rows_equal(ledger_df, run_reference_sql("resume_interrupted_loads", odd_dir))
    assert_rows_equal(
        store.read(loads.REJECTED_LINES),
        run_reference_sql("load_line_rejects", odd_dir),
    )
    incremental, baseline = (
        SourceTables(spark, odd_dir, table_store)
        for table_store in (store, baseline_store)
    )
    assert normalize_raw_tables(incremental) == normalize_raw_tables(baseline)


@pytest.fixture
def three_months(spark, store, tmp_path):
    """Create three months of data with one loss each, and write the monthly mart to the store."""
    dates = {"moved": "2025-01-10", "quiet": "2025-02-10", "corrected": "2025-03-10"}
    data_dir = write_tables(
        tmp_path,
        tournaments=[
            (n, 9, LOADED_AT, *url_and_date, *[None] * 6)
            for n, url_and_date in enumerate(dates.items())
        ],
        participant_deck=[
            (n, 9, LOADED_AT, url, "ann", None) for n, url in enumerate(dates)
        ],
        participant_deck_cards=[(n, n, 0, "Key", None, 1, "trainer") for n in range(3)],
        participant_matches=[
            (n, 9, LOADED_AT, url, "1", "ann", "", "LOSS")
            for n, url in enumerate(dates)
        ],
        archetype_rules=[
            (1, "Key", None, "Keyed", "plain"),
            (2, "Lock", None, "Locked", "plain"),
        ],
    )
    plans.mart_monthly_meta_shifts(spark, data_dir, store.root)
    return data_dir


RESCHEDULED_TOURNAMENT = {"tournament_page": "moved", "data_date": "2025-04-01"}


def test_only_changed_months_are_classified_and_rewritten(spark, store, three_months):
    corrected_match = {
        "tournament": "corrected",
        "Round": 1,
        "P1": "ann",
        "P2": "",
        "Result": "WIN",
    }
    append_load_lines(
        three_months,
        (1, 1, TOURNAMENTS, RESCHEDULED_TOURNAMENT),
        (2, 1, MATCHES, corrected_match),
    )
    original_files = set(store.read(MONTHLY_MART.table).inputFiles())
    original_classify = facts.classify
    classified_deck_ids = []

    def spy_classify(card_lines_df, rules):
        classified_deck_ids.extend(line.deck_id for line in card_lines_df.collect())
        return original_classify(card_lines_df, rules)

    with mock.patch.object(facts, "classify", spy_classify):
        jobs.refresh_changed_months(spark, three_months, store.root)
    assert sorted(classified_deck_ids) == [0, 2]
    # A refresh with no new data must not write anything.
    with mock.patch.object(Transaction, "write", side_effect=SimulatedCrash):
        mart_df = jobs.refresh_changed_months(spark, three_months, store.root)
    assert_rows_equal(
        mart_df.selectExpr("month(tournament_month)", "wins"), [(2, 0), (3, 1), (4, 0)]
    )
    (unchanged_file,) = original_files & set(mart_df.inputFiles())
    assert "2025-02-01" in unchanged_file


def test_refresh_detects_changes_from_other_jobs(spark, store, three_months, tmp_path):
    def assert_refreshed(expected):
        mart_df = jobs.refresh_changed_months(spark, three_months, store.root)
        assert_rows_equal(
            mart_df.selectExpr("month(tournament_month)", "archetype"), expected
        )
        full_refresh_df = MONTHLY_MART.define(
            Facts.open(spark, three_months, store.root)
        )
        assert_rows_equal(mart_df, full_refresh_df.collect())

    def make_deck(card_name):
        cards = [{"name": card_name, "quantity": 1, "kind": "trainer"}]
        return {"tournament": "corrected", "player": "ann", "decklist": cards}

    append_load_lines(
        three_months,
        (1, 1, TOURNAMENTS, RESCHEDULED_TOURNAMENT),
        (2, 1, DECKS, make_deck("Key")),
    )
    jobs.resume_interrupted_loads(spark, three_months, store.root)
    assert_refreshed([(2, "Keyed"), (3, "Keyed"), (4, "Keyed")])

    # A crawl reschedules a tournament; a late line in the same load changes only a deck's cards.
    listing = render_page(
        "<table><tr><tr data-date='2025-05-05'><td><a href='quiet'>x</a></table>"
    )
    append_parquet_file(
        three_months, "site_pages", [(1, "list", "listing", LOADED_AT, 200, listing)]
    )
    jobs.ingest_month(spark, three_months, store.root, month="2025-05", site="")
    append_load_lines(three_months, (3, 1, DECKS, make_deck("Lock")))
    assert_refreshed([(3, "Locked"), (4, "Keyed"), (5, "Keyed")])

    (tmp_path / "rules.csv").write_text("first,second,name,variant\nKey,,Renamed,plain")
    jobs.load_rule_file(
        spark, three_months, store.root, path=str(tmp_path / "rules.csv")
    )
    assert_refreshed([(4, "Renamed"), (5, "Renamed")])


def test_failed_pages_are_tracked_per_month(spark, store, tmp_path):
    listing = render_page(
        "<table><tr><tr data-date='2026-01-05'><td><a href='linked'>x</a></table>"
    )
    fetches = [
        (1, "list", "listing", LOADED_AT, 200, listing),
        (2, "linked", "standings", LOADED_AT, 503, None),
        (3, "unlinked", "standings", LOADED_AT, 503, None),
    ]
    data_dir = write_tables(tmp_path, tournaments=[], site_pages=fetches)
    for month in ("2026-01", "2026-02"):
        jobs.ingest_month(spark, data_dir, store.root, month=month, site="")
        failed_pages_df = store.read(crawl.FAILED_PAGES).select(
            "url", "reason", "month"
        )
        assert_rows_equal(
            failed_pages_df, [("linked", "unavailable", dt.date(2026, 1, 1))]
        )


def test_lookup_loads_quarantine_invalid_lines_and_feed_downstream_builds(
    spark, odd_dir, store
):
    jobs.load_set_file(spark, odd_dir, store.root)
    assert_rows_equal(
        store.read("rejects/card_sets").select("line_no", "reason"),
        [(4, "wrong_field_count"), (5, "wrong_field_count"), (6, "missing_field")]
        + [(7, "bad_date"), (8, "bad_date")],
    )
    card_sets_df = plans.dim_card_sets(spark, odd_dir, store.root)
    assert_rows_equal(
        card_sets_df.select("set_name"), [('Salt, "Soot"',), (" Spaced ",), ("#Hash",)]
    )

    jobs.load_rule_file(spark, odd_dir, store.root)
    archetypes_df = plans.dim_deck_archetypes(spark, odd_dir, store.root)
    assert_rows_equal(
        archetypes_df.select("archetype").distinct(), [("Brazzock",), ("Vorlith",)]
    )


def test_loads_rules_from_csv(spark, tmp_path):
    csv_path = tmp_path / "next edition.csv"
    csv_path.write_bytes(
        'first,second,name,variant\r\nÉlder,,Old,"a, b"\r\n\r\nA,B,C,D'.encode()
    )
    assert_rows_equal(
        jobs.load_rule_file(spark, str(tmp_path), path=str(csv_path)),
        [(1, "Élder", None, "Old", "a, b"), (3, "A", "B", "C", "D")],
    )


def test_json_merge_keeps_last_record_by_file_and_line_order(spark, store, tmp_path):
    def make_line(page, name):
        return json.dumps({"tournament_page": page, "data_name": name}) + "\n"

    (tmp_path / "1.jsonl").write_text(
        make_line("old", "first") + make_line("new", "a") + make_line("new", "b")
    )
    (tmp_path / "2.jsonl").write_text(
        make_line("old", "early") * 9 + "{cut\n" + make_line("old", "last")
    )
    data_dir = write_tables(
        tmp_path, tournaments=[(1, 99, LOADED_AT, "old", *[None] * 7)]
    )
    counts_df = jobs.merge_json_files(
        spark,
        data_dir,
        store.root,
        path=f"{tmp_path}/*.jsonl",
        table="tournaments",
        load_id=60,
    )
    assert_rows_equal(counts_df, [("inserted", 1), ("replaced", 1)])
    merged_df = store.read("raw/tournaments").select(
        "tournament_page", "data_name", "load_id"
    )
    assert_rows_equal(merged_df, [("old", "last", 60), ("new", "b", 60)])
    assert_rows_equal(
        store.read(loads.REJECTED_LINES).select("reason", "line"),
        [("bad_json", "{cut")],
    )


def test_reload_rewrites_only_affected_month_partitions(spark, store, tmp_path):
    load_times = [dt.datetime(2025, month, 1) for month in range(1, 13)]
    existing_rows = [
        (n, n % 12, load_times[n % 12], f"cup {n}", *[None] * 7) for n in range(600)
    ]
    data_dir = write_tables(tmp_path, tournaments=existing_rows, load_lines=[])
    jobs.merge_tournaments(spark, data_dir, store.root)
    partitions_before = Transaction(store).folders("raw/tournaments").items()
    updates = [{"tournament_page": row[3]} for row in existing_rows if row[1] == 11]
    append_load_lines(
        data_dir, *((n, 40, TOURNAMENTS, record) for n, record in enumerate(updates))
    )
    merged_df = jobs.merge_tournaments(spark, data_dir, store.root)
    assert_rows_equal(
        merged_df.groupBy("origin").count(), [("kept", 550), ("replaced", 50)]
    )
    partitions_after = Transaction(store).folders("raw/tournaments").items()
    assert {month for month, _ in partitions_before ^ partitions_after} == {
        "2025-12-01",
        "2026-01-01",
    }
