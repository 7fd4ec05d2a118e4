"""Test reports that have no SQL equivalent against brute-force results and exact counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from deckmill.analysis import jobs, reach
from tests.support import (
    assert_rows_equal,
    decklists,
    build_membership_matrix,
    run_reference_sql,
    write_tables,
)


def brute_force_families(decks):
    membership = build_membership_matrix([deck["cards"] for deck in decks])
    missing_counts = membership @ (1 - membership).T
    adjacency = (missing_counts <= 1) & (missing_counts.T <= 1)
    rows, unvisited = [], set(range(len(decks)))
    while unvisited:
        family = [unvisited.pop()]
        for member in family:
            neighbours = unvisited.intersection(np.flatnonzero(adjacency[member]))
            family += neighbours
            unvisited -= neighbours
        ids = [decks[member]["participant_id"] for member in family]
        rows += [(member, min(ids), len(ids)) for member in ids]
    return rows


def test_deck_families_match_brute_force(spark, any_dir):
    assert_rows_equal(
        jobs.deck_families(spark, any_dir), brute_force_families(decklists(any_dir))
    )


def test_long_chain_of_card_swaps_forms_one_family(spark, tmp_path):
    starts = [*range(300), 301]
    data_dir = write_tables(
        tmp_path,
        participant_deck=[
            (n, 1, dt.datetime(2026, 1, 1), "cup", f"p{n}", None) for n in starts
        ],
        participant_deck_cards=[
            (
                3 * start + offset,
                start,
                offset,
                f"card {start + offset}",
                None,
                1,
                "trainer",
            )
            for start in starts
            for offset in range(3)
        ],
    )
    assert_rows_equal(
        jobs.deck_families(spark, data_dir).select("family_size"),
        [(300,)] * 300 + [(1,)],
    )


def test_frequent_packages_match_exhaustive_search(spark, any_dir):
    decks = decklists(any_dir)
    decks_by_card = defaultdict(set)
    for deck_id, deck in enumerate(decks):
        for name in deck["cards"]:
            decks_by_card[name].add(deck_id)

    def mine_itemsets(prefix, candidates):
        candidates = [
            (n, deck_ids)
            for n, deck_ids in candidates
            if len(deck_ids) >= max(10, len(decks) / 20)
        ]
        for position, (name, deck_ids) in enumerate(candidates, 1):
            if prefix:
                yield [*prefix, name], len(prefix) + 1, len(deck_ids), 100 * len(
                    deck_ids
                ) / len(decks)
            yield from mine_itemsets(
                [*prefix, name],
                [(n, deck_ids & ids) for n, ids in candidates[position:]],
            )

    assert_rows_equal(
        jobs.frequent_card_packages(spark, any_dir),
        mine_itemsets([], sorted(decks_by_card.items())),
    )


@pytest.mark.parametrize(
    ("job", "exact"),
    [
        (jobs.approx_distinct_players, "exact_distinct_players"),
        (jobs.approx_card_reach, "exact_card_reach"),
    ],
)
def test_approx_player_counts_are_within_tolerance(spark, any_dir, job, exact):
    exact_counts = {
        tuple(row.values())[:-1]: row["players"]
        for row in run_reference_sql(exact, any_dir)
    }
    estimates = job(spark, any_dir)
    assert_rows_equal(estimates.drop("players"), exact_counts)
    errors = [
        (abs(row.players - exact_counts[row[:-1]]), exact_counts[row[:-1]])
        for row in estimates.collect()
    ]
    assert all(error <= max(5, 0.2 * expected) for error, expected in errors)
    assert sum(
        error <= max(2, 0.05 * expected) for error, expected in errors
    ) >= 0.95 * len(errors)


def test_rollups_can_be_computed_from_stored_sketches(spark, odd_dir, store):
    expected = jobs.approx_distinct_players(spark, odd_dir, store.root).collect()
    assert_rows_equal(
        reach.estimate_distinct_players(store.read(jobs.PLAYER_SKETCHES)), expected
    )
