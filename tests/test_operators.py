"""Tests for the generic operators, compared with brute-force results on small random inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deckmill.operators import baskets, neighbours
from deckmill.operators.batches import rebatch
from deckmill.operators.components import connected_components
from deckmill.operators.itemsets import frequent_itemsets
from deckmill.operators.joins import as_of_join, semi_join, anti_join
from deckmill.operators.rules import select_best_rule, match_rules
from deckmill.operators.versions import latest, number_rows, upsert
from tests.support import assert_rows_equal

ITEMS = [f"item {number:02}" for number in range(12)]


def generate_random_sets(count, sizes, seed=0):
    rng = random.Random(seed)
    return [sorted(rng.sample(ITEMS, rng.choice(sizes))) for _ in range(count)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_orders_numerically_and_groups_null_keys(spark, partitions):
    rows = [("a", 9, 7), ("a", 10, 1), ("a", 10, 2), (None, 1, 3), (None, 2, 4)]
    versions_df = spark.createDataFrame(rows, "k string, load int, id int").repartition(
        partitions
    )
    assert_rows_equal(
        latest(versions_df, ["k"], ["load", "id"]), [("a", 10, 2), (None, 2, 4)]
    )
    with pytest.raises(ValueError, match="order"):
        latest(versions_df, ["k"], [])


def test_upsert_replaces_entire_row_even_if_incoming_is_older(spark):
    schema = "id int, k string, load int, v string"
    existing = [(1, "a", 8, "x"), (2, "a", 9, "y"), (3, None, 1, "z")]
    incoming = [(4, "a", 1, "lost"), (5, "a", 2, None), (6, "b", 1, "new")]
    dfs = [spark.createDataFrame(rows, schema) for rows in (existing, incoming)]
    assert_rows_equal(
        upsert(*dfs, keys=["k"], order=["load", "id"], retain=["id"]),
        [
            (2, "a", 2, None, "replaced"),
            (3, None, 1, "z", "kept"),
            (6, "b", 1, "new", "inserted"),
        ],
    )


def test_row_numbers_are_unique_and_independent_of_partitioning(spark):
    first, second = (
        number_rows(
            spark.range(0, 20_000, 1, partitions), ["id"], "number", above=-5
        ).collect()
        for partitions in (1, 7)
    )
    row_numbers = {row.number for row in first}
    assert (
        sorted(first) == sorted(second)
        and len(row_numbers) == 20_000
        and min(row_numbers) > -5
    )


def test_semi_and_anti_joins_are_null_safe(spark):
    df = spark.createDataFrame([(1, None), (1, 2), (None, None)], "a int, b int")
    keys_df = df.filter("a = 1 AND b IS NULL")
    assert_rows_equal(semi_join(df, keys_df), [(1, None)])
    assert_rows_equal(anti_join(df, keys_df), [(1, 2), (None, None)])


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(1)
    days = [dt.date(2020, 12, 1) + dt.timedelta(offset) for offset in range(1500)]
    start_dates = [
        *rng.sample(days[10:500], 8),
        dt.date(2021, 12, 31),
        dt.date(2024, 1, 1),
    ]
    periods = [
        (start, name) for start in start_dates for name in rng.choices("abc", k=2)
    ]

    def find_period(day):
        candidates = [row for row in periods if day and row[0] <= day]
        return min(
            candidates, key=lambda row: (day - row[0], row[1]), default=(None, None)
        )

    fact_dates = [None, dt.date.min, dt.date.max, *days]
    joined_df = as_of_join(
        spark.createDataFrame([(day,) for day in fact_dates], "day date"),
        spark.createDataFrame(periods, "since date, name string"),
        date="day",
        start="since",
        tie_break="name",
    )
    assert_rows_equal(joined_df, [(day, *find_period(day)) for day in fact_dates])


def test_selects_rule_with_most_required_items_then_lowest_rank(spark):
    rules = list(enumerate(generate_random_sets(15, [1, 2, 2, 3, 3], seed=1)))
    sets = generate_random_sets(200, range(6))
    expected = []
    for basket_id, items in enumerate(sets):
        matches = [
            (-len(required), rank)
            for rank, required in rules
            if set(required) <= set(items)
        ]
        expected += [(basket_id, rank) for _, rank in sorted(matches)[:1]]
    item_rows = [
        (basket_id, item) for basket_id, items in enumerate(sets) for item in items * 2
    ]
    matches = match_rules(
        spark.createDataFrame(item_rows, "basket int, item string"),
        spark.createDataFrame(rules, "rank int, required array<string>"),
        "basket",
        "item",
    )
    assert_rows_equal(select_best_rule(matches, "basket", "rank", ["rank"]), expected)


@given(st.lists(st.integers(0, 9), max_size=6), st.integers(1, 7))
def test_rebatch_preserves_all_rows_in_order(lengths, size):
    numbers = iter(range(sum(lengths)))
    batches = [
        pa.record_batch({"n": pa.array(numbers, pa.int64(), size=n)}) for n in lengths
    ]
    actual = [batch["n"].to_pylist() for batch in rebatch(batches, size)]
    all_values = [number for batch in batches for number in batch["n"].to_pylist()]
    assert actual == [
        all_values[start : start + size] for start in range(0, len(all_values), size)
    ]


def test_pair_counts_accumulate_across_small_batches(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BASKETS_PER_FOLD", 7)
    monkeypatch.setattr(baskets, "SIGHTINGS_PER_FOLD", 10)
    rows = [
        (["", "x", None][n % 3], items, n)
        for n, items in enumerate(generate_random_sets(150, range(9)))
    ]
    expected = Counter()
    for group, items, weight in rows:
        expected.update({(group, *pair): weight for pair in combinations(items, 2)})
    df = spark.createDataFrame(rows, "kind string, held array<string>, times int")
    counts_df = baskets.pair_counts(df, "kind", "held", weight="times")
    assert_rows_equal(counts_df, [(*pair, count) for pair, count in expected.items()])


def test_frequent_pairs_are_complete_with_very_large_basket(spark):
    sets = [
        *generate_random_sets(20, [3, 4]),
        sorted(ITEMS + [f"unique {n}" for n in range(50_000)]),
    ]
    support = Counter(item for items in sets for item in items)
    pairs = Counter(
        p for items in sets for p in combinations([i for i in items if i in ITEMS], 2)
    )
    df = spark.createDataFrame(
        [(n, "all", items) for n, items in enumerate(sets)],
        "n int, kind string, held array<string>",
    )
    pairs_df = baskets.frequent_pairs(df, "n", "kind", "held", min_support=3)
    assert_rows_equal(
        pairs_df.select("item_a", "item_b", "support", "support_a", "support_b"),
        [
            (a, b, count, support[a], support[b])
            for (a, b), count in pairs.items()
            if count >= 3
        ],
    )


def test_frequent_itemsets_match_brute_force(spark):
    sets = generate_random_sets(60, range(10))
    counts = Counter(
        s for items in sets for size in range(2, 10) for s in combinations(items, size)
    )
    df = spark.createDataFrame([(items,) for items in sets], "held array<string>")
    expected = [(list(subset), count) for subset, count in counts.items() if count >= 4]
    assert_rows_equal(frequent_itemsets(df, "held", min_support=4), expected)


@pytest.mark.parametrize("at_once", [1, 16, 10_000])
def test_connected_components_are_independent_of_batch_size(spark, at_once):
    nodes = random.Random(2).sample(range(-(2**62), 2**62 - 1), 120)
    chain = nodes[:60]
    star = nodes[60:110]
    ring = nodes[110:119]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        (nodes[119], nodes[119]),
    ]
    edges += [(star[0], leaf) for leaf in star] * 2
    actual_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), at_once
    )
    expected = [
        (node, min(group))
        for group in (chain, star, ring)
        for node in sorted(group)[1:]
    ]
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("n_items", [30, 3000])
def test_nearest_sets_expands_search_until_target_recall_is_met(spark, n_items):
    rng = random.Random(0)
    items = [f"item {n}" for n in range(n_items)]
    targets = [rng.sample(items, 12) for _ in range(300)]
    queries = [
        [*target[:9], f"a{n}", f"b{n}", f"c{n}"] for n, target in enumerate(targets)
    ]
    input_dfs = (
        spark.createDataFrame(pa.table({"id": range(len(sets)), "items": sets}))
        .coalesce(1)
        .select("*", neighbours.item_mask())
        for sets in (queries, targets)
    )
    assert neighbours.nearest_sets(*input_dfs, 0.5, orderings=1).count() >= 0.9 * len(
        queries
    )


def test_nearest_sets_bounds_candidates_per_query(spark):
    def create_sets_df(sets, start_id):
        df = spark.createDataFrame(
            enumerate(sets, start_id), "id bigint, items array<string>"
        )
        return df.select("*", neighbours.item_mask())

    def jaccard_similarity(left, right):
        return len(set(left) & set(right)) / len(set(left) | set(right))

    queries = generate_random_sets(200, range(1, 9), seed=3)
    targets = generate_random_sets(400, range(1, 9), seed=4)
    input_dfs = create_sets_df(queries, 0), create_sets_df(targets, 1000)
    assert neighbours.sorted_neighbours(*input_dfs, orderings=5).count() <= 2 * 5 * len(
        queries
    )
    matches = neighbours.nearest_sets(*input_dfs, 0.5).collect()
    best = [
        max(jaccard_similarity(query, target) for target in targets)
        for query in queries
    ]
    assert sum(
        score >= best[query_id] - 0.1 for query_id, _, score in matches
    ) >= 0.9 * len(queries)
    for query_id, target_id, score in matches:
        assert score == jaccard_similarity(queries[query_id], targets[target_id - 1000])
