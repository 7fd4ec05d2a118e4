"""Scalability tests: shuffles, broadcasts and task memory stay bounded as tables grow."""

from __future__ import annotations

import re
import tracemalloc
from unittest import mock

import pyarrow as pa
import pytest

from deckmill.ingestion import jobs as ingestion
from deckmill.learning import ratings
from deckmill.metrics import jobs as metrics
from deckmill.operators import spread
from deckmill.operators.baskets import _count_pairs
from deckmill.plans import jobs as plans
from deckmill.plans.facts import Facts, _pair_within_tournaments, join_with_decks
from deckmill.plans.warehouse import CONSUMPTION, Warehouse, list_layer_models
from deckmill.quality import jobs as quality
from deckmill.quality.checks import run_checks
from deckmill.quality.suites import find_check
from deckmill.sources import markup
from deckmill.sources.schemas import CARD_LINES
from deckmill.sources.store import Transaction
from deckmill.sources.tables import SourceTables, raw_name
from deckmill.sql_twins import has_sql_equivalent
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    read_table,
    run_reference_sql,
)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each table written to a store."""
    plans_by_table = {}
    original_write = Transaction.write

    def spy_write(transaction, name, df, *args, **kwargs):
        plans_by_table[name] = df._jdf.queryExecution().executedPlan().toString()
        return original_write(transaction, name, df, *args, **kwargs)

    monkeypatch.setattr(Transaction, "write", spy_write)
    return plans_by_table


def test_merge_decks_does_not_broadcast(spark, odd_dir, written_plans):
    assert read_table(odd_dir, "participant_deck_cards")
    merged_df = ingestion.merge_decks(spark, odd_dir)
    assert "Broadcast" not in written_plans[
        "raw/participant_deck_cards"
    ] + get_executed_plan(merged_df)
    assert_rows_equal(merged_df, run_reference_sql("merge_decks", odd_dir))


@pytest.fixture
def dealt_keys(spark, odd_dir, monkeypatch):
    """Lower ROWS_PER_TASK so the edge-case tables count as large, and capture repartition keys."""
    partition_keys = set()
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartition

    def spy_repartition(df, num_partitions, *keys):
        partition_keys.update(keys)
        return original_repartition(df, num_partitions, *keys)

    monkeypatch.setattr(dataframe_cls, "repartition", spy_repartition)
    side_count = len(read_table(odd_dir, "participant_matches"))
    monkeypatch.setattr(spread, "ROWS_PER_TASK", side_count // 3)
    return partition_keys


def test_partition_sizes_stay_bounded_with_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 1000)
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS k"
    for row_count in (16_000, 64_000):
        skewed_df = spark.range(0, row_count, 1, row_count // 2000).selectExpr(key_expr)
        partitioned_df = spread.apply_by_key(
            lambda df: df.selectExpr("spark_partition_id() AS n"), ["k"], skewed_df
        )
        partition_sizes = [
            count for _, count in partitioned_df.groupBy("n").count().collect()
        ]
        assert sum(partition_sizes) == row_count and max(partition_sizes) < 2000


@pytest.mark.parametrize(
    "job",
    [
        ingestion.refresh_example_month,
        ingestion.refresh_changed_months,
        plans.build_warehouse,
        ingestion.resume_interrupted_loads,
        ingestion.ingest_backfill,
        ingestion.ingest_example_month,
    ],
    ids=lambda job: job.__name__,
)
def test_large_tables_are_not_reshuffled_on_write(spark, odd_dir, written_plans, job):
    job(spark, odd_dir)
    large_table_plans = [
        plan
        for name, plan in written_plans.items()
        if re.match("raw/|semantic/fct_", name)
    ]
    assert large_table_plans and not any(
        "hashpartitioning(_partition" in plan for plan in large_table_plans
    )


def test_large_merge_repartitions_by_tournament(spark, odd_dir, dealt_keys):
    assert_rows_equal(
        ingestion.merge_matches(spark, odd_dir),
        run_reference_sql("merge_matches", odd_dir),
    )
    assert "tournament" in dealt_keys


@pytest.mark.parametrize(
    "job",
    [
        quality.quality_staging_checks,
        plans.stg_deck_cards,
        quality.quality_mart_checks,
        quality.quality_semantic_checks,
        plans.mart_matchup_suggestions,
        metrics.metric_matchup_suggestions,
        plans.matchup_card_lift,
        plans.mart_cards_used,
        metrics.metric_cards_used,
    ],
    ids=lambda job: job.__name__,
)
def test_large_card_line_aggregation_repartitions_by_deck_id(
    spark, odd_dir, dealt_keys, job
):
    assert_rows_equal(job(spark, odd_dir), run_reference_sql(job.__name__, odd_dir))
    assert "deck_id" in dealt_keys


def test_rating_iteration_does_not_rescan_games(spark, odd_dir):
    original_hold = ratings.Scratch.hold

    def count_rows_read(iterations):
        row_counts = []

        def spy_hold(scratch, df):
            row_counts.append(
                spark.read.schema("unused int").parquet(*df.inputFiles()).count()
            )
            return original_hold(scratch, df)

        with mock.patch.object(ratings.Scratch, "hold", spy_hold):
            player_count = ratings.fit_player_ratings(
                Facts.open(spark, odd_dir), iterations
            ).count()
        return sum(row_counts), player_count

    (rows_one_iter, player_count), (rows_two_iters, _) = count_rows_read(
        1
    ), count_rows_read(2)
    assert 0 < rows_two_iters - rows_one_iter <= player_count


def test_large_deduplication_repartitions_by_tournament(spark, odd_dir, dealt_keys):
    inventory_df = ingestion.raw_table_inventory(spark, odd_dir)
    assert_rows_equal(inventory_df, run_reference_sql("raw_table_inventory", odd_dir))
    assert "tournament" in dealt_keys


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_pair_counting_does_not_materialize_every_occurrence():
    deck_count = 2000
    card_names = [f"card {i}" for i in range(60)]
    batch = pa.record_batch(
        {
            "pool": [""] * deck_count,
            "held": [card_names] * deck_count,
            "weight": [1] * deck_count,
        }
    )
    (pair_counts,), peak_bytes = measure_peak_memory(
        lambda: list(_count_pairs(iter([batch])))
    )
    assert pair_counts["support"].to_pylist() == [deck_count] * (60 * 59 // 2)
    assert peak_bytes < 8 * deck_count * len(pair_counts)


def test_parsing_large_page_uses_bounded_memory():
    html = "<table>" + '<tr><td class="place">1</td><td class="name">a</td></tr>' * 5000
    body, peak_bytes = measure_peak_memory(lambda: markup.parse(html))
    assert [cell.get("class") for cell in body.iter("td")] == ["place", "name"] * 5000
    assert peak_bytes < 12 * len(html)


def test_shuffle_dictionary_encodes_frequent_values_and_preserves_others(
    spark, monkeypatch
):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(spread, "NUMBERED_VALUES", 4)
    frequent_values = [
        ("a", None),
        (None, "a"),
        (None, None),
        ("", ""),
        ("long" * 100, "a"),
    ]
    values = (
        frequent_values * 10 + [(f"rare {i}", None) for i in range(10)] + [(None, "")]
    )
    rows = [(name, key % 7 or None, code) for key, (name, code) in enumerate(values)]
    input_df = spark.createDataFrame(rows, "name string, k int, code string")
    partitioned_df = spread.apply_by_key(
        lambda df: df, ["k"], input_df, repetitive=["name", "code"]
    )
    assert_rows_equal(partitioned_df, input_df.collect())
    plan = spark._jvm.PythonSQLUtils.explainString(
        partitioned_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and all(
        "_number" in columns and "name" not in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("refresh_changed_months", ingestion.refresh_changed_months),
        ("resume_interrupted_loads", ingestion.resume_interrupted_loads),
        ("ingest_backfill", ingestion.ingest_backfill),
        ("ingest_month", ingestion.ingest_example_month),
    ],
)
def test_large_card_line_merge_repartitions_by_parent_id(
    spark, odd_dir, store, dealt_keys, name, job
):
    with mock.patch.object(spread, "ROWS_PER_TASK", 10**9):
        baseline_rows = (
            run_reference_sql(name, odd_dir)
            if has_sql_equivalent(name)
            else job(spark, odd_dir).collect()
        )
    assert_rows_equal(job(spark, odd_dir, store.root), baseline_rows)
    assert "parent_id" in dealt_keys
    original_df = SourceTables(spark, odd_dir)[CARD_LINES]
    retained_df = store.read(raw_name(CARD_LINES)).join(
        original_df, "row_id", "left_semi"
    )
    expected = (
        original_df.join(retained_df, "parent_id", "left_semi")
        .select(*retained_df.columns)
        .collect()
    )
    assert expected
    assert_rows_equal(retained_df, expected)


def test_key_card_filter_runs_before_tournament_semi_join(spark, odd_dir):
    all_decks_df = Facts.open(spark, odd_dir).decks("archetype")
    tournaments_df = spark.createDataFrame(
        all_decks_df.select("tournament_url").distinct().collect()
    )
    filtered_df = Facts(SourceTables(spark, odd_dir, only=tournaments_df)).decks(
        "archetype"
    )
    assert_rows_equal(filtered_df, all_decks_df.collect())
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join LeftSemi, \(parent_id.*\n.*Join LeftSemi, \(name", plan)


def test_join_copartitioned_by_tournament_avoids_extra_shuffle(spark):
    names = ["ann", "bo", "cy", "", None]
    urls = ["cup", "open", None]
    key_schema = "tournament_url string, player_name string"
    sides_df = spark.createDataFrame(
        [
            (url, player, opponent)
            for url in urls
            for player in names
            for opponent in names
        ]
        * 2,
        f"{key_schema}, opponent_name string",
    )
    decks_df = spark.createDataFrame(
        [
            (url, name, f"{url} {name}", None)
            for url in urls
            for name in names
            if name != "cy"
        ],
        f"{key_schema}, archetype string, sub_archetype string",
    )
    partitioned_dfs = [
        df.repartition(3, "tournament_url") for df in (sides_df, decks_df)
    ]
    joined_df = _pair_within_tournaments(*partitioned_dfs)
    assert_rows_equal(
        joined_df,
        join_with_decks(sides_df, decks_df, decks_df)
        .select(*joined_df.columns)
        .collect(),
    )
    assert not re.search("Exchange .*_name", get_executed_plan(joined_df))


def test_large_build_joins_decks_and_records_once(spark, odd_dir, dealt_keys):
    original_join = Facts.with_records
    with mock.patch.object(
        Facts, "with_records", autospec=True, side_effect=original_join
    ) as mock_join:
        models = Warehouse.open(spark, odd_dir).build()
    assert mock_join.call_count == 1 and "tournament_url" in dealt_keys
    for name in ("fct_deck_composition", *list_layer_models(CONSUMPTION)):
        assert_rows_equal(models[name], run_reference_sql(name, odd_dir))


def test_large_uniqueness_check_repartitions_by_match_id(
    spark, dealt_keys, monkeypatch
):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    match_ids = (
        ["hot"] * 300 + [None] * 200 + ["twice"] * 2 + [str(i) for i in range(500)]
    )
    models = {"fct_matches": spark.createDataFrame(zip(match_ids), "match_id string")}
    checks = [
        find_check("fct_matches", "match_id", name) for name in ("unique", "not_null")
    ]
    report_df = run_checks(models, checks).select(
        "check_name", "rows_checked", "violations"
    )
    assert_rows_equal(report_df, [("unique", 1002, 2), ("not_null", 1002, 200)])
    assert checks[0].violating_rows(models).count() == 302
    assert "match_id" in dealt_keys


def test_matchup_card_lift_copartitions_sides_and_cards(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 20_000)
    lift_df = plans.matchup_card_lift(spark, sample_dir)
    assert_rows_equal(lift_df, run_reference_sql("matchup_card_lift", sample_dir))
    deck_shuffle_origins = re.findall(
        r"Exchange hashpartitioning\(deck_id.*?\), (\w+)", get_executed_plan(lift_df)
    )
    assert deck_shuffle_origins == ["REPARTITION_BY_NUM"] * 2
