"""Tests for query plan properties that matter at scale: data skew, shuffles and pruning."""

from __future__ import annotations

import re
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from deckmill.analysis.jobs import deck_families
from deckmill.ingestion.jobs import merge_decks, merge_matches
from deckmill.operators import joins
from deckmill.operators.bloom import build_bloom_filter
from deckmill.operators.versions import latest
from deckmill.plans.facts import Facts
from deckmill.plans.warehouse import CONSUMPTION, Warehouse, list_layer_models
from deckmill.session import RECOMMENDED_SETTINGS
from deckmill.sources import pages
from deckmill.sources.files import Scratch
from deckmill.sources.store import Transaction
from deckmill.sources.tables import SourceTables
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    settings,
    run_reference_sql,
)

# Simulate large inputs: disable broadcast and shuffled hash joins, and lower the AQE size limits.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    df = spark.range(0, 90_000, 1, 8)
    return df.selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS k", "id", "md5(string(id)) AS text"
    )


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, lopsided):
    with settings(spark, LARGE_CLUSTER_CONF):
        counts_df = lopsided.groupBy("k").count()
        assert "skew=true" not in get_executed_plan(
            lopsided.join(counts_df, "k", "left")
        )
        assert "skew=true" in get_executed_plan(
            joins.skew_join(lopsided, counts_df, ["k"], "left")
        )


def test_sum_lines_uses_skew_join_for_hot_deck_id(spark, lopsided):
    facts = Facts(SourceTables(spark, "unused"))
    facts.card_lines = lopsided.selectExpr(
        "k AS deck_id", "text AS card_name", "1 AS quantity"
    )
    with settings(spark, LARGE_CLUSTER_CONF):
        totals_df = facts.sum_lines(spark.range(1000).toDF("deck_id"), ["card_name"])
        assert "skew=true" in get_executed_plan(totals_df)


def test_html_is_never_shuffled(spark, odd_dir):
    fetches_df = SourceTables(spark, odd_dir)["site_pages"]
    with settings(spark, LARGE_CLUSTER_CONF):
        parsed_df = pages.read_pages(
            fetches_df,
            pages.filter_by_kind(pages.index_fetches(fetches_df), "decklist"),
        )
        plan = spark._jvm.PythonSQLUtils.explainString(
            parsed_df._jdf.queryExecution(), "formatted"
        )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert exchange_inputs and not any("html" in columns for columns in exchange_inputs)
    assert "EqualTo(page_kind,decklist)" in plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 50)
    filtered_df = spark.range(100_000).filter(build_bloom_filter(keys_df, 2000))
    assert (
        filtered_df.filter("id % 50 = 0").count() == 2000 and filtered_df.count() < 3500
    )


def test_build_writes_facts_once_partitioned_by_month_and_cleans_up_scratch(
    spark, odd_dir, store
):
    with mock.patch.object(
        Scratch, "hold", autospec=True, side_effect=Scratch.hold
    ) as spy:
        Warehouse.open(spark, odd_dir, store.root).build()
    folders = [
        Path(urlparse(call.args[0].location).path) for call in spy.call_args_list
    ]
    assert folders and not any(folder.exists() for folder in folders)
    assert not any(folder.name.startswith(("cards-", "sides-")) for folder in folders)
    for fact_table in ("semantic/fct_matches", "semantic/fct_deck_composition"):
        assert len(Transaction(store).folders(fact_table)) > 2


def test_reading_tables_does_not_modify_session_conf(spark, odd_dir):
    session = spark.newSession()
    for key in RECOMMENDED_SETTINGS:
        session.conf.unset(key)
    original_conf = session.conf.getAll
    Facts.open(session, odd_dir).tournaments.collect()
    assert session.conf.getAll == original_conf


def test_latest_partially_deduplicates_before_single_shuffle(lopsided):
    _, pre_shuffle_plan = get_executed_plan(latest(lopsided, ["k"], ["id"])).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


@pytest.mark.parametrize("name", list_layer_models(CONSUMPTION))
def test_marts_match_reference_sql_without_broadcast_or_hash_joins(
    spark, odd_dir, name
):
    with settings(spark, LARGE_CLUSTER_CONF):
        mart_df = Warehouse.open(spark, odd_dir)[name]
        assert_rows_equal(mart_df, run_reference_sql(name, odd_dir))
        assert not re.search(
            "Cartesian|Broadcast|HashJoin|Python|Arrow", get_executed_plan(mart_df)
        )


def test_card_lines_are_shuffled_once_with_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(Facts.open(spark, sample_dir).cards())
    assert len(re.findall(r"Exchange hashpartitioning\(deck_id#\d+L, \d+\)", plan)) == 2
    assert "card_name" not in "".join(re.findall("Exchange .*", plan))
    assert "list_idx" not in plan and "loaded_at" not in plan


def test_merged_table_is_staged_without_shuffle(spark, odd_dir, store):
    merge_matches(spark, odd_dir, store.root)
    assert "Exchange" not in get_executed_plan(
        Facts.open(spark, odd_dir, store.root).sides
    )


@pytest.mark.parametrize(
    "job", [deck_families, merge_decks], ids=lambda job: job.__name__
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, odd_dir, job):
    result_df = job(spark, odd_dir)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(result_df, expected)


def test_tournament_filter_is_pushed_down_to_scan(spark, sample_dir):
    sides_df = Facts.open(spark, sample_dir).sides.filter("tournament_url = 'cup'")
    assert "EqualTo(tournament,cup)" in get_executed_plan(sides_df)
