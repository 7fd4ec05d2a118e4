"""Tests for a full warehouse build and for querying it through the library and the CLI."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from deckmill.cli import CHECK_REPORT, main
from deckmill.metrics.layer import MetricLayer, describe_model, list_models
from deckmill.plans import jobs
from deckmill.plans.warehouse import MODELS, STAGING, UNREADABLE_VALUES_TABLE, Warehouse
from tests.support import SimulatedCrash, assert_rows_equal, stopping, run_reference_sql


@pytest.fixture(scope="module")
def published(spark, odd_dir, tmp_path_factory):
    """Build a warehouse and open it without its inputs, so nothing can be recomputed."""
    store_dir = str(tmp_path_factory.mktemp("warehouse"))
    assert main(["build_warehouse", odd_dir, "--store", store_dir]) == 0
    return Warehouse.open(spark, f"{store_dir}/no-inputs", store_dir)


@pytest.mark.parametrize("name", MODELS)
def test_full_build_matches_reference_sql(spark, published, odd_dir, name):
    actual_df = spark.table(name) if MODELS[name].layer == STAGING else published[name]
    assert_rows_equal(actual_df, run_reference_sql(name, odd_dir))


def test_unreadable_values_are_reported(published, odd_dir):
    expected = run_reference_sql("unreadable_tournament_values", odd_dir)
    assert_rows_equal(published.store.read(UNREADABLE_VALUES_TABLE), expected)


def test_marts_are_returned_sorted(published):
    wins = [
        row.wins for row in published.ordered("mart_player_lifetime_stats").collect()
    ]
    assert wins == sorted(wins, reverse=True)
    set_names = [
        row.set_name for row in published.ordered("mart_archetype_matchups").collect()
    ]
    assert set_names == sorted(set_names, key=lambda name: (name is None, name or ""))
    assert set_names[0] is not None and set_names[-1] is None


@pytest.mark.parametrize("name", list_models())
def test_all_dimensions_and_measures_are_queryable(published, name):
    model = describe_model(name)
    df = MetricLayer(published).query(
        name, list(model["dimensions"]), list(model["measures"])
    )
    assert len(df.collect()) == published[model["table"]].count()


def test_rebuild_overwrites_tables_atomically_despite_crash(
    spark, odd_dir, empty_dir, store
):
    original_rows = jobs.dim_tournaments(spark, odd_dir, store.root).collect()
    with pytest.raises(SimulatedCrash), stopping(at_commit=1):
        jobs.dim_tournaments(spark, empty_dir, store.root)
    assert_rows_equal(store.read("semantic/dim_tournaments"), original_rows)
    assert jobs.dim_tournaments(spark, empty_dir, store.root).isEmpty()
    assert spark.table("stg_tournaments").isEmpty()


def test_cli_check_exits_nonzero_on_failures(published, odd_dir):
    command = [
        "check",
        published.tables.data_dir,
        "--store",
        published.store.root,
        "--layers",
    ]
    assert main([*command, "consumption"]) == 0
    assert main([*command, "semantic"]) == 1
    report_df = published.store.read(CHECK_REPORT).drop("rows_checked")
    assert_rows_equal(report_df, run_reference_sql("quality_semantic_checks", odd_dir))


def test_cli_metric_request_writes_output(spark, published, tmp_path):
    request = json.dumps({"model": "cards", "dimensions": ["card_kind"], "limit": 2})
    output_path = str(tmp_path / "answer")
    command = [
        "metric_request",
        published.tables.data_dir,
        "--store",
        published.store.root,
    ]
    assert main([*command, "--request", request, "--output", output_path]) == 0
    assert_rows_equal(spark.read.parquet(output_path), [("Trainer",), ("creature",)])


def test_cli_describes_models_and_reports_invalid_arguments(spark, odd_dir, capsys):
    assert main(["models", "cards"]) == 0
    assert json.loads(capsys.readouterr().out)["table"] == "dim_cards"
    assert main(["ingest_month", odd_dir, "--month", "January"]) == 2
    assert "YYYY-MM" in capsys.readouterr().err
    assert main(["build_model", odd_dir, "--model", "nothing"]) == 2


def test_cli_metric_request_supports_user_defined_models(spark, published, tmp_path):
    model = {
        "table": "fct_matches",
        "derived": {"won": "result = 'WIN'"},
        "dimensions": ["won"],
        "measures": {"sides": "count(*)"},
    }
    (tmp_path / "models.json").write_text(json.dumps({"outcomes": model}))
    request = json.dumps(
        {"model": "outcomes", "dimensions": ["won"], "measures": ["sides"]}
    )
    command = [
        "metric_request",
        published.tables.data_dir,
        "--store",
        published.store.root,
    ]
    command += ["--request", request, "--output", str(tmp_path / "answer")]
    assert main(command) == 2
    assert main([*command, "--models", str(tmp_path / "models.json")]) == 0
    expected = Counter(
        row.result == "WIN" for row in published["fct_matches"].collect()
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "answer")), expected.items())

    (tmp_path / "models.json").write_text(
        json.dumps({"outcomes": model | {"measure": {}}})
    )
    assert main(["models", "--models", str(tmp_path / "models.json")]) == 2


@pytest.mark.parametrize(
    ("changes", "exit_code"),
    [
        ({}, 1),
        ({"severity": "warn"}, 0),
        ({"severity": "mild"}, 2),
        ({"check": "tidy"}, 2),
    ],
)
def test_cli_exit_codes_for_user_defined_checks(
    published, tmp_path, changes, exit_code
):
    check = {
        "check": "accepted_values",
        "model": "fct_matches",
        "column": "round",
        "values": ["1"],
    }
    (tmp_path / "checks.json").write_text(json.dumps([check | changes]))
    command = [
        "check",
        published.tables.data_dir,
        "--store",
        published.store.root,
        "--layers",
    ]
    assert main([*command, "--checks", str(tmp_path / "checks.json")]) == exit_code


def test_published_column_comments_match_descriptions(published):
    for name in (name for name, model in MODELS.items() if model.layer != STAGING):
        column_docs = published.describe(name)["columns"]
        for field in published[name].schema:
            assert field.metadata["comment"] == column_docs[field.name]["description"]
