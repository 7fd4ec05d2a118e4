"""Tests for metric layer queries and request validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deckmill.metrics import jobs
from deckmill.metrics.layer import (
    MetricLayer,
    RequestError,
    describe_model,
    list_models,
)
from tests.support import assert_rows_equal


@pytest.fixture
def layer(spark):
    stats_df = spark.sql(
        """SELECT * FROM VALUES ('S1', 'A', 10L, 10D), ('S2', 'A', 90L, 50D), (NULL, 'B', 5L, 30D),
                                ('S1', 'C', 1L, 100D)
           AS stats (set_name, archetype, total_matches, win_rate)"""
    )
    return MetricLayer({"mart_archetype_stats": stats_df})


def test_catalogue_lists_all_models_dimensions_and_measures():
    models = [describe_model(name) for name in list_models()]
    assert len(models) == 10
    assert sum(len(model["dimensions"]) for model in models) == 43
    assert sum(len(model["measures"]) for model in models) == 36


def test_measures_only_query_returns_one_row_with_unweighted_means(layer):
    totals_df = layer.query(
        "archetype_stats", measures=["total_matches", "avg_win_rate"]
    )
    assert_rows_equal(totals_df, [(106, 47.5)])


def test_dimensions_only_query_returns_distinct_rows_with_nulls_last(layer):
    rows = layer.query("archetype_stats", ["set_name"], order_by=["set_name"]).collect()
    assert rows == [("S1",), ("S2",), (None,)]


def test_dimensions_break_ties_before_limit(layer):
    order = [("avg_win_rate", "desc")]
    df = layer.query(
        "archetype_stats", ["archetype"], ["avg_win_rate"], order_by=order, limit=2
    )
    assert df.collect() == [("C", 100.0), ("A", 30.0)]


@pytest.mark.parametrize(
    ("filters", "sides"),
    [
        ({"field": "archetype", "value": "A"}, 100),
        ({"field": "archetype", "value": "A' OR '1' = '1"}, None),
        ({"field": "total_matches", "operator": "<=", "value": 10}, 16),
        ({"field": "archetype", "operator": "not in", "values": ["A", "B"]}, 1),
        ({"field": "archetype", "operator": "ilike", "value": "b%"}, 5),
        ([{"field": "archetype", "value": "A"}, lambda df: df.set_name == "S1"], 10),
        (lambda df: F.col("win_rate") > 40, 91),
        (
            {
                "operator": "OR",
                "conditions": [
                    {"field": "set_name", "operator": "is null"},
                    {"field": "set_name", "operator": "!=", "value": "S1"},
                ],
            },
            95,
        ),
    ],
)
def test_filters_apply_before_aggregation(layer, filters, sides):
    assert_rows_equal(
        layer.query("archetype_stats", [], ["total_matches"], filters), [(sides,)]
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"model": "nothing"},
        {"dimensions": ["win_rate"]},
        {"dimensions": ["archetype", "archetype"]},
        {"dimensions": []},
        {"dimensions": "archetype"},
        {"measures": ["wins"]},
        {"order_by": ["set_name"]},
        {"order_by": [("archetype", "sideways")]},
        {"limit": -1},
        {"limit": "5"},
        {"filters": {"field": "colour", "value": "red"}},
        {"filters": {"field": "archetype", "operator": "~", "value": "A"}},
        {"filters": {"field": "archetype"}},
        {"filters": {"operator": "and", "conditions": []}},
        {"filters": "archetype = 'A'"},
    ],
)
def test_rejects_invalid_requests(layer, mistake):
    with pytest.raises(RequestError):
        layer.query(
            **{"model": "archetype_stats", "dimensions": ["archetype"]} | mistake
        )


def test_rejects_request_with_unknown_keys(spark, odd_dir):
    with pytest.raises(RequestError):
        jobs.metric_request(
            spark, odd_dir, request={"model": "cards", "group_by": ["card_id"]}
        )
