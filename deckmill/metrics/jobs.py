"""Metric layer entry points: ad hoc requests, per-model summaries and predefined queries.

Each job takes the input directory and an optional store directory. Tables already published to
the store are read from it; the rest are computed from the inputs.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmill.metrics.catalog import METRIC_MODELS
from deckmill.metrics.declared import load_models
from deckmill.metrics.layer import MetricLayer, RequestError
from deckmill.plans.warehouse import Warehouse
from deckmill.sources.files import materialize

# Compare two rival archetypes across all known card-set periods.
EXAMPLE_REQUEST = {
    "model": "archetype_stats",
    "dimensions": ["set_name", "archetype"],
    "measures": ["total_matches", "avg_win_rate"],
    "filters": [
        {"field": "archetype", "operator": "in", "value": ["Vorlith", "Quenmoth"]},
        {"field": "set_name", "operator": "is not null"},
    ],
    "order_by": ["set_name", ["avg_win_rate", "desc"]],
    "limit": None,
}


def _open_metric_layer(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> MetricLayer:
    return MetricLayer(Warehouse.open(spark, data_dir, store_dir))


def _query_all_measures(layer: MetricLayer, model: str, *dimensions: str) -> DataFrame:
    return layer.query(model, dimensions, list(METRIC_MODELS[model].measures))


def metric_request(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    request: Mapping[str, Any] = EXAMPLE_REQUEST,
    models: str | None = None,
) -> DataFrame:
    """Run a metric request given as a mapping of `MetricLayer.query` arguments.

    `models` is the path to a JSON file of additional metric models.
    """
    if "model" not in request or not set(request) <= set(EXAMPLE_REQUEST):
        raise RequestError(
            f"a request has a model and only the keys {', '.join(EXAMPLE_REQUEST)}"
        )
    warehouse = Warehouse.open(spark, data_dir, store_dir)
    return MetricLayer(warehouse, load_models(models)).query(**request)


def metric_archetype_stats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return all match result measures by archetype."""
    layer = _open_metric_layer(spark, data_dir, store_dir)
    return _query_all_measures(layer, "archetype_stats", "archetype")


def metric_monthly_meta_shifts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return all monthly popularity measures by archetype."""
    layer = _open_metric_layer(spark, data_dir, store_dir)
    return _query_all_measures(layer, "monthly_meta_shifts", "archetype")


def metric_archetype_matchups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return all head-to-head measures by archetype pair."""
    layer = _open_metric_layer(spark, data_dir, store_dir)
    return _query_all_measures(
        layer, "archetype_matchups", "p1_archetype", "p2_archetype"
    )


def metric_cards_used(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return copy and deck counts by card name and kind."""
    layer = _open_metric_layer(spark, data_dir, store_dir)
    return _query_all_measures(layer, "cards_used", "card_name", "card_kind")


def metric_card_staples(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return all staple card measures by archetype and card name."""
    layer = _open_metric_layer(spark, data_dir, store_dir)
    return _query_all_measures(layer, "card_staples", "archetype", "card_name")


def metric_matchup_suggestions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return all suggestion measures by archetype and suggested card."""
    layer = _open_metric_layer(spark, data_dir, store_dir)
    return _query_all_measures(
        layer, "matchup_suggestions", "archetype", "suggested_card"
    )


def metric_tournament_analysis(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return counts of players and per-player match records by card-set period and format."""
    layer = _open_metric_layer(spark, data_dir, store_dir)
    return _query_all_measures(layer, "tournament_analysis", "set_name", "format")


def metric_deck_analysis(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each player's results by card-set period."""
    layer = _open_metric_layer(spark, data_dir, store_dir)
    return _query_all_measures(layer, "deck_analysis", "set_name", "player_name")


def metric_cards(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the distinct card names and kinds in the card catalogue."""
    layer = _open_metric_layer(spark, data_dir, store_dir)
    return _query_all_measures(layer, "cards", "card_name", "card_kind")


def metric_matches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count per-player match records by tournament, round and result."""
    layer = _open_metric_layer(spark, data_dir, store_dir)
    return _query_all_measures(layer, "matches", "tournament_id", "round", "result")


def metric_archetype_win_rate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    archetype: str = "Vorlith",
) -> DataFrame:
    """Return an archetype's mean win rate across its variants and card-set periods."""
    return _open_metric_layer(spark, data_dir, store_dir).query(
        "archetype_stats",
        ["archetype"],
        ["avg_win_rate"],
        F.col("archetype") == archetype,
    )


def metric_top_staples(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    archetype: str = "Quenmoth",
    limit: int = 10,
) -> DataFrame:
    """Return an archetype's top cards by mean inclusion rate."""
    return _open_metric_layer(spark, data_dir, store_dir).query(
        "card_staples",
        ["card_name"],
        ["avg_inclusion_rate"],
        F.col("archetype") == archetype,
        [("avg_inclusion_rate", "desc")],
        limit,
    )


def metric_top_counters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    opponent: str = "Brazzock",
    limit: int = 5,
) -> DataFrame:
    """Return the top archetypes by mean win rate against `opponent`."""
    return _open_metric_layer(spark, data_dir, store_dir).query(
        "archetype_matchups",
        ["p1_archetype"],
        ["win_no_ties_rate"],
        F.col("p2_archetype") == opponent,
        [("win_no_ties_rate", "desc")],
        limit,
    )


def metric_current_set_leaders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, limit: int = 5
) -> DataFrame:
    """Return the top archetypes by mean win rate in the latest card set with results."""
    warehouse = Warehouse.open(spark, data_dir, store_dir)
    stats_df = materialize(warehouse["mart_archetype_stats"], "stats")
    played_sets_df = warehouse["dim_card_sets"].join(stats_df, "set_name", "left_semi")
    latest_set_df = (
        played_sets_df.orderBy(F.desc("release_date"), "set_name")
        .select("set_name")
        .limit(1)
    )
    return MetricLayer({"mart_archetype_stats": stats_df}).query(
        "archetype_stats",
        ["set_name", "archetype"],
        ["total_matches", "avg_win_rate"],
        F.col("set_name") == latest_set_df.scalar(),
        [("avg_win_rate", "desc")],
        limit,
    )
