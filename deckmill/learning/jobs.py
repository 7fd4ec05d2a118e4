"""Entry points for the machine learning jobs.

Each job takes the input table directory and, optionally, the directory of the table store for
models and reports. If omitted, a new store is created in the session's shared directory. Jobs
with a `holdout` date train on data before that date and are evaluated on the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmill.analysis.trends import count_monthly_decks
from deckmill.learning import (
    card_effects,
    forecast,
    labels,
    outcomes,
    ratings,
    recommendations,
    unclassified,
)
from deckmill.plans.facts import ENTRY_KEYS, Facts
from deckmill.sources.files import materialize
from deckmill.sources.store import TableStore

HOLDOUT_FROM = dt.date(2025, 11, 1)

OUTCOME_MODEL = "models/match_outcome"
LABEL_ACCURACY = "reports/deck_label_accuracy"
OUTCOME_LOG_LOSS = "reports/match_outcome_log_loss"
RULE_CANDIDATES = "reports/rule_candidates"
RECOMMENDATION_HIT_RATES = "reports/recommendation_hit_rates"
NEXT_MONTH_FORECAST = "reports/next_month_shares"


def _is_before_holdout(holdout: dt.date) -> Column:
    return F.col("tournament_date") < F.lit(holdout.isoformat()).cast("date")


def archetype_strength(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit a Bradley-Terry strength for each archetype in each period."""
    return ratings.fit_archetype_strengths(Facts.open(spark, data_dir, store_dir))


def player_ratings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rate all players on their full game history, adjusting for opponent strength."""
    return ratings.fit_player_ratings(Facts.open(spark, data_dir, store_dir))


def learn_card_effects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each optional card's effect on its archetype's win rate."""
    return card_effects.estimate_card_effects(Facts.open(spark, data_dir, store_dir))


def approx_nearest_classified_deck(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Suggest archetypes for unclassified decks using approximate nearest neighbour search."""
    return unclassified.find_nearest_classified(Facts.open(spark, data_dir, store_dir))


def cluster_unclassified_decks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cluster the decks that match no rule and report each cluster's most distinctive cards."""
    clustered = materialize(
        unclassified.assign_clusters(Facts.open(spark, data_dir, store_dir))
    )
    centroids = materialize(unclassified.compute_centroids(clustered), "means")
    TableStore(spark, store_dir).publish(
        RULE_CANDIDATES, unclassified.find_rule_candidates(centroids)
    )
    return unclassified.compute_centroid_distances(clustered, centroids)


def learn_deck_labels(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    holdout: dt.date = HOLDOUT_FROM,
) -> DataFrame:
    """Train and save a site label classifier, then label all decks outside the training set."""
    decks = labels.get_labelled_decklists(Facts.open(spark, data_dir, store_dir))
    is_example = _is_before_holdout(holdout) & F.isnotnull("site_label")
    with TableStore(spark, store_dir).transaction() as txn:
        decks = txn.materialize(decks.withColumn("is_example", is_example), "decklists")
        model = txn.write(labels.MODEL_PATH, labels.train(decks.filter("is_example")))
        predictions = labels.predict(model, decks.filter("is_example IS NOT TRUE"))
        predictions = materialize(
            predictions.select(*ENTRY_KEYS, "site_label", "predicted_label")
        )
        txn.write(LABEL_ACCURACY, labels.accuracy(predictions))
    return predictions


def learn_match_outcome(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    holdout: dt.date = HOLDOUT_FROM,
) -> DataFrame:
    """Train and save the match outcome model, then predict games on or after `holdout`."""
    games = materialize(
        outcomes.get_decided_games(Facts.open(spark, data_dir, store_dir)), "games"
    )
    with TableStore(spark, store_dir).transaction() as txn:
        model = txn.write(
            OUTCOME_MODEL, outcomes.train(games.filter(_is_before_holdout(holdout)))
        )
        predictions = outcomes.predict(
            model, games.filter(~_is_before_holdout(holdout))
        )
        predictions = materialize(
            predictions.select(*ENTRY_KEYS, "round", "won", "win_probability")
        )
        txn.write(OUTCOME_LOG_LOSS, outcomes.log_loss(predictions))
    return predictions


def recommend_deck_cards(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    holdout: dt.date = HOLDOUT_FROM,
) -> DataFrame:
    """Recommend five cards for each holdout deck with one card hidden, and report the hit rate."""
    decks = Facts.open(spark, data_dir, store_dir).decklists("tournament_date")
    decks = materialize(decks, "decklists")
    is_train = _is_before_holdout(holdout)
    results = materialize(
        recommendations.backtest(decks.filter(is_train), decks.filter(~is_train)),
        "picks",
    )
    store = TableStore(spark, store_dir)
    store.publish(RECOMMENDATION_HIT_RATES, recommendations.compute_hit_rates(results))
    return results.select(*ENTRY_KEYS, "pick_rank", "card_name", "hidden_card")


def forecast_meta_share(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    holdout: dt.date = HOLDOUT_FROM,
) -> DataFrame:
    """Publish next month's share forecast and return historical forecasts from `holdout` onward."""
    counts = count_monthly_decks(Facts.open(spark, data_dir, store_dir))
    forecasts = materialize(forecast.forecast_shares(counts), "forecasts")
    next_month = forecasts.filter("actual_share IS NULL").drop("actual_share")
    TableStore(spark, store_dir).publish(NEXT_MONTH_FORECAST, next_month)
    return forecasts.filter(
        f"actual_share IS NOT NULL AND tournament_month >= DATE '{holdout}'"
    )
