"""Naive Bayes classifier that predicts a deck's site label from its cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.operators.joins import skew_join
from deckmill.plans.facts import ENTRY_KEYS, Facts
from deckmill.sources.schemas import STANDINGS

MODEL_PATH = "models/deck_labels"


def get_labelled_decklists(facts: Facts) -> DataFrame:
    """Return decks with their `cards`, date and `site_label` (null if the site has no label)."""
    labels = facts.tables.current(STANDINGS).selectExpr(
        "tournament_link AS tournament_url",
        "name AS player_name",
        "nullif(deck, '') AS site_label",
    )
    return facts.decklists("tournament_date").join(labels, ENTRY_KEYS, "left")


def train(examples: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Train on `cards` and `site_label`, returning one row per observed (label, card name) pair.

    A label's score is its `prior`, plus `per_name` for each card name in the deck, plus the `gain`
    of each name observed with that label. These log terms are scaled by 1e9 and stored as integers
    so that sums and ties are deterministic.
    """
    label_cards = examples.selectExpr(
        "site_label AS label", "explode(cards) AS card_name"
    )
    counts = label_cards.groupBy("label", "card_name").count()
    label_totals = examples.groupBy(F.expr("site_label AS label")).agg(
        F.expr("count(*) AS decks"), F.expr("sum(size(cards)) AS names")
    )
    vocab_size = counts.select(F.count_distinct("card_name")).scalar()
    return skew_join(
        counts, label_totals.withColumn("vocabulary", vocab_size), ["label"]
    ).selectExpr(
        "label",
        "card_name",
        "bigint(1e9 * ln(decks)) AS prior",
        f"bigint(-1e9 * ln(names / {smoothing}D + vocabulary)) AS per_name",
        f"bigint(1e9 * ln(count / {smoothing}D + 1)) AS gain",
    )


def predict(model: DataFrame, decks: DataFrame) -> DataFrame:
    """Add a `predicted_label` for each `deck_id`, based only on its `cards`.

    Predicts the highest-scoring label among those observed with any of the deck's cards, falling
    back to the most frequent label.
    """
    deck_cards = decks.selectExpr(
        "deck_id", "size(cards) AS names", "explode(cards) AS card_name"
    )
    best_labels = (
        skew_join(deck_cards, model, ["card_name"])
        .groupBy("deck_id", "label")
        .agg(F.expr("max(prior + names * per_name) + sum(gain) AS score"))
        .groupBy("deck_id")
        .agg(F.expr("min(struct(-score, label)).label AS predicted_label"))
    )
    majority_label = model.selectExpr("min(struct(-prior, label)).label").scalar()
    return decks.join(best_labels, "deck_id", "left").withColumn(
        "predicted_label", F.coalesce("predicted_label", majority_label)
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled decks and the prediction accuracy on them."""
    return predictions.filter("site_label IS NOT NULL").selectExpr(
        "count(*) AS labelled_decks",
        "avg(int(site_label <=> predicted_label)) AS accuracy",
    )
