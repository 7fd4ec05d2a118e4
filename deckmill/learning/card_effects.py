"""Estimates each optional card's effect on an archetype's win rate, controlling for other cards.

Fits one ridge regression per archetype. Spark aggregates the normal equations over all decks, so
only the aggregates are sent to a single task. Their size is bounded: the number of cards present
in at least 5 percent of matches is at most twenty times the mean deck length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.operators.baskets import pair_counts
from deckmill.operators.joins import skew_join
from deckmill.plans.facts import Facts
from deckmill.session import register_pickle_by_value
from deckmill.sources.files import materialize

register_pickle_by_value(__name__)


def estimate_card_effects(
    facts: Facts, penalty: float = 10.0, min_percent: int = 5
) -> DataFrame:
    """Estimate the win-rate effect of each optional card, in percentage points.

    A card is optional if its match-weighted inclusion rate within the archetype is between
    `min_percent` and 100 - `min_percent`.
    """
    records = facts.with_records(facts.classified_decks())
    with_cards = records.join(facts.name_sets, "deck_id")
    decks = materialize(
        with_cards.select("archetype", "cards", "total_matches", "wins"), "decklists"
    )
    totals = decks.groupBy("archetype").agg(
        F.expr("sum(total_matches) AS all_sides"), F.expr("sum(wins) AS all_wins")
    )
    card_stats = (
        decks.selectExpr(
            "archetype", "total_matches", "wins", "explode(cards) AS card_name"
        )
        .groupBy("archetype", "card_name")
        .agg(F.expr("sum(total_matches) AS sample_size"), F.expr("sum(wins) AS wins"))
    )
    optional_cards = materialize(
        skew_join(card_stats, totals, ["archetype"]).where(
            f"100 * least(sample_size, all_sides - sample_size) >= {min_percent} * all_sides"
        ),
        "optional",
    )
    feature_lists = optional_cards.groupBy("archetype").agg(
        F.expr("collect_list(card_name) AS choices")
    )
    deck_features = skew_join(decks, feature_lists, ["archetype"]).withColumn(
        "cards", F.expr("array_intersect(cards, choices)")
    )
    pairs = pair_counts(deck_features, "archetype", "cards", weight="total_matches")
    return (
        optional_cards.groupBy("archetype")
        .cogroup(pairs.groupBy("archetype"))
        .applyInPandas(
            lambda cards, card_pairs: _solve_ridge(cards, card_pairs, penalty),
            "archetype string, card_name string, sample_size bigint, effect_points double",
        )
    )


def _solve_ridge(
    cards: pd.DataFrame, card_pairs: pd.DataFrame, penalty: float
) -> pd.DataFrame:
    """Solve the ridge normal equations, centering the sums so the intercept is not penalized."""
    get_indices = pd.Index(cards["card_name"]).get_indexer
    sample_sizes = cards["sample_size"].to_numpy(float)
    inclusion_rates = sample_sizes / cards["all_sides"].to_numpy(float)
    cooccurrence = np.zeros((len(cards), len(cards)))
    cooccurrence[
        get_indices(card_pairs["item_a"]), get_indices(card_pairs["item_b"])
    ] = card_pairs["support"]
    covariance = (
        cooccurrence
        + cooccurrence.T
        + np.diag(sample_sizes + penalty)
        - np.outer(sample_sizes, inclusion_rates)
    )
    centered_wins = cards["wins"].to_numpy(float) - inclusion_rates * cards[
        "all_wins"
    ].to_numpy(float)
    effects = 100 * np.linalg.solve(covariance, centered_wins)
    return cards[["archetype", "card_name", "sample_size"]].assign(
        effect_points=effects
    )
