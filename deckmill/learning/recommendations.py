"""Recommend cards for partial decks from card co-occurrence in earlier decks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.operators.baskets import frequent_pairs, item_counts
from deckmill.operators.joins import skew_join
from deckmill.operators.ranking import top_per_group
from deckmill.sources.files import materialize

# Pseudocount added to the antecedent's support to lower the confidence of rules from rare cards.
PRIOR_DECKS = 5


def hide_one_card(decks: DataFrame) -> DataFrame:
    """Move one card from `cards` to `hidden_card`, chosen by hashing the player and card names."""
    hidden_expr = "array_min(transform(cards, name -> struct(md5(player_name || name), name))).name"
    with_hidden = decks.filter("size(cards) > 1").withColumn(
        "hidden_card", F.expr(hidden_expr)
    )
    return with_hidden.withColumn("cards", F.expr("array_remove(cards, hidden_card)"))


def compute_card_support(train_decks: DataFrame) -> DataFrame:
    """Return each `item` with its `support`, the number of training decks that contain it."""
    return item_counts(
        train_decks.selectExpr("'' AS pool", "cards"), "pool", "cards"
    ).drop("pool")


def mine_association_rules(
    train_decks: DataFrame, min_confidence: float = 0.2
) -> DataFrame:
    """Return the rules `held` -> `card_name` with a smoothed confidence of at least `min_confidence`.

    A card's confidences sum to roughly the mean size of its decks, so few can be high. Cards with
    too little support to reach `min_confidence`, even if they always co-occur, are never paired.
    """
    min_support = math.ceil(PRIOR_DECKS * min_confidence / (1 - min_confidence) - 1e-9)
    baskets = train_decks.selectExpr("deck_id", "'' AS pool", "cards")
    both_directions = "stack(2, item_a, support_a, item_b, item_b, support_b, item_a)"
    rules = (
        frequent_pairs(baskets, "deck_id", "pool", "cards", min_support)
        .selectExpr("support", f"{both_directions} AS (held, decks, card_name)")
        .selectExpr(
            "held", "card_name", f"support / (decks + {PRIOR_DECKS}) AS confidence"
        )
    )
    return rules.filter(f"confidence >= {min_confidence}D")


def with_popularity_baseline(
    decks: DataFrame, card_support: DataFrame, top_k: int
) -> DataFrame:
    """Add `popular_picks`: the `top_k` most popular cards not in the deck, by descending support."""
    max_deck_size = decks.selectExpr("coalesce(max(size(cards)), 0)").first()[0]
    top_cards = card_support.orderBy(F.desc("support"), "item").limit(
        max_deck_size + top_k
    )
    ranking = top_cards.selectExpr(
        "sort_array(collect_list(struct(-support, item))).item"
    )
    candidates = F.slice(ranking.scalar(), 1, F.size("cards") + top_k)
    return decks.withColumn(
        "popular_picks", F.slice(F.array_except(candidates, "cards"), 1, top_k)
    )


def recommend(decks: DataFrame, rules: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` highest-scoring missing cards per `deck_id`, ranked by `pick_rank`.

    Each card in the deck contributes its squared rule confidence, so one highly predictive card
    outweighs several staples. Any remaining slots are filled from the deck's `popular_picks`.
    """
    deck_cards = decks.selectExpr("deck_id", "explode(cards) AS held")
    # Use integer votes so that sums and ties are deterministic.
    votes = skew_join(deck_cards, rules, ["held"]).selectExpr(
        "deck_id",
        "card_name",
        "bigint(1e9 * confidence * confidence) AS vote",
        "false AS is_held",
    )
    fallback_votes = decks.selectExpr(
        "deck_id", "posexplode(popular_picks)"
    ).selectExpr("deck_id", "col", f"{top_k} - pos", "false")
    scores = (
        votes.union(fallback_votes)
        .union(deck_cards.selectExpr("deck_id", "held", "0", "true"))
        .groupBy("deck_id", "card_name")
        .agg(F.expr("sum(vote) AS score"), F.expr("bool_or(is_held) AS is_held"))
        .filter("NOT is_held")
    )
    top_cards = top_per_group(
        scores, ["deck_id"], [F.desc("score"), "card_name"], top_k, "pick_rank"
    )
    return top_cards.select("deck_id", "pick_rank", "card_name")


def backtest(
    train_decks: DataFrame, test_decks: DataFrame, top_k: int = 5
) -> DataFrame:
    """Recommend for test decks with one card hidden; `baseline_hit` flags popularity baseline hits."""
    card_support = materialize(compute_card_support(train_decks), "popularity")
    masked = materialize(
        with_popularity_baseline(hide_one_card(test_decks), card_support, top_k),
        "decklists",
    )
    hidden_card = F.col("hidden_card")
    baseline = masked.withColumn(
        "baseline_hit", F.array_contains("popular_picks", hidden_card)
    )
    recommendations = recommend(masked, mine_association_rules(train_decks), top_k)
    return recommendations.join(baseline.drop("cards", "popular_picks"), "deck_id")


def compute_hit_rates(recommendations: DataFrame) -> DataFrame:
    """Return one row with the hidden-card hit rates of the model and the popularity baseline."""
    deck_count_expr = "nullif(count_if(pick_rank = 1), 0)"
    return recommendations.selectExpr(
        "count_if(pick_rank = 1) AS decks",
        f"count_if(card_name = hidden_card) / {deck_count_expr} AS hit_rate",
        f"count_if(pick_rank = 1 AND baseline_hit) / {deck_count_expr} AS baseline_hit_rate",
    )
