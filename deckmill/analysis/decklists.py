"""Reports on decklist similarity, card co-occurrence and changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.functions.rates import percentage, sum_columns
from deckmill.operators.baskets import (
    FINGERPRINT_COLUMNS,
    array_fingerprint,
    frequent_pairs,
    item_hashes,
    set_fingerprint,
)
from deckmill.operators.components import connected_components
from deckmill.operators.itemsets import frequent_itemsets
from deckmill.operators.joins import skew_join
from deckmill.operators.ranking import top_per_group
from deckmill.plans.facts import ENTRY_KEYS, Facts
from deckmill.plans.staging import CARD_KEYS
from deckmill.sources.files import materialize


def get_decklists_with_card(facts: Facts, suffix: str, card_name: str) -> DataFrame:
    """Return all cards in decks that contain `card_name` and whose archetype ends with `suffix`."""
    decks = facts.classified_decks("participant_id")
    archetype_decks = decks.filter(F.lower("archetype").endswith(suffix.lower()))
    deck_ids = (
        facts.card_lines.filter(F.col("card_name") == card_name)
        .select("deck_id")
        .distinct()
    )
    matching_decks = archetype_decks.join(deck_ids, "deck_id", "left_semi")
    cards = facts.sum_lines(
        matching_decks.select("deck_id", "participant_id"), CARD_KEYS
    )
    return cards.select("participant_id", "card_name").orderBy(F.desc("participant_id"))


def compute_deck_changes(facts: Facts) -> DataFrame:
    """Compare each dated deck with the same player's most recent deck from an earlier day.

    Decks are first aggregated to one per player and day, so the window sorts only one row per day
    regardless of how often a player competes.
    """
    dated_decks = facts.decks("archetype", "tournament_date").filter(
        "tournament_date IS NOT NULL"
    )
    decks = dated_decks.join(facts.name_sets, "deck_id", "left").withColumn(
        "cards", F.expr("coalesce(cards, array())")
    )
    player_day_keys = ["player_name", "tournament_date"]
    deck_struct = (
        "struct(tournament_url AS url, tournament_date AS date, archetype, cards)"
    )
    lag_expr = "lag(deck) OVER (PARTITION BY player_name ORDER BY tournament_date)"
    previous_decks = (
        decks.groupBy(*player_day_keys)
        .agg(F.expr(f"min({deck_struct}) AS deck"))
        .selectExpr(*player_day_keys, f"{lag_expr} AS previous")
    )
    return skew_join(decks, previous_decks, player_day_keys).selectExpr(
        *ENTRY_KEYS,
        "archetype",
        "previous.url AS previous_url",
        "previous.archetype AS previous_archetype",
        "datediff(tournament_date, previous.date) AS days_between",
        "bigint(array_size(array_except(cards, previous.cards))) AS cards_added",
        "bigint(array_size(array_except(previous.cards, cards))) AS cards_removed",
    )


def aggregate_identical_decklists(facts: Facts) -> DataFrame:
    """Aggregate results for each decklist (same cards and quantities) shared by multiple decks."""
    fingerprints = (
        facts.copies().groupBy("deck_id").agg(*set_fingerprint("card_name", "quantity"))
    )
    decks = facts.decks("participant_id").join(fingerprints, "deck_id")
    decklist_totals = (
        facts.with_records(decks, "left")
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.expr("min(participant_id) AS list_id"),
            F.expr("count(*) AS decks"),
            F.expr("count(DISTINCT player_name) AS players"),
            F.expr("coalesce(sum(total_matches), 0) AS total_matches"),
            F.expr("coalesce(sum(wins), 0) AS wins"),
        )
    )
    shared_decklists = decklist_totals.filter("decks > 1").drop("high", "low")
    return shared_decklists.withColumn("win_rate", percentage("wins", "total_matches"))


def build_consensus_decklists(facts: Facts, deck_size: int = 60) -> DataFrame:
    """Build a consensus decklist per archetype and period from the most played card copies.

    The nth copy of each card is ranked by the number of decks that play at least n copies.
    `agreement` is that number as a percentage of decks, for the last selected copy of the card.
    """
    group_keys = ["set_name", "archetype"]
    # Wrap the join keys in a struct so that rows with a null period still match.
    join_key_expr = f"struct({', '.join(group_keys)}) AS pair"
    deck_counts = (
        facts.classified_decks("set_name").groupBy(F.expr(join_key_expr)).count()
    )
    copy_counts = (
        facts.copies(*group_keys)
        .filter("archetype IS NOT NULL AND quantity > 0")
        .groupBy(
            *group_keys, "card_name", F.expr(f"least(quantity, {deck_size}) AS played")
        )
        .agg(F.expr("count(*) AS decks"))
        .selectExpr("*", "explode(sequence(1, played)) AS copy_no")
        .groupBy(*group_keys, "card_name", "copy_no")
        .agg(*sum_columns("decks"))
    )
    top_cards = (
        top_per_group(
            copy_counts,
            group_keys,
            [F.desc("decks"), "copy_no", "card_name"],
            deck_size,
        )
        .groupBy(*group_keys, "card_name")
        .agg(F.expr("count(*) AS quantity"), F.expr("min(decks) AS decks"))
    )
    return skew_join(
        top_cards.selectExpr("*", join_key_expr), deck_counts, ["pair"]
    ).select(
        *group_keys,
        "card_name",
        "quantity",
        percentage("decks", "count").alias("agreement"),
    )


def compute_pair_affinity(facts: Facts, min_decks: int = 3) -> DataFrame:
    """Compute the support and lift of card pairs within each archetype."""
    decks = facts.decklists("archetype").filter("archetype IS NOT NULL")
    decks = materialize(decks.select("deck_id", "archetype", "cards"), "decklists")
    deck_counts = decks.groupBy("archetype").agg(F.expr("count(*) AS archetype_decks"))
    pairs = frequent_pairs(decks, "deck_id", "archetype", "cards", min_decks)
    return skew_join(pairs, deck_counts, ["archetype"]).selectExpr(
        "archetype",
        "item_a AS card_a",
        "item_b AS card_b",
        "support AS decks_both",
        "support_a AS decks_a",
        "support_b AS decks_b",
        "archetype_decks",
        "double(support) * archetype_decks / (double(support_a) * support_b) AS lift",
    )


def find_frequent_card_sets(
    facts: Facts, min_percent: int = 5, min_decks: int = 10
) -> DataFrame:
    """Find all frequent itemsets of two or more card names that meet both support thresholds."""
    decks = materialize(facts.decklists().select("cards"), "decklists")
    total_decks = decks.count()
    min_support = max(min_decks, -(-total_decks * min_percent // 100))
    return frequent_itemsets(decks, "cards", min_support).selectExpr(
        "cards",
        "size(cards) AS package_size",
        "support AS decks",
        f"100D * support / {max(total_decks, 1)} AS inclusion_rate",
    )


def find_deck_families(facts: Facts) -> DataFrame:
    """Cluster decks into connected components linked by changes of a single card name.

    Two sets differ by at most one name in each direction if and only if they are equal after
    removing at most one name from each. Each distinct set is therefore bucketed by its own
    fingerprint and those of its leave-one-out subsets, then linked only to the lowest node ID in
    each bucket. This gives the same components as pairwise comparison with a linear edge count.
    """
    high_hash, low_hash = item_hashes("name")
    decks = facts.decklists("participant_id").drop(*ENTRY_KEYS)
    decks = materialize(decks.select("*", *array_fingerprint("cards")), "decklists")
    nodes = decks.groupBy(*FINGERPRINT_COLUMNS).agg(F.expr("min(deck_id) AS node"))
    buckets = (
        decks.join(nodes.selectExpr("node AS deck_id"), "deck_id", "left_semi")
        .selectExpr(
            "deck_id",
            *FINGERPRINT_COLUMNS,
            "explode(array_append(cards, NULL)) AS name",
        )
        .selectExpr(
            "deck_id AS node",
            f"if(name IS NULL, high, high ^ {high_hash}) AS high",
            f"if(name IS NULL, low, low ^ {low_hash}) AS low",
        )
    )
    hubs = (
        buckets.groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.expr("min(node) AS hub"), F.expr("count(*) AS members"))
        .filter("members > 1")
    )
    edges = (
        skew_join(buckets, hubs, FINGERPRINT_COLUMNS)
        .filter("node <> hub")
        .select("node", "hub")
    )
    members = skew_join(
        decks,
        nodes.join(connected_components(edges), "node", "left"),
        FINGERPRINT_COLUMNS,
    ).selectExpr("participant_id", "coalesce(root, node) AS family")
    families = members.groupBy("family").agg(
        F.expr("min(participant_id) AS family_id"), F.expr("count(*) AS family_size")
    )
    return skew_join(members, families, ["family"]).drop("family")
