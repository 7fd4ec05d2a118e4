"""Similarity search and clustering of unclassified decks, to help maintain the archetype rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.operators.baskets import FINGERPRINT_COLUMNS, array_fingerprint
from deckmill.operators.joins import skew_join
from deckmill.operators.neighbours import PROBES, item_mask, nearest_sets
from deckmill.operators.ranking import top_per_group
from deckmill.plans.facts import ENTRY_KEYS, Facts
from deckmill.sources.files import materialize

GROUPS_PER_CLUSTER = 5
# Card names are hashed into this many features, which bounds the size of the centroids.
NUM_HASH_FEATURES = 1 << 12
# K-means converges once no centroid moves farther than this. One differing card is a distance of 1.
CENTROID_TOLERANCE = 0.05


def find_nearest_classified(facts: Facts, min_similarity: float = 0.5) -> DataFrame:
    """Find a classified neighbour with at least `min_similarity`, if any, per unclassified deck.

    Both queries and targets are deduplicated by their card names before the search.
    """
    decks = materialize(
        facts.decklists("participant_id", "archetype").select(
            "deck_id",
            "participant_id",
            "archetype",
            "cards",
            *array_fingerprint("cards"),
        ),
        "decklists",
    )
    canonical_ids = decks.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.expr("min(deck_id) AS deck_id")
    )
    deduplicated = decks.join(canonical_ids, "deck_id", "left_semi")
    renamed = deduplicated.withColumnsRenamed({"deck_id": "id", "cards": "items"})
    card_sets = materialize(renamed.select("*", item_mask()), "lists")
    queries = card_sets.filter("archetype IS NULL")
    targets = card_sets.filter("archetype IS NOT NULL")
    # Recall is measured per deck, so probe each card set once for every sampled deck that uses it.
    sample = (
        decks.filter("archetype IS NULL")
        .orderBy(F.xxhash64("deck_id"), "deck_id")
        .limit(PROBES)
    )
    probes = queries.join(
        sample.select(*FINGERPRINT_COLUMNS), list(FINGERPRINT_COLUMNS)
    )
    neighbours = skew_join(
        nearest_sets(queries, targets, min_similarity, probes=probes),
        targets.selectExpr(
            "id AS target", "participant_id AS neighbour_id", "archetype"
        ),
        ["target"],
    ).join(queries.selectExpr("id AS query", *FINGERPRINT_COLUMNS), "query")
    unclassified = decks.filter("archetype IS NULL").select(
        "participant_id", *FINGERPRINT_COLUMNS
    )
    return skew_join(unclassified, neighbours, FINGERPRINT_COLUMNS).select(
        "participant_id", "neighbour_id", "archetype", "similarity"
    )


def assign_clusters(facts: Facts, num_clusters: int = 8, seed: int = 1) -> DataFrame:
    """Return unclassified decks with their `cards` and a `cluster_no` from k-means on card names.

    K-means is sensitive to initialization when k is small, so this fits several times as many
    groups as requested and merges them down to `num_clusters`.
    """
    unclassified = facts.decklists("archetype").filter("archetype IS NULL")
    decks = materialize(unclassified.select(*ENTRY_KEYS, "cards"), "decklists")
    if decks.isEmpty():
        return decks.withColumn("cluster_no", F.lit(0))
    hashing_tf = HashingTF(
        inputCol="cards",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    vectors = hashing_tf.transform(decks)
    # The block solver fails when initialization finds fewer than k distinct centroids.
    num_groups = GROUPS_PER_CLUSTER * num_clusters
    k_means = KMeans(
        k=num_groups, seed=seed, tol=CENTROID_TOLERANCE, maxIter=2**31 - 1, solver="row"
    )
    model = k_means.fit(vectors)
    centroids = np.array(model.clusterCenters())
    cluster_ids = merge_groups(
        centroids, model.summary.clusterSizes[: len(centroids)], num_clusters
    )
    cluster_expr = (
        f"array({', '.join(map(str, cluster_ids))})[prediction] AS cluster_no"
    )
    return model.transform(vectors).selectExpr(*decks.columns, cluster_expr)


def merge_groups(
    centroids: np.ndarray, sizes: Sequence[int], num_clusters: int
) -> list[int]:
    """Return each group's cluster ID from agglomerative clustering with Ward linkage."""
    groups = {
        (i,): (max(size, 1), centroid)
        for i, (size, centroid) in enumerate(zip(sizes, centroids))
    }

    @cache
    def merge_cost(pair: tuple) -> float:
        (size_a, centroid_a), (size_b, centroid_b) = map(groups.get, pair)
        return (
            size_a * size_b / (size_a + size_b) * ((centroid_a - centroid_b) ** 2).sum()
        )

    while len(groups) > num_clusters:
        pair = min(combinations(groups, 2), key=merge_cost)
        weights, means = zip(*map(groups.pop, pair))
        groups[pair[0] + pair[1]] = (
            sum(weights),
            np.average(means, axis=0, weights=weights),
        )
    group_to_cluster = {
        group: cluster for cluster, members in enumerate(groups) for group in members
    }
    return [group_to_cluster[group] for group in range(len(centroids))]


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Compute the `share` of each cluster's `decks` that contain each card."""
    sizes = clustered.groupBy("cluster_no").agg(F.expr("count(*) AS decks"))
    deck_cards = clustered.selectExpr("cluster_no", "explode(cards) AS card_name")
    return skew_join(
        deck_cards.groupBy("cluster_no", "card_name").count(), sizes, ["cluster_no"]
    ).selectExpr("cluster_no", "decks", "card_name", "count / decks AS share")


def compute_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each deck's squared distance to its centroid, joining only the cards it contains."""
    squared_norms = centroids.groupBy("cluster_no").agg(
        F.expr("sum(share * share) AS squared_length")
    )
    deck_cards = clustered.selectExpr(
        *ENTRY_KEYS, "cluster_no", "explode(cards) AS card_name"
    )
    offsets = (
        skew_join(deck_cards, centroids, ["cluster_no", "card_name"])
        .groupBy(*ENTRY_KEYS, "cluster_no")
        .agg(F.expr("sum(1 - 2 * share) AS offset"))
    )
    return skew_join(offsets, squared_norms, ["cluster_no"]).selectExpr(
        *ENTRY_KEYS,
        "cluster_no",
        "greatest(squared_length + offset, 0) AS squared_distance",
    )


def find_rule_candidates(centroids: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each cluster's size and the `top_k` cards most overrepresented in it."""
    total_decks = (
        centroids.select("cluster_no", "decks")
        .distinct()
        .select(F.sum("decks"))
        .scalar()
    )
    decks_with_card = F.expr("sum(share * decks) OVER (PARTITION BY card_name)")
    shares = centroids.withColumn("overall_share", decks_with_card / total_decks)
    order_by = [F.expr("overall_share - share"), F.desc("share"), "card_name"]
    return top_per_group(shares, ["cluster_no"], order_by, top_k, rank="card_rank")
