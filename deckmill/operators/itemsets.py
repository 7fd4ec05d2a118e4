"""Frequent itemset mining for itemsets of any size.

Each itemset is mined under its least frequent item, as in parallel FP-growth (Li et al., 2008).
Frequent pairs are counted first, so a basket is projected onto only the few items that form a
frequent pair with that item (its partners). Identical projections are aggregated map-side, so a
task's input is bounded by the number of partner subsets, regardless of the number of baskets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.operators.baskets import item_counts, pair_counts
from deckmill.operators.joins import skew_join
from deckmill.session import register_pickle_by_value
from deckmill.sources.files import materialize

register_pickle_by_value(__name__)


def frequent_itemsets(baskets: DataFrame, items: str, min_support: int) -> DataFrame:
    """Return each sorted set of two or more `items` that meets `min_support`, with its `support`.

    `baskets` is read several times and should be materialized. The frequent items are collected
    into one array, so `min_support` should be a count proportional to the number of baskets.
    The array size is then at most the mean basket length divided by that proportion.
    """
    single_group = baskets.selectExpr("'' AS pool", f"{items} AS held")
    items_by_support = (
        item_counts(single_group, "pool", "held")
        .filter(f"support >= {min_support}")
        .selectExpr("sort_array(collect_list(struct(support, item))).item")
    )
    pruned = single_group.withColumn(
        "held", F.array_intersect(items_by_support.scalar(), "held")
    )
    sorted_baskets = materialize(
        pruned.filter("size(held) > 1").hint("rebalance"), "baskets"
    )
    partners = materialize(
        pair_counts(sorted_baskets, "pool", "held")
        .filter(f"support >= {min_support}")
        .groupBy(F.expr("item_a AS item"))
        .agg(F.expr("collect_list(item_b) AS partners")),
        "partners",
    )
    projections = (
        skew_join(
            sorted_baskets.selectExpr("held", "explode(held) AS item"),
            partners,
            ["item"],
        )
        .groupBy("item", F.expr("array_intersect(held, partners) AS companions"))
        .count()
    )
    itemsets = projections.groupBy("item").applyInArrow(
        lambda table: _mine_itemsets(table, min_support),
        "items array<string>, support bigint",
    )
    return itemsets.toDF(items, "support")


def _mine_itemsets(projections: pa.Table, min_support: int) -> pa.Table:
    """Mine one item's frequent itemsets by intersecting the row lists of co-occurring items."""
    companions = projections["companions"].combine_chunks()
    weights = projections["count"].to_numpy()
    encoded = companions.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = companions.value_parent_indices().to_numpy()
    incidence = np.zeros((len(encoded.dictionary), len(weights)), bool)
    incidence[codes, row_indices] = True
    names = encoded.dictionary.to_pylist()

    def extend(
        prefix: list[str], rows: np.ndarray, candidates: np.ndarray
    ) -> Iterator[dict]:
        # Use einsum because a matrix product would first copy the boolean matrix to int64.
        supports = np.einsum(
            "or,r->o", incidence[np.ix_(candidates, rows)], weights[rows]
        )
        candidates = candidates[supports >= min_support]
        supports = supports[supports >= min_support]
        for next_index, (candidate, support) in enumerate(zip(candidates, supports), 1):
            itemset = [*prefix, names[candidate]]
            yield {"items": sorted(itemset), "support": support}
            yield from extend(
                itemset, rows[incidence[candidate, rows]], candidates[next_index:]
            )

    itemsets = extend(
        [projections["item"][0].as_py()], np.arange(len(weights)), np.arange(len(names))
    )
    schema = pa.schema({"items": pa.list_(pa.string()), "support": pa.int64()})
    return pa.Table.from_pylist(list(itemsets), schema)
