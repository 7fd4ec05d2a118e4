"""Rule-based basket classification, where each rule requires a set of items.

`items` has one row per basket and item, with duplicates allowed. `rules` has a non-empty array
column `required` and may have other columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_rules(
    items: DataFrame, rules: DataFrame, basket: str, item: str
) -> DataFrame:
    """Return one row per basket and rule where the basket contains all required items.

    Items that no rule references are filtered out at the scan. Only one small set per basket is
    shuffled, and its size is bounded by the rules regardless of basket length.
    """
    required_items = rules.selectExpr(f"explode(required) AS {item}")
    basket_items = (
        items.join(required_items, item, "left_semi")
        .groupBy(basket)
        .agg(F.expr(f"collect_set({item}) AS _held"))
    )
    return (
        basket_items.selectExpr("*", "explode(_held) AS _first")
        .join(rules.selectExpr("*", "required[0] AS _first"), "_first")
        .filter("size(array_except(required, _held)) = 0")
        .drop("_first", "_held")
    )


def select_best_rule(
    matches: DataFrame, basket: str, rank: str, labels: Sequence[str]
) -> DataFrame:
    """Return the `labels` of each basket's best rule: most required items, then lowest `rank`."""
    sort_key = (
        f"struct(-size(required) AS _breadth, {rank} AS _rank, {', '.join(labels)})"
    )
    best_matches = matches.groupBy(basket).agg(F.expr(f"min({sort_key}) AS _best"))
    return best_matches.selectExpr(basket, *[f"_best.{label}" for label in labels])
