"""Coverage and change impact reports for the archetype rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.plans.facts import RULE_COLUMNS, Facts, classify, match_archetype_rules


def compute_rule_coverage(facts: Facts) -> DataFrame:
    """Count the decks each rule matches, classifies, and classifies only by a rank tiebreak."""
    rules = facts.tables["archetype_rules"]
    tie_window = "(PARTITION BY deck_id, size(required))"
    rule_matches = match_archetype_rules(facts.card_lines, rules).selectExpr(
        "deck_id",
        "meta_rank",
        "row_number() OVER (PARTITION BY deck_id ORDER BY -size(required), meta_rank) = 1 AS won",
        f"min(archetype) OVER {tie_window} <> max(archetype) OVER {tie_window} AS contested",
    )
    counts = (
        rule_matches.join(facts.decks(), "deck_id", "left_semi")
        .groupBy("meta_rank")
        .agg(
            F.expr("count(*) AS fitting"),
            F.expr("count_if(won) AS won"),
            F.expr("count_if(won AND contested) AS contested"),
        )
    )
    return rules.join(counts, "meta_rank", "left").selectExpr(
        "meta_rank",
        *RULE_COLUMNS,
        *[
            f"coalesce({column}, 0) AS decks_{column}"
            for column in ("fitting", "won", "contested")
        ],
        "CASE WHEN won > 0 THEN 'used' WHEN fitting > 0 THEN 'shadowed' ELSE 'dead' END AS status",
    )


def count_reclassified_decks(facts: Facts, new_rules: DataFrame) -> DataFrame:
    """Count decks per combination of current and proposed archetype. Null means unclassified."""
    old_cols, new_cols = (
        [f"{prefix}_{name}" for name in RULE_COLUMNS] for prefix in ("old", "new")
    )
    current = (
        facts.decks(*RULE_COLUMNS)
        .select("deck_id", *RULE_COLUMNS)
        .toDF("deck_id", *old_cols)
    )
    proposed = classify(facts.card_lines, new_rules).toDF("deck_id", *new_cols)
    changed = " OR ".join(
        f"{old} IS DISTINCT FROM {new}" for old, new in zip(old_cols, new_cols)
    )
    return (
        current.join(proposed, "deck_id", "left")
        .groupBy(*old_cols, *new_cols)
        .agg(F.expr("count(*) AS decks"), F.expr(f"{changed} AS changed"))
    )
