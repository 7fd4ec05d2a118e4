"""Month-over-month trends in archetype meta share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.functions.rates import percentage, rounded_difference
from deckmill.plans.facts import Facts
from deckmill.sources.files import materialize


def count_monthly_decks(facts: Facts) -> DataFrame:
    """Count decks per archetype (`decks`) and in total (`field`) for each month that has decks.

    An archetype has a row for every such month since its first appearance, with gaps filled with 0.
    `previous_field` is the previous calendar month's total, or null if that month had no decks. The
    output size is bounded by the number of months and rules, regardless of the number of decks.
    """
    decks = facts.decks("archetype", "tournament_month").filter(
        "tournament_month IS NOT NULL"
    )
    counts = materialize(
        decks.groupBy("tournament_month", "archetype").agg(F.expr("count(*) AS decks")),
        "months",
    )
    monthly_totals = (
        counts.selectExpr(
            "stack(2, tournament_month, decks, NULL, add_months(tournament_month, 1), NULL, decks)"
            " AS (tournament_month, own, earlier)"
        )
        .groupBy("tournament_month")
        .agg(F.expr("sum(own) AS field"), F.expr("sum(earlier) AS previous_field"))
        .filter("field IS NOT NULL")
    )
    month_spine = (
        counts.filter("archetype IS NOT NULL")
        .groupBy("archetype")
        .agg(F.expr("min(tournament_month) AS since"))
        .withColumn("until", counts.select(F.max("tournament_month")).scalar())
        .selectExpr(
            "archetype",
            "explode(sequence(since, until, INTERVAL 1 MONTH)) AS tournament_month",
        )
    )
    grid = month_spine.join(monthly_totals, "tournament_month")
    return grid.join(counts, ["tournament_month", "archetype"], "left").fillna(
        {"decks": 0}
    )


def compute_share_momentum(facts: Facts) -> DataFrame:
    """Compute each archetype's monthly meta share, month-over-month change and rank."""
    lag_expr = (
        "lag(decks, 1, 0L) OVER (PARTITION BY archetype ORDER BY tournament_month)"
    )
    shares = (
        count_monthly_decks(facts)
        .selectExpr("*", f"{lag_expr} AS previous_decks")
        .withColumn("meta_share", percentage("decks", "field"))
        .withColumn("previous_share", percentage("previous_decks", "previous_field"))
    )
    return shares.select(
        "tournament_month",
        "archetype",
        "meta_share",
        "previous_share",
        rounded_difference("meta_share", "previous_share").alias("share_change"),
        F.expr(
            "rank() OVER (PARTITION BY tournament_month ORDER BY decks DESC) AS share_rank"
        ),
    )
