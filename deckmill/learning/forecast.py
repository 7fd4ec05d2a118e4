"""Forecasts each archetype's metagame share using exponential smoothing.

The input has one row per month and archetype, so the cost is independent of the number of decks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.operators.ranking import top_per_group

# Candidate weights for the previous smoothed level. 0 repeats the last month (naive forecast).
DECAY_FACTORS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5)


def forecast_shares(monthly_counts: DataFrame) -> DataFrame:
    """Forecast shares from each month to the next month with decks, and one month past the last.

    Each forecast uses the decay factor with the lowest cumulative absolute error as of its origin
    month, which avoids leaking future data. All archetypes use the same factor, so their shares
    sum to at most 100. `actual_share` is null for the month after the last observed one.
    """
    archetype_window = "(PARTITION BY archetype ORDER BY tournament_month)"
    shares = monthly_counts.selectExpr("*", "100D * decks / field AS share")
    histories = shares.selectExpr(
        "*",
        f"collect_list(share) OVER {archetype_window} AS history",
        f"lead(tournament_month) OVER {archetype_window} AS next_month",
        f"lead(share) OVER {archetype_window} AS actual_share",
    )
    decay_literals = ", ".join(f"{decay}D" for decay in DECAY_FACTORS)
    prior_shares = "slice(history, 1, size(history) - 1)"
    smoothed = f"aggregate({prior_shares}, 0D, (level, seen) -> memory * level + (1 - memory) * seen)"
    cumulative_error = "sum(abs(share - expected)) OVER (PARTITION BY memory ORDER BY tournament_month)"
    candidates = (
        histories.selectExpr("*", f"explode(array({decay_literals})) AS memory")
        .withColumn("expected", F.expr(smoothed))
        .withColumn("error_so_far", F.expr(f"round({cumulative_error}, 6)"))
    )
    best = top_per_group(
        candidates, ["tournament_month", "archetype"], ["error_so_far", "memory"], 1
    )
    return best.selectExpr(
        "coalesce(next_month, add_months(tournament_month, 1)) AS tournament_month",
        "archetype",
        "actual_share",
        "memory * expected + (1 - memory) * share AS forecast_share",
    )
