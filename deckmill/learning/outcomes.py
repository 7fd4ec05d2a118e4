"""Predict game outcomes from historical player, archetype and matchup results.

Each factor is target-encoded as smoothed log odds of winning and weighted by logistic regression.
All features change sign when the players are swapped and there is no intercept, so the two
players' win probabilities sum to one.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.functions.rates import DECIDED
from deckmill.operators.joins import skew_join
from deckmill.plans.facts import ENTRY_KEYS, Facts
from deckmill.sources.files import materialize

# Per-factor pseudocount, added to both wins and losses to shrink small samples towards even odds.
PRIOR_WINS = {"player": 20, "archetype": 100, "matchup": 50}
FOLDS = 5

# The (player, opponent) SQL expressions for each factor.
_FACTOR_COLUMNS = {
    "player": ("player_name", "opponent_name"),
    "archetype": ("archetype", "opponent_archetype"),
    "matchup": (
        "concat(length(archetype), ':', archetype, ':', opponent_archetype)",
        "concat(length(opponent_archetype), ':', opponent_archetype, ':', archetype)",
    ),
}


def get_decided_games(facts: Facts) -> DataFrame:
    """Return dated wins and losses between two classified decks, one row per side."""
    sides = facts.pairings("tournament_date").filter(
        f"{DECIDED} AND tournament_date IS NOT NULL AND opponent_archetype IS NOT NULL"
    )
    return sides.selectExpr(
        *ENTRY_KEYS,
        "round",
        "opponent_name",
        "archetype",
        "opponent_archetype",
        "tournament_date",
        "result = 'WIN' AS won",
    )


def _with_factor_differences(
    games: DataFrame, lookup: DataFrame, value_expr: str
) -> DataFrame:
    """Add the player's `value_expr` minus the opponent's per factor. Unseen subjects count as 0."""
    for factor, subjects in _FACTOR_COLUMNS.items():
        factor_lookup = lookup.filter(f"factor = '{factor}'").drop("factor")
        games = games.withColumn(f"{factor}_gap", F.lit(0.0))
        for sign, subject in zip("+-", subjects):
            columns = [column for column in games.columns if column != f"{factor}_gap"]
            games = skew_join(
                games.selectExpr("*", f"{subject} AS subject"),
                factor_lookup,
                ["subject"],
                "left",
            ).selectExpr(
                *columns,
                f"{factor}_gap {sign} coalesce({value_expr}, 0) AS {factor}_gap",
            )
    return games


def train(games: DataFrame) -> DataFrame:
    """Fit an additive log-odds `effect` for each `factor` and `subject`.

    The regression uses out-of-fold log odds, with folds grouped by tournament. This prevents
    target leakage: a game's outcome would otherwise contribute to its own features.
    """
    games = games.withColumn(
        "fold", F.expr(f"int(pmod(xxhash64(tournament_url), {FOLDS}))")
    )
    stack_rows = [
        f"'{factor}', {PRIOR_WINS[factor]}, {subject}, {won}"
        for factor, subjects in _FACTOR_COLUMNS.items()
        for subject, won in zip(subjects, ("won", "NOT won"))
    ]

    def log_odds_expr(condition: str) -> str:
        return f"ln((count_if(won AND {condition}) + prior) / (count_if(NOT won AND {condition}) + prior))"

    encodings = materialize(
        games.selectExpr(
            "fold",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (factor, prior, subject, won)",
        )
        .groupBy("factor", "prior", "subject")
        .agg(
            F.expr(f"{log_odds_expr('true')} AS overall"),
            F.array(
                *[F.expr(log_odds_expr(f"fold <> {fold}")) for fold in range(FOLDS)]
            ).alias("apart"),
        )
        .drop("prior"),
        "evidence",
    )
    weights = dict.fromkeys(_FACTOR_COLUMNS, 0.0)
    if not games.isEmpty():
        examples = _with_factor_differences(games, encodings, "apart[fold]").select(
            array_to_vector(
                F.array(*[f"{factor}_gap" for factor in _FACTOR_COLUMNS])
            ).alias("features"),
            F.expr("double(won) AS label"),
        )
        regression = LogisticRegression(
            fitIntercept=False, regParam=0.01, maxIter=20, tol=1e-4
        )
        model = regression.fit(materialize(examples, "examples"))
        weights = dict(zip(_FACTOR_COLUMNS, model.coefficients.tolist()))
    weight_cases = " ".join(
        f"WHEN '{factor}' THEN {value}D" for factor, value in weights.items()
    )
    return encodings.selectExpr(
        "factor", "subject", f"overall * CASE factor {weight_cases} END AS effect"
    )


def predict(model: DataFrame, games: DataFrame) -> DataFrame:
    """Add the player's `win_probability`, strictly between 0 and 1."""
    logit_expr = " + ".join(f"{factor}_gap" for factor in _FACTOR_COLUMNS)
    prob_expr = (
        f"1 / (1 + exp(-greatest(-20, least(20, {logit_expr})))) AS win_probability"
    )
    return _with_factor_differences(games, model, "effect").selectExpr(
        *games.columns, prob_expr
    )


def log_loss(predictions: DataFrame) -> DataFrame:
    """Return one row with the side count and mean log loss. A 50/50 baseline scores 0.693."""
    return predictions.selectExpr(
        "count(*) AS sides",
        "-avg(ln(if(won, win_probability, 1 - win_probability))) AS log_loss",
    )
