"""Bradley-Terry ratings: a beats b with probability rating(a) / (rating(a) + rating(b)).

As a prior, every competitor gets one win and one loss against a virtual opponent with rating 1.
This fixes the scale and keeps the ratings of undefeated competitors finite.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.functions.rates import DECIDED
from deckmill.plans.facts import Facts
from deckmill.session import register_pickle_by_value
from deckmill.sources.files import Scratch, materialize

# Five buckets yield fifteen blocks. More are used if a bucket or block would not fit in one task.
MIN_BUCKETS = 5
PLAYERS_PER_BUCKET = 1 << 21
GAMES_PER_BLOCK = 1 << 23
ROWS_PER_BLOCK = 64

register_pickle_by_value(__name__)


def _winner_and_loser(player_col: str, opponent_col: str) -> list[str]:
    return [
        f"if(result = 'WIN', {player_col}, {opponent_col}) AS winner",
        f"if(result = 'WIN', {opponent_col}, {player_col}) AS loser",
    ]


def fit_archetype_strengths(facts: Facts) -> DataFrame:
    """Estimate the Bradley-Terry strength of each archetype in each period.

    Games are aggregated to one count per pair of archetypes. The number of rules bounds the size
    of this matrix, so each period is solved in a single task.
    """
    contests = (
        facts.pairings("set_name")
        .where(
            f"{DECIDED} AND set_name IS NOT NULL AND archetype <> opponent_archetype"
        )
        .selectExpr("set_name", *_winner_and_loser("archetype", "opponent_archetype"))
        .groupBy("set_name", "winner", "loser")
        .agg(F.expr("count(*) AS contests"))
    )
    return contests.groupBy("set_name").applyInPandas(
        _fit_period_strengths,
        "set_name string, archetype string, contests bigint, contests_won bigint, strength double",
    )


def _fit_period_strengths(contests: pd.DataFrame) -> pd.DataFrame:
    archetypes, indices = np.unique(
        contests[["winner", "loser"]].to_numpy(), return_inverse=True
    )
    wins = np.zeros((len(archetypes), len(archetypes)), np.int64)
    wins[tuple(indices.reshape(-1, 2).T)] = contests["contests"]
    return pd.DataFrame(
        {
            "set_name": contests["set_name"].iloc[0],
            "archetype": archetypes,
            "contests": (wins + wins.T).sum(axis=1),
            "contests_won": wins.sum(axis=1),
            "strength": fit_bradley_terry(wins),
        }
    )


def fit_bradley_terry(wins: np.ndarray) -> np.ndarray:
    """Fit strengths by Newton's method in log space. `wins[i, j]` counts wins of i over j."""
    game_counts = wins + wins.T
    log_strength = np.zeros(len(wins))
    for _ in range(500):
        win_prob = 1 / (1 + np.exp(log_strength[None, :] - log_strength[:, None]))
        prior_prob = 1 / (1 + np.exp(-log_strength))
        gradient = (
            (wins * win_prob.T - wins.T * win_prob).sum(axis=1) + 1 - 2 * prior_prob
        )
        variance = game_counts * win_prob * win_prob.T
        neg_hessian = (
            np.diag(variance.sum(axis=1) + 2 * prior_prob * (1 - prior_prob)) - variance
        )
        step = np.linalg.solve(neg_hessian, gradient)
        step_norm = np.abs(step).max()
        log_strength += step / max(1.0, step_norm)
        if step_norm < 1e-12:
            break
    return np.exp(log_strength)


def fit_player_ratings(facts: Facts, num_iterations: int = 20) -> DataFrame:
    """Fit ratings with a fixed number of minorize-maximize iterations (Hunter, 2004).

    Ratings start at 1. Players are hashed into buckets (`pool`) and indexed within them (`seat`).
    The games between two buckets form a block, and the blocks are shuffled once and cached. Each
    iteration shuffles only arrays with one value per player: a bucket's ratings are sent to its
    blocks, which return partial sums.
    """
    distinct_games = (
        facts.sides.where(f"{DECIDED} AND opponent_name NOT IN ('', player_name)")
        .selectExpr(
            "tournament_url",
            "round",
            *_winner_and_loser("player_name", "opponent_name"),
        )
        .distinct()
    )
    with Scratch(distinct_games.sparkSession, "ratings") as scratch:
        games = scratch.hold(distinct_games.select("winner", "loser"))
        player_stats = scratch.hold(
            games.selectExpr("stack(2, winner, 1, loser, 0) AS (player_name, won)")
            .groupBy("player_name")
            .agg(F.expr("count(*) AS games"), F.expr("sum(won) AS wins"))
        )
        num_buckets = max(
            MIN_BUCKETS,
            math.ceil(player_stats.count() / PLAYERS_PER_BUCKET),
            math.ceil(math.sqrt(2 * games.count() / GAMES_PER_BLOCK)),
        )
        bucketed = player_stats.selectExpr(
            "*", f"int(pmod(xxhash64(player_name), {num_buckets})) AS pool"
        )
        index_expr = (
            "row_number() OVER (PARTITION BY pool ORDER BY player_name) - 1 AS seat"
        )
        players = scratch.hold(bucketed.selectExpr("*", index_expr))
        buckets = scratch.hold(
            players.groupBy("pool")
            .agg(F.expr("sort_array(collect_list(struct(seat, wins))).wins AS wins"))
            .selectExpr("*", "array_repeat(1D, size(wins)) AS ratings")
        )
        blocks = _build_game_blocks(games, players, num_buckets).persist()
        try:
            for _ in range(num_iterations if blocks.count() else 0):
                buckets = scratch.hold(_update_ratings(buckets, blocks, num_buckets))
        finally:
            blocks.unpersist()
        ratings = buckets.selectExpr("pool", "posexplode(ratings) AS (seat, rating)")
        rated_players = players.join(ratings.hint("merge"), ["pool", "seat"])
        return materialize(
            rated_players.select("player_name", "games", "wins", "rating"), "ratings"
        )


def _block_id_expr(bucket_a: str, bucket_b: str, num_buckets: int) -> str:
    return f"least({bucket_a}, {bucket_b}) * {num_buckets} + greatest({bucket_a}, {bucket_b}) AS block"


def _build_game_blocks(
    games: DataFrame, players: DataFrame, num_buckets: int
) -> DataFrame:
    """Pack each block's games into a few rows of player indices in its `low` and `high` buckets."""
    for role in ("winner", "loser"):
        positions = players.selectExpr(
            f"player_name AS {role}", f"struct(pool, seat) AS {role}_at"
        )
        games = games.join(positions.hint("shuffle_hash"), role)
    indexed_games = games.selectExpr(
        _block_id_expr("winner_at.pool", "loser_at.pool", num_buckets),
        "least(winner_at, loser_at).seat AS low",
        "greatest(winner_at, loser_at).seat AS high",
    )
    return (
        indexed_games.groupBy(
            "block", F.expr(f"pmod(hash(low, high), {ROWS_PER_BLOCK})")
        )
        .agg(F.expr("collect_list(struct(low, high)) AS games"))
        .selectExpr("block", "games.low AS low", "games.high AS high")
        .repartition(num_buckets * (num_buckets + 1) // 2, "block")
    )


def _update_ratings(pools: DataFrame, blocks: DataFrame, num_buckets: int) -> DataFrame:
    bucket_pairs = pools.selectExpr(
        "*", f"explode(sequence(0, {num_buckets - 1})) AS other"
    )
    block_ratings = bucket_pairs.selectExpr(
        _block_id_expr("pool", "other", num_buckets), "pool", "ratings"
    )
    partial_sums = (
        blocks.groupBy("block")
        .cogroup(block_ratings.groupBy("block"))
        .applyInArrow(_sum_block, "pool int, sums array<double>")
        .groupBy("pool")
        .agg(F.expr("collect_list(sums) AS parts"))
    )
    sum_expr = "aggregate(parts, 0D, (total, part) -> total + part[seat])"
    update_expr = f"transform(ratings, (own, seat) -> (wins[seat] + 1) / (2 / (own + 1) + {sum_expr}))"
    joined = pools.join(partial_sums.hint("merge"), "pool")
    return joined.selectExpr("pool", "wins", f"{update_expr} AS ratings")


def _sum_block(games: pa.Table, pools: pa.Table) -> pa.Table:
    """Sum 1 / (rating + opponent rating) over a block's games for each player in its bucket(s)."""
    pools = pools.sort_by("pool")
    ratings = [row.values.to_numpy() for row in pools["ratings"]]
    totals = [np.zeros(len(bucket_ratings)) for bucket_ratings in ratings]
    for row in zip(games["low"], games["high"]):
        low, high = (indices.values.to_numpy() for indices in row)
        weights = 1 / (ratings[0][low] + ratings[-1][high])
        np.add.at(totals[0], low, weights)
        np.add.at(totals[-1], high, weights)
    return pa.table(
        {"pool": pools["pool"], "sums": pa.array(totals, pa.list_(pa.float64()))}
    )
