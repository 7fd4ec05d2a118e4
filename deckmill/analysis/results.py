"""Reports on game results that go into more detail than the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.functions.rates import (
    DECIDED,
    mean_of_rounded,
    outcome_counts,
    percentage,
    sum_columns,
)
from deckmill.functions.text import parse_count
from deckmill.operators.joins import skew_join
from deckmill.plans.facts import ENTRY_KEYS, Facts
from deckmill.sources.files import materialize
from deckmill.sources.schemas import MATCHES, STANDINGS

QUANTILES = (25, 50, 90)


def filter_matches_by_archetype_suffix(facts: Facts, suffix: str) -> DataFrame:
    """Return the match sides where either player's archetype ends with `suffix`, ignoring case."""
    decks = facts.classified_decks().select(*ENTRY_KEYS, "archetype")
    player_decks = decks.toDF(*ENTRY_KEYS, "player_archetype")
    opponent_decks = decks.toDF("tournament_url", "opponent_name", "opponent_archetype")
    sides = facts.sides.join(player_decks, ENTRY_KEYS, "left").join(
        opponent_decks, ["tournament_url", "opponent_name"], "left"
    )
    player_has_suffix, opponent_has_suffix = (
        F.lower(column).endswith(suffix.lower())
        for column in ("player_archetype", "opponent_archetype")
    )
    return sides.filter(player_has_suffix | opponent_has_suffix).select(
        "match_id",
        "participant_id",
        "opponent_id",
        "result",
        "player_archetype",
        "opponent_archetype",
    )


def get_last_tournament_results(facts: Facts) -> DataFrame:
    """Return each archetype's match sides from the latest dated tournament where it has any."""
    decks = facts.classified_decks("tournament_date").filter(
        "tournament_date IS NOT NULL"
    )
    # Every raw match row has a current version, so listing players needs no version resolution.
    players = facts.tables[MATCHES.name].select("tournament", "p1").distinct()
    played = materialize(
        decks.join(players.toDF(*ENTRY_KEYS), ENTRY_KEYS, "left_semi"), "decks"
    )
    latest_url_expr = (
        "min(struct(-unix_date(tournament_date), tournament_url)).tournament_url"
    )
    latest_urls = played.groupBy("archetype").agg(
        F.expr(f"{latest_url_expr} AS tournament_url")
    )
    latest_decks = played.join(
        latest_urls, ["archetype", "tournament_url"], "left_semi"
    )
    return facts.sides.join(latest_decks, ENTRY_KEYS).select(
        "archetype",
        "tournament_url",
        "tournament_date",
        "player_name",
        "round",
        "opponent_name",
        "result",
    )


def compute_weighted_win_rates(facts: Facts) -> DataFrame:
    """Roll up game-weighted win rates and unweighted variant means, from variant to grand total."""
    keys = ("set_name", "archetype", "sub_archetype")
    level = "element_at(array('variant', 'archetype', 'set', 'all'), 1 + bit_count(grouping_id()))"
    records = facts.with_records(facts.classified_decks("sub_archetype", "set_name"))
    by_player = materialize(
        records.groupBy(*keys, "player_name").agg(
            *sum_columns("total_matches", "wins")
        ),
        "players",
    )
    by_variant = (
        by_player.groupBy(*keys)
        .agg(*sum_columns("total_matches", "wins"))
        .withColumn("win_rate", percentage("wins", "total_matches"))
    )
    # Union variant rows (counts and rates) with player rows (names) so one rollup covers both.
    rows = by_variant.unionByName(
        by_player.select(*keys, "player_name"), allowMissingColumns=True
    )
    totals = rows.rollup(*keys).agg(
        F.expr(f"{level} AS group_level"),
        *sum_columns("total_matches", "wins"),
        F.expr("count(DISTINCT player_name) AS players"),
        mean_of_rounded("win_rate").alias("avg_win_rate"),
    )
    return totals.selectExpr(
        "group_level",
        *keys,
        "total_matches",
        "wins",
        "players",
        "100D * wins / total_matches AS weighted_win_rate",
        "avg_win_rate",
    )


def compute_expected_win_rates(facts: Facts, min_sides: int = 10) -> DataFrame:
    """Compute each archetype's expected win rate per period, weighted by opponent meta share.

    Matchups with fewer than `min_sides` match sides default to a 50% win rate. Only the remaining
    matchups shift the expected value from 50, which avoids a cross join of all archetypes.
    """
    decks = facts.classified_decks("set_name").filter("set_name IS NOT NULL")
    shares = decks.groupBy("set_name", "archetype").agg(
        F.expr("count(*) / sum(count(*)) OVER (PARTITION BY set_name) AS share")
    )
    advantages = (
        facts.pairings("set_name")
        .groupBy("set_name", "archetype", "opponent_archetype")
        .agg(*outcome_counts())
        .filter(f"total_matches >= {min_sides}")
        .join(
            shares.toDF("set_name", "opponent_archetype", "opponent_share"),
            ["set_name", "opponent_archetype"],
        )
        .groupBy("set_name", "archetype")
        .agg(
            F.expr("sum(opponent_share * (wins / total_matches - 0.5D)) AS edge"),
            F.expr("sum(opponent_share) AS covered"),
        )
    )
    return shares.join(advantages, ["set_name", "archetype"], "left").selectExpr(
        "set_name",
        "archetype",
        "100 * share AS field_share",
        "50 + 100 * coalesce(edge, 0) AS expected_win_rate",
        "100 * coalesce(covered, 0) AS covered_share",
    )


def compute_win_rate_quantiles(facts: Facts) -> DataFrame:
    """Compute quantiles of deck win rates per archetype and period.

    Each deck plays only a few games, so win rates have low cardinality. Their histogram is as
    compact and mergeable as a sketch, and gives exact quantiles.
    """
    group_keys = ("set_name", "archetype")
    partition_clause = f"PARTITION BY {', '.join(group_keys)}"
    histogram = (
        facts.with_records(facts.classified_decks("set_name"))
        .groupBy(*group_keys, F.expr("wins / total_matches AS rate"))
        .agg(F.expr("count(*) AS decks"))
        .selectExpr(
            "*",
            f"sum(decks) OVER ({partition_clause} ORDER BY rate) AS up_to",
            f"sum(decks) OVER ({partition_clause}) AS in_group",
        )
    )
    return histogram.groupBy(*group_keys).agg(
        *sum_columns("decks"),
        *[
            F.expr(
                f"min(rate) FILTER (WHERE 100 * up_to >= {percent} * in_group) AS p{percent}"
            )
            for percent in QUANTILES
        ],
    )


def compute_matchup_intervals(facts: Facts, z: float = 1.96) -> DataFrame:
    """Compute Wilson score intervals, in percent, for each matchup's win rate in decided games.

    Both players report a game, and double counting would make the intervals too narrow. Reports
    are deduplicated to one row per game, which counts only if all its reports agree on the winner.
    """
    reports = facts.pairings("set_name").filter("archetype <> opponent_archetype")
    player = "struct(archetype, player_name)"
    opponent = "struct(opponent_archetype, opponent_name)"
    schema = "struct<archetype: string, player: string>"
    sorted_sides = (
        f"sort_array(array(cast({player} AS {schema}), cast({opponent} AS {schema})))"
    )
    first_won = "(result = 'WIN') = (archetype < opponent_archetype)"
    score = f"CASE WHEN NOT ({DECIDED}) THEN 0 WHEN {first_won} THEN 1 ELSE -1 END"
    matchups = (
        reports.groupBy(
            "set_name", "tournament_url", "round", F.expr(f"{sorted_sides} AS seats")
        )
        .agg(F.expr(f"min({score}) = 1 AS won"), F.expr(f"max({score}) = -1 AS lost"))
        .filter("won OR lost")
        .groupBy(
            "set_name",
            F.expr("seats[0].archetype AS a"),
            F.expr("seats[1].archetype AS b"),
        )
        .agg(F.expr("count(*) AS games"), F.expr("count_if(won) AS won"))
    )
    stack_expr = "stack(2, a, b, won, b, a, games - won) AS (archetype, opponent_archetype, wins)"
    centre = f"100 * (wins + {z * z / 2}D) / (games + {z * z}D)"
    margin = f"{100 * z}D * sqrt(wins / games * (games - wins) + {z * z / 4}D) / (games + {z * z}D)"
    return matchups.selectExpr("set_name", "games", stack_expr).selectExpr(
        "set_name",
        "archetype",
        "opponent_archetype",
        "games",
        "wins",
        f"greatest({centre} - {margin}, 0) AS lower_bound",
        f"least({centre} + {margin}, 100) AS upper_bound",
        "CASE WHEN lower_bound > 50 THEN 'favoured' WHEN upper_bound < 50 THEN 'unfavoured'"
        " ELSE 'undecided' END AS verdict",
    )


def top_cut_conversion(facts: Facts, places: int = 8) -> DataFrame:
    """Compare each archetype's finishes in the top `places` with the number expected by chance.

    Only includes decks with a parseable placing, in tournaments with more than `places` ranked
    players. The baseline gives every player in a tournament an equal chance of making the cut.
    """
    standings = (
        facts.tables.current(STANDINGS)
        .select("tournament_link", "name", parse_count("place").between(1, places))
        .toDF(*ENTRY_KEYS, "in_cut")
        .filter("in_cut IS NOT NULL")
    )
    baseline_rates = (
        standings.groupBy("tournament_url")
        .agg(
            F.expr("count(*) AS players"),
            F.expr("count_if(in_cut) / count(*) AS chance"),
        )
        .filter(f"players > {places}")
    )
    ranked_decks = facts.classified_decks("set_name").join(standings, ENTRY_KEYS)
    return (
        skew_join(ranked_decks, baseline_rates, ["tournament_url"])
        .groupBy("set_name", "archetype")
        .agg(
            F.expr("count(*) AS decks"),
            F.expr("count_if(in_cut) AS top_finishes"),
            F.expr("sum(chance) AS expected_finishes"),
            F.expr("count_if(in_cut) / nullif(sum(chance), 0) AS conversion"),
        )
    )
