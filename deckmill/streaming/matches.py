"""Update the live tables from micro-batches of match rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.functions.rates import outcome_counts, results_agree
from deckmill.operators.joins import skew_join
from deckmill.operators.versions import latest
from deckmill.plans.facts import ENTRY_KEYS, join_with_decks
from deckmill.plans.marts import UNKNOWN_OPPONENT
from deckmill.sources.schemas import LOAD_ORDER, MATCHES
from deckmill.sources.store import PARTITION, Transaction
from deckmill.streaming.state import StateTable, add_counts

CURRENT_SIDES = "live/match_sides"
MATCHUP_MATRIX = "live/matchup_matrix"
CONFLICT_ALERTS = "live/result_conflicts"

# Two reports of a game are compared only if they were loaded at most this many days apart.
PAIRING_WINDOW_DAYS = 7

_SIDES_STATE = StateTable(CURRENT_SIDES, "tournament", "p1")
_COUNTED_SIDES_STATE = StateTable("state/matrix_sides", *ENTRY_KEYS)
_REPORTS_STATE = StateTable("state/game_reports", "tournament", "player_a")
_ALERTS_STATE = StateTable(CONFLICT_ALERTS, "tournament", "player_a")
_MATRIX_KEYS = ["set_name", "p1_archetype", "p2_archetype"]
_GAME_KEYS = ["tournament", "round", "player_a", "player_b"]


def upsert_sides(change: Transaction, batch: DataFrame) -> None:
    """Upsert each match side's latest version, with its version count and first load time."""
    keys = MATCHES.keys

    def merge_versions(rows: DataFrame) -> DataFrame:
        merged = rows.groupBy(F.hash(*keys), *keys, PARTITION).agg(
            F.expr("max(struct(load_id, row_id, p2, result)) AS newest"),
            F.expr("sum(versions) AS versions"),
            F.expr("min(first_loaded_at) AS first_loaded_at"),
        )
        return merged.select(
            *keys, "newest.*", "versions", "first_loaded_at", PARTITION
        )

    incoming = batch.selectExpr(
        *MATCHES.fields, *LOAD_ORDER, "1L AS versions", "loaded_at AS first_loaded_at"
    )
    _SIDES_STATE.add(change, incoming, merge_versions)


def update_matrix(change: Transaction, batch: DataFrame, decks: DataFrame) -> None:
    """Add incoming match sides to the matchup matrix and retract the versions they supersede.

    `decks` holds the classified decks with their `set_name`. Each counted side is stored with its
    matrix keys, so a correction retracts it from the cell it was originally counted in.
    """
    sides = latest(batch, MATCHES.keys, LOAD_ORDER).withColumnsRenamed(
        {"tournament": "tournament_url", "p1": "player_name", "p2": "opponent_name"}
    )
    tournament_urls = batch.selectExpr("tournament AS tournament_url").distinct()
    decks = skew_join(decks, tournament_urls, ["tournament_url"], "left_semi")
    keys = [*ENTRY_KEYS, "round"]
    classified_sides = join_with_decks(sides, decks, decks).selectExpr(
        *keys,
        *LOAD_ORDER,
        "set_name",
        "archetype AS p1_archetype",
        f"coalesce(opponent_archetype, '{UNKNOWN_OPPONENT}') AS p2_archetype",
        "result",
    )
    changelog = _COUNTED_SIDES_STATE.supersede(
        change, keys, LOAD_ORDER, classified_sides
    )
    deltas = changelog.groupBy(*_MATRIX_KEYS).agg(*outcome_counts(weight="sign"))
    add_counts(change, MATCHUP_MATRIX, _MATRIX_KEYS, deltas, present_if="total_matches")


def raise_conflicts(change: Transaction, batch: DataFrame) -> None:
    """Append an alert for each conflicting pair that includes a report from this batch."""
    incoming = batch.filter("p1 <> p2").selectExpr(
        "tournament",
        "round",
        "least(p1, p2) AS player_a",
        "greatest(p1, p2) AS player_b",
        "p1 < p2 AS by_a",
        "row_id",
        "loaded_at",
        "result",
    )
    existing, _ = _REPORTS_STATE.add(change, incoming)
    prior_reports = skew_join(
        existing, incoming.select(*_GAME_KEYS).distinct(), _GAME_KEYS, "left_semi"
    )
    reports = incoming.selectExpr("*", "true AS is_new").unionByName(
        prior_reports.selectExpr(*incoming.columns, "false AS is_new")
    )
    _ALERTS_STATE.add(
        change, change.materialize(_find_conflicts(change, reports), "alerts")
    )


def _find_conflicts(change: Transaction, reports: DataFrame) -> DataFrame:
    """Return the conflicting report pairs that include at least one new report.

    An aggregation first filters out games whose reports all agree. For the rest, the join key
    includes the week, the result kind and `is_new`. However often a game is reloaded, the join
    therefore never matches reports that agree, were loaded far apart or were already paired.
    """
    result_kinds = ("WIN", "LOSS", "TIE", "other")
    candidates = reports.selectExpr(
        "*",
        f"if(result IN {result_kinds[:3]}, result, 'other') AS kind",
        f"floor(unix_date(date(loaded_at)) / {PAIRING_WINDOW_DAYS}) AS week",
    )
    score_a_expr = "decode(kind, 'WIN', 1, 'TIE', 0, 'LOSS', -1) * if(by_a, 1, -1)"
    conflict_expr = (
        f"min({score_a_expr}) < max({score_a_expr}) OR bool_or(kind = 'other')"
    )
    disputed_games = (
        candidates.groupBy(*_GAME_KEYS)
        .agg(F.expr(f"min(by_a) < max(by_a) AND ({conflict_expr}) AS disputed"))
        .filter("disputed")
    )
    candidates = change.materialize(
        skew_join(candidates, disputed_games, _GAME_KEYS, "left_semi"), "claims"
    )

    def alias_report_columns(suffix: str) -> list[str]:
        return [
            f"{column} AS {column}_{suffix}"
            for column in ("row_id", "loaded_at", "result")
        ]

    reports_b = candidates.filter("NOT by_a").selectExpr(
        *_GAME_KEYS, "week", "kind", "is_new", *alias_report_columns("b")
    )
    exploded_reports_a = (
        candidates.filter("by_a")
        .selectExpr(
            *_GAME_KEYS,
            *alias_report_columns("a"),
            "explode(sequence(week - 1, week + 1)) AS week",
            f"explode(array{result_kinds}) AS kind",
            "explode(if(is_new, array(true, false), array(true))) AS is_new",
        )
        .filter(~results_agree("result_a", "kind"))
    )
    return (
        exploded_reports_a.join(reports_b, [*_GAME_KEYS, "week", "kind", "is_new"])
        .filter(
            f"abs(loaded_at_a - loaded_at_b) <= INTERVAL {PAIRING_WINDOW_DAYS} DAYS"
        )
        .select("row_id_a", "row_id_b", *_GAME_KEYS, "result_a", "result_b")
    )
