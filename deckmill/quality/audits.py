"""Data quality audits that return details of violations rather than just counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.functions.rates import results_agree
from deckmill.functions.text import CREATURE, parse_win_loss_record
from deckmill.operators.joins import skew_join
from deckmill.quality.checks import Models
from deckmill.quality.suites import participant_fk_check, tournament_fk_check
from deckmill.sources.schemas import MATCHES, STANDINGS

_CODELESS_KIND_FILTER = "card_kind IN ('trainer', 'energy')"


def find_card_identity_violations(
    deck_composition: DataFrame, cards: DataFrame
) -> DataFrame:
    """Find creatures with no printing code, and trainer or energy cards with a code or multiple IDs."""
    violation_expr = f"""CASE
        WHEN card_kind = '{CREATURE}' AND card_code IS NULL THEN 'creature_without_code'
        WHEN {_CODELESS_KIND_FILTER} AND card_code IS NOT NULL THEN 'code_on_other_kind'
    END"""
    code_violations = (
        deck_composition.selectExpr(
            f"{violation_expr} AS check_name", "card_name", "card_kind"
        )
        .filter("check_name IS NOT NULL")
        .groupBy("check_name", "card_name", "card_kind")
        .agg(F.expr("count(*) AS violations"))
    )
    id_violations = (
        cards.filter(_CODELESS_KIND_FILTER)
        .groupBy(F.expr("'several_ids' AS check_name"), "card_name", "card_kind")
        .agg(F.expr("count(DISTINCT card_id) AS violations"))
        .filter("violations > 1")
    )
    return code_violations.union(id_violations)


def find_orphans(models: Models) -> DataFrame:
    """Return each orphaned foreign key with the tournament and player it was derived from."""
    fk_checks = (
        (participant_fk_check("fct_matches"), "player_name"),
        (tournament_fk_check("fct_matches"), "string(NULL)"),
        (tournament_fk_check("dim_participants"), "string(NULL)"),
    )
    orphan_dfs = []
    for check, player_expr in fk_checks:
        source = F.expr(
            f"min(struct(tournament_url, {player_expr} AS player_name)) AS source"
        )
        orphan_dfs.append(
            check.groups(models, source)
            .filter("offends")
            .selectExpr(
                f"'{check.model}' AS model_name",
                f"'{check.column}' AS column_name",
                f"{check.column} AS missing_id",
                "source.*",
                "_rows AS orphan_rows",
            )
        )
    return reduce(DataFrame.union, orphan_dfs)


def find_duplicate_match_keys(raw_matches: DataFrame) -> DataFrame:
    """Find duplicate raw match keys. `ambiguous` flags conflicting rows in a key's latest load.

    Aggregates by version and then by key, so no stage collects all rows for a key. Between the
    two, a count by key hash cheaply filters out the many keys that occur only once.
    """
    keys = list(MATCHES.keys)
    hashed = raw_matches.withColumn("key_hash", F.xxhash64(*keys))
    duplicate_hashes = hashed.groupBy("key_hash").count().filter("count > 1")
    by_version = hashed.groupBy("key_hash", *keys, "load_id", "p2", "result")
    versions = skew_join(
        by_version.agg(F.expr("count(*) AS copies")),
        duplicate_hashes,
        ["key_hash"],
        "left_semi",
    )
    by_load_or_variant = versions.groupingSets(
        [[*keys, "load_id"], [*keys, "p2", "result"]], *keys, "load_id", "p2", "result"
    ).agg(
        F.expr("grouping(load_id) = 0 AS is_load"),
        F.expr("sum(copies) AS copies"),
        F.expr("count(*) > 1 AS mixed"),
    )
    return (
        by_load_or_variant.groupBy(*keys)
        .agg(
            F.expr("sum(copies) FILTER (WHERE is_load) AS raw_rows"),
            F.expr("count_if(is_load) AS loads"),
            F.expr("count_if(NOT is_load) AS variants"),
            F.expr("max(load_id) <=> max(load_id) FILTER (WHERE mixed) AS ambiguous"),
        )
        .filter("raw_rows > 1")
    )


def find_unconfirmed_sides(current_matches: DataFrame) -> DataFrame:
    """Find current match sides where the opponent's row for that game is missing or conflicts."""
    sides = current_matches.select(*MATCHES.fields)
    opponent_sides = sides.selectExpr(
        "tournament",
        "round",
        "p1 AS p2",
        "p2 AS mirror_opponent",
        "result AS mirror_result",
    )
    issue = (
        F.when(F.expr("p2 = ''"), "no_opponent")
        .when(F.expr("p2 = p1"), "self_match")
        .when(F.expr("mirror_opponent IS NULL"), "no_mirror")
        .when(F.expr("mirror_opponent <> p1"), "other_opponent")
        .when(~results_agree("result", "mirror_result"), "result_conflict")
    )
    return (
        skew_join(sides, opponent_sides, ["tournament", "round", "p2"], "left")
        .withColumn("issue", issue)
        .filter("issue IS NOT NULL")
        .selectExpr(
            *MATCHES.fields,
            "issue",
            "if(p2 IN ('', p1), NULL, mirror_result) AS mirror_result",
        )
    )


def find_standings_mismatches(
    current_standings: DataFrame, records: DataFrame
) -> DataFrame:
    """Find standings rows whose win-loss record is unparseable or differs from the loaded games."""
    outcomes = ("wins", "losses", "ties")
    counts = zip(outcomes, parse_win_loss_record("record"))
    stated_cols = [count.alias(f"stated_{name}") for name, count in counts]
    standings = current_standings.select(*STANDINGS.keys, "record", *stated_cols)
    computed_records = records.selectExpr(
        "tournament_url AS tournament_link", "player_name AS name", *outcomes
    )
    is_mismatch = " OR ".join(
        f"stated_{name} IS DISTINCT FROM {name}" for name in outcomes
    )
    return standings.join(computed_records, list(STANDINGS.keys)).filter(is_mismatch)
