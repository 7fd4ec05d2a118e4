"""Entry points for data quality checks and audits.

Each job takes an input directory and an optional store directory. Tables already published to the
store are checked as stored; the rest are computed from the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckmill.plans.facts import Facts
from deckmill.plans.warehouse import CONSUMPTION, SEMANTIC, STAGING, Warehouse
from deckmill.quality import audits
from deckmill.quality.suites import check_layers, find_check
from deckmill.sources.schemas import MATCHES, STANDINGS
from deckmill.sources.tables import SourceTables


def quality_staging_checks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the 15 checks on the staging views."""
    return check_layers(Warehouse.open(spark, data_dir, store_dir), STAGING).drop(
        "rows_checked"
    )


def quality_semantic_checks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the 30 checks on dimension and fact tables. Unlisted tournaments only cause warnings."""
    return check_layers(Warehouse.open(spark, data_dir, store_dir), SEMANTIC).drop(
        "rows_checked"
    )


def quality_mart_checks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the 19 checks on the marts."""
    return check_layers(Warehouse.open(spark, data_dir, store_dir), CONSUMPTION)


def quality_violating_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model: str = "fct_matches",
    column: str = "result",
    check: str = "accepted_values",
) -> DataFrame:
    """List the rows that violate a check; by default, matches with an unexpected result value."""
    selected_check = find_check(model, column, check)
    warehouse = Warehouse.open(spark, data_dir, store_dir)
    return selected_check.violating_rows(
        {name: warehouse[name] for name in selected_check.models}
    )


def quality_card_identity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List cards whose printing code or ID violates the card identity rules."""
    warehouse = Warehouse.open(spark, data_dir, store_dir)
    return audits.find_card_identity_violations(
        warehouse["fct_deck_composition"], warehouse["dim_cards"]
    )


def quality_orphans(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List referenced participants and tournaments that are missing from their dimension tables."""
    warehouse = Warehouse.open(spark, data_dir, store_dir)
    model_names = ("dim_tournaments", "dim_participants", "fct_matches")
    return audits.find_orphans({name: warehouse[name] for name in model_names})


def quality_repeated_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List duplicate keys in the raw match table and whether the duplicates conflict."""
    return audits.find_duplicate_match_keys(
        SourceTables.open(spark, data_dir, store_dir)[MATCHES.name]
    )


def reconcile_match_sides(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find match sides that are not confirmed by the opponent's row."""
    return audits.find_unconfirmed_sides(
        SourceTables.open(spark, data_dir, store_dir).current(MATCHES)
    )


def reconcile_standings_records(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find players whose published win-loss record differs from their loaded games."""
    facts = Facts.open(spark, data_dir, store_dir)
    return audits.find_standings_mismatches(
        facts.tables.current(STANDINGS), facts.records
    )
