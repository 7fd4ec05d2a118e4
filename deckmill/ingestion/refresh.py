"""Incrementally refreshes the monthly mart, rebuilding only the affected months.

The store records the raw table versions that the mart was built from. A refresh compares them with
the current versions, so it detects every change regardless of which job made it.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.ingestion.loads import apply_pending_loads
from deckmill.plans.facts import Facts
from deckmill.plans.warehouse import (
    MONTHLY_INPUTS_KEY,
    MONTHLY_MART,
    Warehouse,
    publish,
)
from deckmill.sources.partitions import assign_partition, collect_partition_values
from deckmill.sources.schemas import CARD_LINES, DECKS, MATCHES, TOURNAMENTS
from deckmill.sources.store import PARTITION, TableStore, Transaction
from deckmill.sources.tables import SourceTables

# The mart's upstream raw tables, and the columns it depends on in each.
_TRACKED_COLUMNS = {
    TOURNAMENTS: "data_date",
    DECKS: "row_id, player",
    MATCHES: "round, p1, result",
}


def refresh_months(store: TableStore, sources: SourceTables) -> None:
    """Apply the pending loads, and rewrite the mart partitions whose inputs have changed.

    A changed tournament date invalidates both its old and new month; new archetype rules invalidate
    all months. If the mart does not exist yet, it is first built from the current tables. Nothing
    is written if nothing has changed.
    """
    if MONTHLY_MART.table not in store:
        Warehouse(sources, store).build(MONTHLY_MART.name)
    is_input = F.col("target_table").isin([table.name for table in _TRACKED_COLUMNS])
    apply_pending_loads(store, sources, sources["load_lines"].filter(is_input))

    with store.transaction() as txn:
        current = replace(sources, store=txn)
        previous = replace(current, layer=MONTHLY_INPUTS_KEY)
        if _find_changed_partitions(txn, previous, current, "archetype_rules"):
            publish(txn, MONTHLY_MART, MONTHLY_MART.by_month(Facts(current)))
        elif any(
            _find_changed_partitions(txn, previous, current, table.name)
            for table in _TRACKED_COLUMNS
        ):
            changed = _find_changed_tournaments(txn, previous, current)
            tournament_months = _get_tournament_months(previous).union(
                _get_tournament_months(current)
            )
            months = collect_partition_values(
                tournament_months.join(changed, "tournament_url", "left_semi")
            )
            affected = (
                _get_tournament_months(current)
                .filter(F.col(PARTITION).isin(months))
                .drop(PARTITION)
            )
            filtered_sources = replace(
                current, only=txn.materialize(affected, "tournaments")
            )
            publish(
                txn,
                MONTHLY_MART,
                MONTHLY_MART.by_month(Facts(filtered_sources)),
                replacing=months,
            )


def _get_tournament_months(sources: SourceTables) -> DataFrame:
    tournaments = Facts(sources).tournaments.filter("tournament_date IS NOT NULL")
    by_month = assign_partition(tournaments, "trunc(tournament_date, 'month')")
    return by_month.select("tournament_url", PARTITION)


def _find_changed_partitions(
    txn: Transaction, previous: SourceTables, current: SourceTables, name: str
) -> set[str]:
    """Return the partitions of a table that were added, removed or rewritten between versions."""
    old, new = (
        txn.folders(sources.stored_name(name)).items()
        for sources in (previous, current)
    )
    return {partition for partition, _ in old ^ new}


def _find_changed_tournaments(
    txn: Transaction, previous: SourceTables, current: SourceTables
) -> DataFrame:
    """Return the `tournament_url` of each tournament whose mart inputs have changed."""
    tables = {table.name: table for table in _TRACKED_COLUMNS}

    def read_changed_partitions(sources: SourceTables, name: str) -> DataFrame:
        if (stored_name := sources.stored_name(name)) in txn:
            return txn.read_partitions(
                stored_name, _find_changed_partitions(txn, previous, current, name)
            )
        if current.stored_name(name) not in txn:
            return sources[name].limit(0)
        return sources.current(tables[name]) if name in tables else sources[name]

    def find_changed_keys(name: str, key_col: str, columns: str) -> DataFrame:
        """Return the keys whose summed row checksums differ between the two versions."""
        checksum = f"cast(xxhash64({columns}) AS decimal(28)) AS checksum"
        signed = read_changed_partitions(current, name).selectExpr(key_col, checksum)
        signed = signed.union(
            read_changed_partitions(previous, name).selectExpr(key_col, f"-{checksum}")
        )
        mismatched = (
            signed.groupBy(key_col)
            .agg(F.expr("sum(checksum) AS rest"))
            .filter("rest <> 0")
        )
        return mismatched.select(key_col)

    changed_deck_ids = find_changed_keys(CARD_LINES, "parent_id", "name").toDF("row_id")
    changed_urls = [
        read_changed_partitions(current, DECKS.name)
        .join(changed_deck_ids, "row_id", "left_semi")
        .select(DECKS.tournament),
        *(
            find_changed_keys(table.name, table.tournament, columns)
            for table, columns in _TRACKED_COLUMNS.items()
        ),
    ]
    return reduce(DataFrame.union, changed_urls).toDF("tournament_url")
