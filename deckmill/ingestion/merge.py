"""Merges incoming records into the raw tables of a store.

Merged tables have one row per key and are partitioned by load month; card lines share their deck's
partition. The first merge into a store reads the full source table. Later merges scan its key
columns and rewrite only the affected partitions. Each existing row is shuffled once and written by
the task that merged it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.operators.joins import semi_join
from deckmill.operators.spread import apply_by_key
from deckmill.operators.versions import latest, number_rows, upsert
from deckmill.sources.load_files import nested_cards
from deckmill.sources.partitions import (
    LOAD_MONTH,
    sort_for_write,
    assign_partition,
    collect_partition_values,
)
from deckmill.sources.schemas import CARD_LINES, DECKS, LOAD_ORDER, RawTable
from deckmill.sources.store import PARTITION, Transaction
from deckmill.sources.tables import SourceTables, raw_name


def merge_records(
    change: Transaction,
    sources: SourceTables,
    table: RawTable,
    incoming: DataFrame,
    order: Sequence[str],
    with_cards: Callable[[DataFrame], DataFrame] = nested_cards,
) -> DataFrame:
    """Upsert `incoming` by the table's natural key, and return the written rows with `origin`.

    `incoming` must have `load_id`, `loaded_at`, the table's fields and the `order` columns. It is
    deduplicated by key, keeping the record with the highest `order` values. A replaced row keeps
    its `row_id`. For decks, `with_cards` expands incoming rows into one row per card line; these
    replace the decks' existing lines in the same transaction.
    """
    partitions = _find_affected_partitions(change, table, incoming)
    existing, max_row_id = _read_affected_rows(change, sources, table.name, partitions)
    deduplicated = change.materialize(latest(incoming, table.keys, order), "incoming")
    with_ids = number_rows(deduplicated, table.keys, "row_id", above=max_row_id)
    merged = assign_partition(
        upsert(existing, with_ids, table.keys, LOAD_ORDER, ["row_id"]), LOAD_MONTH
    )
    ordered = sort_for_write(merged, *table.keys)
    written = change.write(raw_name(table.name), ordered, partitions, hidden=["origin"])
    if table == DECKS:
        parents = written.selectExpr(
            "row_id AS parent_id", PARTITION, "origin", *DECKS.keys
        )
        # Decks compress so well that Spark would underestimate their size and broadcast them.
        upserted = parents.filter("origin <> 'kept'").hint("shuffle_hash")
        upserted = upserted.join(deduplicated, list(DECKS.keys))
        unchanged = (
            parents.filter("origin = 'kept'")
            .select("parent_id", PARTITION)
            .hint("shuffle_hash")
        )
        _merge_card_lines(change, sources, partitions, unchanged, with_cards(upserted))
    return written


def _find_affected_partitions(
    change: Transaction, table: RawTable, incoming: DataFrame
) -> set[str] | None:
    """Return partitions that contain or will receive an incoming key, or None on a first merge."""
    if raw_name(table.name) not in change:
        return None
    keys = incoming.select(*table.keys).distinct()
    matched = semi_join(change.read_partitions(raw_name(table.name)), keys).select(
        PARTITION
    )
    return collect_partition_values(
        matched.union(assign_partition(incoming, LOAD_MONTH).select(PARTITION))
    )


def _read_affected_rows(
    change: Transaction, sources: SourceTables, name: str, partitions: set[str] | None
) -> tuple[DataFrame, int]:
    """Return the existing rows to rewrite and the maximum `row_id` across the full table."""
    if partitions is None:
        full_table = affected = sources[name]
    else:
        full_table = change.read(raw_name(name))
        affected = change.read_partitions(raw_name(name), partitions).drop(PARTITION)
    return affected, full_table.agg(F.max("row_id")).first()[0] or 0


def _merge_card_lines(
    change: Transaction,
    sources: SourceTables,
    partitions: set[str] | None,
    unchanged_decks: DataFrame,
    new_lines: DataFrame,
) -> None:
    """Write `new_lines` and those of `unchanged_decks`, dropping superseded and orphaned lines."""
    existing, max_row_id = _read_affected_rows(change, sources, CARD_LINES, partitions)
    columns = [*existing.columns, PARTITION]
    with_ids = number_rows(
        new_lines, ["parent_id", "list_idx"], "row_id", above=max_row_id
    )
    retained = apply_by_key(
        lambda lines, decks: lines.join(decks, "parent_id").select(columns),
        ["parent_id"],
        existing,
        unchanged_decks,
        repetitive=["name", "code", "quantity", "kind"],
        keep=change.materialize,
    )
    change.write(
        raw_name(CARD_LINES), retained.union(with_ids.select(columns)), partitions
    )
