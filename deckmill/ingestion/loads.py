"""Applies delivered load files to the raw tables, processing each line exactly once.

A load unit consists of one load's lines for one table. The ledger holds counts per unit and is
committed atomically with the merged rows and rejected lines. After an interruption, either all of
a unit's delivered lines have been applied and counted, or none have.

Lines may arrive late, even for a completed unit or a load older than those already applied. A
journal of applied lines keeps late arrivals from overwriting newer records with the same key, and
is used to correct the ledger. The final tables and ledger are thus independent of arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from deckmill.functions.rates import sum_columns
from deckmill.ingestion.merge import merge_records
from deckmill.operators.joins import skew_join, semi_join, anti_join
from deckmill.session import run_concurrently
from deckmill.sources.files import Scratch
from deckmill.sources.load_files import parse_lines, rejected_lines, valid_records
from deckmill.sources.partitions import (
    LOAD_MONTH,
    assign_partition,
    replace_keys,
    rewrite_partitions,
)
from deckmill.sources.schemas import RAW_TABLES, RawTable
from deckmill.sources.store import PARTITION, TableStore, Transaction, empty_table
from deckmill.sources.tables import SourceTables

LEDGER = "ledger/load_units"
REJECTED_LINES = "rejects/load_lines"
LINE_ORDER = ("load_id", "line_id")
LOAD_UNIT_KEY = ["load_id", "target_table"]

_DELIVERIES = "ledger/deliveries"
_JOURNAL = "ledger/applied_lines"
_SCHEMAS = {
    LEDGER: (
        "load_id bigint, target_table string, lines bigint,"
        " rejected bigint, inserted bigint, replaced bigint"
    ),
    # Checksum of each unit's line IDs at the time it was last applied.
    _DELIVERIES: "load_id bigint, target string, checksum decimal(38)",
    # `key` is null for rejected lines; `was_absent` marks keys first inserted by a load file.
    _JOURNAL: (
        "load_id bigint, target_table string, line_id bigint, key array<string>, was_absent boolean"
    ),
}
_LINE_KEY = [*LOAD_UNIT_KEY, "line_id"]
_RECORD_KEY = ["target_table", "key"]
# Lines for unknown tables belong to no unit; they are tracked per load under the target ''.
_TARGET_TABLE_EXPR = (
    f"if(target_table IN {tuple(table.name for table in RAW_TABLES)}, target_table, '')"
)


def set_rejects_aside(
    change: Transaction, parsed: DataFrame, table: str = REJECTED_LINES
) -> None:
    """Upsert the invalid lines into a reject table, so each line appears at most once."""
    rejected = assign_partition(rejected_lines(parsed), LOAD_MONTH).drop("loaded_at")
    replace_keys(change, table, rejected.select(*_LINE_KEY, PARTITION), rejected)


def merge_lines(
    change: Transaction,
    sources: SourceTables,
    parsed: DataFrame,
    tables: Sequence[RawTable],
) -> dict[RawTable, DataFrame]:
    """Merge valid lines into `tables` concurrently, and write invalid ones to the reject table."""
    merge_tasks = [
        partial(
            merge_records,
            change,
            sources,
            table,
            valid_records(parsed, table),
            LINE_ORDER,
        )
        for table in tables
    ]
    written = run_concurrently(
        change.spark, *merge_tasks, partial(set_rejects_aside, change, parsed)
    )
    return dict(zip(tables, written))


def apply_pending_loads(
    store: TableStore,
    sources: SourceTables,
    lines: DataFrame,
    loads_per_commit: int = 100,
) -> DataFrame:
    """Apply the unprocessed `lines`, oldest load first, and return the ledger.

    Only units with new deliveries are parsed. Loads are batched into a single merge, which is
    cheaper than applying them sequentially and gives the same result. `loads_per_commit` limits
    the work lost on an interruption.
    """
    if loads_per_commit < 1:
        raise ValueError("loads_per_commit must be at least 1")
    checksums = lines.groupBy("load_id", F.expr(f"{_TARGET_TABLE_EXPR} AS target")).agg(
        F.expr("sum(cast(xxhash64(line_id) AS decimal(28))) AS checksum")
    )
    with Scratch(store.spark, "units") as scratch:
        pending = scratch.hold(anti_join(checksums, _stored(store, _DELIVERIES)))
        while loads := _get_oldest_loads(pending, loads_per_commit):
            in_batch = F.col("load_id") <= loads[-1].load_id
            with store.transaction() as change:
                _apply_loads(change, sources, lines, loads)
                batch = pending.filter(in_batch)
                unchanged = anti_join(
                    _stored(change, _DELIVERIES), batch.drop("checksum")
                )
                change.write(_DELIVERIES, unchanged.union(batch))
            pending = pending.filter(~in_batch)
    return _stored(store, LEDGER)


def _stored(store: TableStore | Transaction, name: str) -> DataFrame:
    return (
        store.read(name) if name in store else empty_table(store.spark, _SCHEMAS[name])
    )


def _get_oldest_loads(pending: DataFrame, limit: int) -> list[Row]:
    loads = pending.groupBy("load_id").agg(F.expr("collect_set(target) AS targets"))
    return loads.orderBy("load_id").take(limit)


def _key_expr(table: RawTable) -> str:
    return f"array({', '.join(table.keys)})"


def _get_unprocessed_lines(
    change: Transaction, lines: DataFrame, loads: Sequence[Row]
) -> DataFrame:
    """Parse the pending units' lines that are not yet in the journal, and add their `key`."""
    target_filters = [
        (F.expr(_TARGET_TABLE_EXPR) == target)
        & F.col("load_id").isin(
            [load.load_id for load in loads if target in load.targets]
        )
        for target in {target for load in loads for target in load.targets}
    ]
    in_range = F.col("load_id").between(loads[0].load_id, loads[-1].load_id)
    processed = _stored(change, _JOURNAL).filter(in_range).select(*_LINE_KEY)
    parsed = parse_lines(
        anti_join(lines.filter(in_range & reduce(or_, target_filters)), processed)
    )
    key_cases = " ".join(
        f"WHEN '{table.name}' THEN {_key_expr(table)}" for table in RAW_TABLES
    )
    return parsed.selectExpr(
        "*", f"if(reason IS NULL, CASE target_table {key_cases} END, NULL) AS key"
    )


def _apply_loads(
    change: Transaction, sources: SourceTables, lines: DataFrame, loads: Sequence[Row]
) -> None:
    parsed = change.materialize(_get_unprocessed_lines(change, lines, loads), "lines")
    keys = parsed.filter("key IS NOT NULL").select(*_RECORD_KEY).distinct()
    history = semi_join(_stored(change, _JOURNAL), keys)
    if _JOURNAL in change:
        history = change.materialize(history, "history")
    key_state = history.groupBy(*_RECORD_KEY).agg(
        F.expr("max(struct(load_id, line_id)) AS newest"),
        F.expr("any(was_absent) AS was_absent"),
    )
    with_state = skew_join(parsed, key_state, _RECORD_KEY, "left")

    tables = [
        table
        for table in RAW_TABLES
        if any(table.name in load.targets for load in loads)
    ]
    newer_lines = with_state.filter(
        "newest IS NULL OR struct(load_id, line_id) > newest"
    )
    inserted = [
        df.filter("origin = 'inserted'").selectExpr(
            f"'{table.name}'", _key_expr(table), "true"
        )
        for table, df in merge_lines(change, sources, newer_lines, tables).items()
    ]
    if not inserted:
        return
    journal_entries = change.materialize(
        assign_partition(with_state.filter(f"{_TARGET_TABLE_EXPR} <> ''"), LOAD_MONTH)
        .select(*_LINE_KEY, "key", "was_absent", PARTITION)
        .distinct()
        .join(
            reduce(DataFrame.union, inserted).toDF(*_RECORD_KEY, "is_new"),
            _RECORD_KEY,
            "left",
        )
        .selectExpr(
            *_LINE_KEY,
            "key",
            "coalesce(was_absent, is_new, false) AS was_absent",
            PARTITION,
        ),
        "journal",
    )
    ledger = (
        _stored(change, LEDGER)
        .union(
            _compute_ledger_counts(
                history.unionByName(journal_entries.drop(PARTITION)), sign=1
            )
        )
        .union(_compute_ledger_counts(history, sign=-1))
        .groupBy(*LOAD_UNIT_KEY)
        .agg(*sum_columns("lines", "rejected", "inserted", "replaced"))
    )
    run_concurrently(
        change.spark,
        lambda: change.write(LEDGER, ledger),
        lambda: rewrite_partitions(change, _JOURNAL, journal_entries),
    )


def _compute_ledger_counts(journal: DataFrame, sign: int) -> DataFrame:
    """Return signed counts per unit and key. A new key is an insert only in its first load."""
    is_first_load = "load_id = min(load_id) OVER (PARTITION BY target_table, key)"
    key_counts = journal.groupBy(*LOAD_UNIT_KEY, "key", "was_absent").count()
    return key_counts.selectExpr(
        "*", f"was_absent AND {is_first_load} AS is_new"
    ).selectExpr(
        *LOAD_UNIT_KEY,
        f"{sign} * count",
        f"{sign} * if(key IS NULL, count, 0)",
        f"{sign} * int(is_new)",
        f"{sign} * int(key IS NOT NULL AND NOT is_new)",
    )
