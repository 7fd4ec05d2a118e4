"""Update a partitioned table in a store by rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.operators.joins import anti_join
from deckmill.sources.store import PARTITION, Transaction

# New loads mostly replace rows from recent loads, so a merge rewrites few monthly partitions.
LOAD_MONTH = "trunc(date(loaded_at), 'month')"
# Partition for rows with a null partition value.
DEFAULT_PARTITION = "none"


def assign_partition(rows: DataFrame, partition_expr: str) -> DataFrame:
    """Add the partition column from a SQL expression that evaluates to a number or a date."""
    return rows.withColumn(
        PARTITION, F.expr(f"coalesce(string({partition_expr}), '{DEFAULT_PARTITION}')")
    )


def rebalance_by_partition(rows: DataFrame) -> DataFrame:
    """Rebalance by partition to write fewer files. Large partitions still span multiple tasks."""
    return rows.hint("rebalance", PARTITION)


def sort_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Sort each task's rows for writing. Clustered rows compress better in files and shuffles."""
    return rows.sortWithinPartitions(PARTITION, *columns)


def collect_partition_values(rows: DataFrame) -> set[str]:
    return {partition for (partition,) in rows.select(PARTITION).distinct().collect()}


def rewrite_partitions(
    txn: Transaction,
    table_name: str,
    rows: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame] = DataFrame.unionByName,
    touching: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the partitions in `rows` (or `touching`, if given) with `merge(existing, rows)`.

    Creates the table if needed. Returns the rows of those partitions before and after the write.
    """
    if table_name not in txn:
        affected_partitions = None
        existing = rows.limit(0)
    else:
        affected_partitions = collect_partition_values(
            rows if touching is None else touching
        )
        existing = txn.read_partitions(table_name, affected_partitions)
        if not affected_partitions:
            return existing, existing
    return existing, txn.write(
        table_name,
        rebalance_by_partition(merge(existing, rows)),
        replacing=affected_partitions,
    )


def replace_keys(
    txn: Transaction, table_name: str, keys: DataFrame, rows: DataFrame
) -> None:
    """Delete rows matching `keys`, then insert `rows`. `keys` must include the partition column."""

    def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return anti_join(existing, keys).unionByName(incoming)

    rewrite_partitions(txn, table_name, rows, merge, touching=keys)
