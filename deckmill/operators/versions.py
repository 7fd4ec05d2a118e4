"""Operators for tables with multiple row versions per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.operators.spread import apply_by_key

NUMBERING_BUCKETS = 1 << 16


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order`. Null is a valid key.

    Spark drops superseded rows in each input partition before the shuffle, so even a heavily
    duplicated key sends only one row per partition. Sorting on the hash first avoids comparing
    long URLs with a common prefix.
    """
    if not order:
        raise ValueError("latest() needs at least one column to order the versions by")
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(f"{column} DESC" for column in order)
    row_number = f"row_number() OVER (PARTITION BY hash({keys_sql}), {keys_sql} ORDER BY {order_sql})"
    return (
        rows.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    retain: Sequence[str] = (),
) -> DataFrame:
    """Merge to one complete row per key in a single shuffle, preferring incoming over existing.

    Each side is deduplicated by greatest `order`. Replaced rows keep their existing values in
    the `retain` columns. The added column `origin` is 'inserted', 'replaced' or 'kept'.
    """
    value_columns = [column for column in existing.columns if column not in keys]
    sort_columns = [
        *order,
        *(column for column in value_columns if column not in order),
    ]
    row_struct = f"struct({', '.join(sort_columns)})"
    versions = existing.selectExpr(*keys, f"{row_struct} AS old").unionByName(
        incoming.selectExpr(*keys, f"{row_struct} AS new"), allowMissingColumns=True
    )

    def select_latest_versions(rows: DataFrame) -> DataFrame:
        by_key = rows.groupBy(F.hash(*keys), *keys)
        return by_key.agg(F.expr("max(old) AS old"), F.expr("max(new) AS new"))

    def build_merge_expr(column: str) -> str:
        preferred, fallback = ("old", "new") if column in retain else ("new", "old")
        return f"if({preferred} IS NULL, {fallback}.{column}, {preferred}.{column}) AS {column}"

    return apply_by_key(select_latest_versions, keys[:1], versions).selectExpr(
        *[
            column if column in keys else build_merge_expr(column)
            for column in existing.columns
        ],
        "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted'"
        " ELSE 'replaced' END AS origin",
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], id_column: str, above: int
) -> DataFrame:
    """Assign unique IDs greater than `above` to rows with distinct `keys`.

    Rows are hashed into buckets that are numbered independently, so no single task processes
    all rows and a retried task assigns the same IDs. The IDs are not consecutive.
    """
    keys_sql = ", ".join(keys)
    bucket = f"pmod(xxhash64({keys_sql}), {NUMBERING_BUCKETS})"
    row_number = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {keys_sql})"
    id_expr = f"{above}L + 1 + {bucket} + ({row_number} - 1L) * {NUMBERING_BUCKETS}"
    return rows.selectExpr("*", f"{id_expr} AS {id_column}")
