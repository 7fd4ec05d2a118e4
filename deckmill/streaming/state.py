"""Keyed streaming state, persisted in partitioned tables in a table store.

Rows can arrive months late and must still be counted, so state cannot be evicted by a watermark.
State that grows with the data is therefore persisted in a fixed number of buckets. Each tournament
maps to a few buckets, so a batch reads and rewrites only the buckets of the tournaments it contains.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from deckmill.functions.rates import sum_columns
from deckmill.operators.joins import semi_join
from deckmill.operators.versions import latest
from deckmill.sources.partitions import (
    assign_partition,
    collect_partition_values,
    replace_keys,
    rewrite_partitions,
)
from deckmill.sources.store import PARTITION, Transaction

# Session config for the bucket count of new state tables. Existing tables keep their original count.
BUCKETS_SETTING = "spark.deckmill.stateBuckets"
DEFAULT_BUCKETS = 32


@dataclass(frozen=True)
class StateTable:
    """A state table bucketed by two SQL expressions, both of which depend only on the key.

    Each `group` maps to a few adjacent buckets, and `member` distributes its rows across them.
    """

    name: str
    group: str
    member: str = "0"

    def placed(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Add each row's bucket as the partition column."""
        metadata_key = f"{self.name}/buckets"
        configured_buckets = int(
            txn.spark.conf.get(BUCKETS_SETTING, None) or DEFAULT_BUCKETS
        )
        num_buckets = txn.mark(metadata_key, default=configured_buckets)
        if self.name not in txn:
            txn.set_mark(metadata_key, num_buckets)
        salt_expr = f"pmod(hash({self.member}), {max(math.isqrt(num_buckets) // 2, 1)})"
        return assign_partition(
            df, f"pmod(bigint(hash({self.group})) + {salt_expr}, {num_buckets})"
        )

    def look_up(self, txn: Transaction, keys: DataFrame) -> DataFrame:
        """Return the stored rows matching `keys`."""
        stored_df = txn.read_partitions(
            self.name, collect_partition_values(self.placed(txn, keys))
        )
        return semi_join(stored_df, keys.distinct()).drop(PARTITION)

    def replace(self, txn: Transaction, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching `keys` and insert `df`, whose keys must all be in `keys`."""
        replace_keys(txn, self.name, self.placed(txn, keys), self.placed(txn, df))

    def add(
        self,
        txn: Transaction,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> tuple[DataFrame, DataFrame]:
        """Append `df`, apply `merge_fn` to the affected buckets, and return their rows before and after."""
        bucketed_df = self.placed(txn, df)
        return rewrite_partitions(
            txn,
            self.name,
            bucketed_df,
            lambda stored_df, new_df: merge_fn(stored_df.unionByName(new_df)),
        )

    def supersede(
        self, txn: Transaction, keys: Sequence[str], order: Sequence[str], df: DataFrame
    ) -> DataFrame:
        """Upsert `df`, keeping the latest version of each key. Expects at most one new row per key.

        Returns a changelog for these keys: the current rows with `sign` 1 and the previous rows
        with `sign` -1. A late-arriving older version produces a pair that cancels out.
        """
        if self.name not in txn:
            return self.add(txn, df)[1].selectExpr("*", "1 AS sign")
        df = txn.materialize(df, "batch")
        before_df, after_df = self.add(
            txn, df, lambda versions_df: latest(versions_df, keys, order)
        )
        added_df = after_df.selectExpr("*", "1 AS sign")
        removed_df = before_df.selectExpr("*", "-1 AS sign")
        return semi_join(added_df.unionByName(removed_df), df.select(*keys))


def add_counts(
    txn: Transaction,
    table: str,
    keys: Sequence[str],
    deltas_df: DataFrame,
    present_if: str,
) -> None:
    """Apply signed deltas to an aggregate table, dropping keys whose `present_if` count reaches 0.

    These tables have one row per card or matchup, not per game or deck, and are rewritten in full.
    """
    count_columns = [column for column in deltas_df.columns if column not in keys]
    combined_df = txn.read(table).unionByName(deltas_df) if table in txn else deltas_df
    txn.write(
        table,
        combined_df.groupBy(*keys)
        .agg(*sum_columns(*count_columns))
        .filter(f"{present_if} <> 0"),
    )
