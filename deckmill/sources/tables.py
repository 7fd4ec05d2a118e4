"""Read a job's input tables by name."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deckmill.operators.joins import skew_join
from deckmill.operators.spread import apply_by_key
from deckmill.operators.versions import latest
from deckmill.sources.schemas import CARD_LINES, DECKS, LOAD_ORDER, SCHEMAS, RawTable
from deckmill.sources.store import TableStore, Transaction

RAW = "raw"


def raw_name(table_name: str) -> str:
    """Return an input table's qualified name in the store's raw layer."""
    return f"{RAW}/{table_name}"


@dataclass(frozen=True)
class SourceTables:
    """Reads `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema.

    The data folder is read-only. Ingestion writes merged tables to a store, and a table in the
    `layer` of `store` takes precedence over the input files. `only` optionally restricts current
    rows and card lines to the given tournament URLs.
    """

    spark: SparkSession
    data_dir: str
    store: TableStore | Transaction | None = None
    layer: str = RAW
    only: DataFrame | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ) -> SourceTables:
        """Open the tables for a read-only job, pinned to a single snapshot of the store."""
        snapshot = Transaction(TableStore(spark, store_dir)) if store_dir else None
        return cls(spark, data_dir, snapshot)

    def stored_name(self, name: str) -> str:
        return f"{self.layer}/{name}"

    def _is_in_store(self, name: str) -> bool:
        return self.store is not None and self.stored_name(name) in self.store

    def __getitem__(self, name: str) -> DataFrame:
        if self._is_in_store(name):
            return self.store.read(self.stored_name(name))
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def current(self, table: RawTable) -> DataFrame:
        """Return the latest loaded row for each natural key, even if an older row is cleaner.

        Merged tables are already deduplicated, so reading one needs no shuffle.
        """
        rows = self[table.name]
        if self.only is not None:
            url_column = table.tournament
            rows = skew_join(
                rows, self.only.toDF(url_column), [url_column], "left_semi"
            )
        if self._is_in_store(table.name):
            return rows
        deduplicate = partial(latest, keys=table.keys, order=LOAD_ORDER)
        if self.only is not None:
            return deduplicate(rows)
        # A tournament's rows repeat its URL and players, so they compress best when co-located.
        return apply_by_key(deduplicate, [table.tournament], rows)

    def card_lines(self, card_names: DataFrame | None = None) -> DataFrame:
        """Return card lines of current decks (and possibly others), optionally filtered by name."""
        lines = self[CARD_LINES]
        if card_names is not None:
            lines = lines.join(card_names.toDF("name"), "name", "left_semi")
        if self.only is None:
            return lines
        deck_ids = self.current(DECKS).selectExpr("row_id AS parent_id")
        return lines.join(deck_ids, "parent_id", "left_semi")

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream the table's files from the data folder, including those that arrive later."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The file source rejects a path to a single file but accepts a glob that matches it.
        pattern = f"{self.data_dir}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
