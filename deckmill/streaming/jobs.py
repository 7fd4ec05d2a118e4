"""Entry points for the streaming jobs.

Each job reads one input table as a file stream, applies unprocessed files to the store, and
returns its live table. Rerunning with the same `store_dir` resumes from the checkpoint. The final
table is independent of row order, batch boundaries and restarts. If `every` is set to a trigger
interval such as "1 minute", the job keeps polling for new files and does not return.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from deckmill.plans.facts import Facts
from deckmill.sources.files import materialize
from deckmill.sources.schemas import DECKS, MATCHES
from deckmill.sources.store import TableStore, Transaction, empty_table
from deckmill.sources.tables import SourceTables
from deckmill.streaming import decks, feed, matches
from deckmill.streaming.sinks import ApplyBatch, start_stream

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class LiveTable:
    """A stored table, its streaming source, and the function that applies each micro-batch."""

    name: str
    source: str
    apply: ApplyBatch
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    state_partitions: int | None = None

    def _session(self, spark: SparkSession) -> SparkSession:
        """Return a session with `state_partitions` shuffle partitions, if set.

        Spark creates one state store per shuffle partition, however small the state is.
        """
        if self.state_partitions is None:
            return spark
        stream_session = spark.newSession()
        stream_session.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        return stream_session

    def follow(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None,
        files_per_batch: int,
        every: str | None,
    ) -> DataFrame:
        store = TableStore(spark, store_dir)
        sources = SourceTables(self._session(spark), data_dir)
        stream = self.prepare(sources.stream(self.source, files_per_batch))
        start_stream(stream, store, self.name, self.apply, every).awaitTermination()
        if self.name not in store:
            with store.transaction() as txn:
                self.apply(txn, empty_table(spark, stream.schema))
        return store.read(self.name)


def stream_match_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each match side as loaded rows and corrections arrive."""
    table = LiveTable(matches.CURRENT_SIDES, MATCHES.name, matches.upsert_sides)
    sides = table.follow(spark, data_dir, store_dir, files_per_batch, every)
    return sides.select(*MATCHES.fields, "load_id", "versions", "first_loaded_at")


def stream_matchup_matrix(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain the archetype matchup matrix as match rows and corrections arrive."""

    @cache
    def get_classified_decks() -> DataFrame:
        facts = Facts.open(spark, data_dir, store_dir)
        return materialize(facts.classified_decks("set_name"), "decks")

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        matches.update_matrix(txn, batch, get_classified_decks())

    table = LiveTable(matches.MATCHUP_MATRIX, MATCHES.name, apply_batch)
    return table.follow(spark, data_dir, store_dir, files_per_batch, every)


def stream_result_conflicts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert for each pair of conflicting reports of the same game."""
    table = LiveTable(matches.CONFLICT_ALERTS, MATCHES.name, matches.raise_conflicts)
    return table.follow(spark, data_dir, store_dir, files_per_batch, every)


def stream_card_usage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain copy and deck counts for each card as deck load files arrive."""
    table = LiveTable(
        decks.CARD_USAGE,
        "load_lines",
        decks.update_card_usage,
        prepare=lambda lines: lines.filter(f"target_table = '{DECKS.name}'"),
    )
    return table.follow(spark, data_dir, store_dir, files_per_batch, every)


def stream_page_ingestion(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain match rows derived from standings and history pages as they are fetched."""
    table = LiveTable(feed.PAGE_MATCHES, "site_pages", feed.ingest_pages)
    return table.follow(spark, data_dir, store_dir, files_per_batch, every)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of successful, retryable and failed fetches."""
    table = LiveTable(
        feed.FETCH_HEALTH,
        "site_pages",
        feed.store_health,
        feed.hourly_health,
        state_partitions=4,
    )
    return table.follow(spark, data_dir, store_dir, files_per_batch, every)
