"""Exactly-once streaming sink for the tables of a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deckmill.sources.store import TableStore, Transaction

ApplyBatch = Callable[[Transaction, DataFrame], None]


def start_stream(
    stream: DataFrame,
    store: TableStore,
    name: str,
    apply_batch: ApplyBatch,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store exactly once.

    The batch ID is committed atomically with the batch's changes, so a batch that Spark replays
    after a restart is detected and skipped. The query stops once all available data is processed,
    unless a `trigger_interval` such as "1 minute" is given to keep polling for new files.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            if batch_id > txn.mark(name, default=-1):
                apply_batch(txn, batch)
                txn.set_mark(name, batch_id)
            else:
                # A replayed batch must still be evaluated so that Spark commits its state store.
                batch.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
