"""A helper for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

from deckmill.session import register_pickle_by_value

register_pickle_by_value(__name__)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in batches of `batch_size`; only the last batch may be smaller."""
    buffer: list[pa.RecordBatch] = []
    remaining = batch_size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*buffer, batch[:remaining]])
            batch = batch[remaining:]
            buffer = []
            remaining = batch_size
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < batch_size:
        yield pa.concat_batches(buffer)
