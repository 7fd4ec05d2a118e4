"""Utilities for processing Arrow batches within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target input size per block, in bytes. A single value larger than this is never split.
BLOCK_BYTES = 1 << 21

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def iter_blocks(values: Rows, sizes: np.ndarray) -> Iterator[Rows]:
    """Yield consecutive slices of about `BLOCK_BYTES`, given each value's size in bytes."""
    block_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // BLOCK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(values)]
    for start, stop in pairwise(boundaries):
        yield values[start:stop]
        # Arrow's allocator would otherwise keep the worker at peak memory usage, even when idle.
        pa.default_memory_pool().release_unused()


def map_blocks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str,
    get_sizes: Callable[[pa.Array], np.ndarray],
) -> Column:
    """Apply `func` to `column` in an Arrow UDF, one block at a time."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in iter_blocks(batch, get_sizes(batch))]
        )

    # The UDF is deterministic. The flag only stops Spark from re-evaluating it for a filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to blocks of complete texts, replacing nulls with empty strings."""
    valid_text = F.coalesce(F.make_valid_utf8(text), F.lit(""))
    return map_blocks(
        func, return_type, valid_text, lambda texts: pc.binary_length(texts).to_numpy()
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys. Key columns must not contain nulls."""
    is_start = np.arange(len(batch)) == 0
    for key in keys:
        values = batch[key].to_numpy(zero_copy_only=False)
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `keys` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = find_group_starts(batch, keys)[-1]
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending
