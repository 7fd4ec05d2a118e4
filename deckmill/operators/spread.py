"""Per-key transformations with partition sizes that stay bounded as the table grows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.sources.files import materialize

ROWS_PER_TASK = 500_000

# Rows are counted per hash bucket to detect hot keys without enumerating every key.
NUM_BUCKETS = 1024

# Maximum count and byte length of dictionary-encoded values. Other values are shuffled unencoded.
NUMBERED_VALUES = 1 << 15
DICTIONARY_ENCODING_BYTES = 256


def apply_by_key(
    transform: Callable[..., DataFrame],
    keys: Sequence[str],
    rows: DataFrame,
    *lookups: DataFrame,
    repetitive: Sequence[str] = (),
    keep: Callable[[DataFrame, str], DataFrame] = materialize,
    when_dealt: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Apply `transform(rows, *lookups)`, which must process each value of `keys` independently.

    Spark sizes tasks by compressed bytes, but repetitive rows need many times that much memory
    to sort or group. Large tables are therefore repartitioned based on row count, in the one
    shuffle that `transform` needs anyway. Hot keys bypass that shuffle so Spark can still
    aggregate them map-side or split them. The keys of `rows` are counted eagerly and should be
    cheap to read.

    Frequent values in the `repetitive` columns of `rows` are dictionary-encoded for the shuffle.
    `keep` materializes the dictionary as a scratch table.

    `when_dealt` is an optional equivalent of `transform`, optimized for partitions that hold all
    rows of each key.
    """
    n_rows = rows.count()
    if n_rows <= 2 * ROWS_PER_TASK:
        return transform(rows, *lookups)
    n_partitions = max(
        -(-n_rows // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism
    )
    bucket = F.pmod(F.xxhash64(*keys), F.lit(NUM_BUCKETS))
    hot_counts = (
        rows.groupBy(bucket)
        .count()
        .filter(f"count > {ROWS_PER_TASK + 2 * n_rows // NUM_BUCKETS}")
    )
    hot_buckets = [bucket_id for bucket_id, _ in hot_counts.collect()]

    def repartition_unskewed(df: DataFrame) -> DataFrame:
        return df.filter(~bucket.isin(hot_buckets)).repartition(n_partitions, *keys)

    repartitioned = (
        _shuffle_dictionary_encoded(repartition_unskewed, rows, repetitive, keep)
        if repetitive
        else repartition_unskewed(rows)
    )
    unskewed = (when_dealt or transform)(
        repartitioned, *map(repartition_unskewed, lookups)
    )
    if not hot_buckets:
        return unskewed
    return unskewed.unionByName(
        transform(*[df.filter(bucket.isin(hot_buckets)) for df in (rows, *lookups)])
    )


def _shuffle_dictionary_encoded(
    shuffle: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    columns: Sequence[str],
    keep: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Dictionary-encode frequent values of `columns`, apply `shuffle`, then decode them."""
    value = F.struct(*columns).alias("_value")
    is_short = F.octet_length(F.concat_ws("", *columns)) <= DICTIONARY_ENCODING_BYTES
    value_counts = (
        rows.filter(is_short).groupBy(*columns).agg(F.expr("count(*) AS _uses"))
    )
    frequent_values = value_counts.orderBy(F.desc("_uses")).limit(NUMBERED_VALUES)
    value_codes = frequent_values.select(
        value, F.monotonically_increasing_id().alias("_number")
    )
    dictionary = F.broadcast(keep(value_codes, "numbers"))

    other_columns = [column for column in rows.columns if column not in columns]
    joined = rows.select(*other_columns, value).join(dictionary, "_value", "left")
    shuffled = shuffle(
        joined.selectExpr(
            *other_columns, "_number", "nvl2(_number, NULL, _value) AS _rare"
        )
    )
    decoded = {
        column: F.coalesce(f"_value.{column}", f"_rare.{column}") for column in columns
    }
    return (
        shuffled.join(dictionary, "_number", "left")
        .withColumns(decoded)
        .select(*rows.columns)
    )
