"""A Bloom filter in plain SQL, for prefiltering wide rows by key without shuffling them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Four keys per 64-bit word give a false positive rate of about 1 in 200. The filter is sent to
# every task, so its size is capped at 64 MB; beyond that, more keys raise the false positive rate.
KEYS_PER_WORD = 4
MAX_WORDS = 1 << 23


def build_bloom_filter(keys: DataFrame, n_keys: int) -> Column:
    """Build a predicate on the single column name in `keys`, with no false negatives."""
    (key,) = keys.columns
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = f"pmod(hash({key}), {n_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(xxhash64({key}) >> {6 * i} & 63))" for i in range(4)
    )
    words = (
        keys.selectExpr(f"{word_index} AS word", f"{mask} AS bits")
        .union(
            keys.sparkSession.range(n_words, numPartitions=1).selectExpr(
                "int(id)", "0L"
            )
        )
        .groupBy("word")
        .agg(F.expr("bit_or(bits) AS bits"))
        .selectExpr("sort_array(collect_list(struct(word, bits))).bits")
    )
    return words.scalar()[F.expr(word_index)].bitwiseAND(F.expr(mask)) == F.expr(mask)
