"""Encode documents into SentencePiece token ids, and decode ids into text.

All tokens come from the relational lattice in `deckmill.llm.piece_lattice`. Words repeat heavily in
a corpus, so common words are segmented once and their tokens are broadcast. Each document is then
shuffled once, as the compressed vocabulary ids of its common words plus a list of its rare words.
The rare words are segmented and the document is reassembled within the same partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from deckmill.llm.blocks import (
    iter_blocks,
    map_blocks,
    map_text_blocks,
    to_struct_array,
)
from deckmill.llm.expressions import quoted
from deckmill.llm.piece_lattice import Lattice
from deckmill.llm.piece_model import PieceModel, WordSplitter
from deckmill.sources.files import Scratch

# Limits on the broadcast vocabulary: number of words and bytes per word. With at most one token
# per byte, the broadcast stays under 180 MB; for prose it is about 40 MB.
MAX_COMMON_WORDS = 1 << 20
MAX_COMMON_WORD_BYTES = 32
# Most distinct words occur less often than this and are not worth broadcasting to every worker.
MIN_COMMON_WORD_FREQUENCY = 3
# Per-task targets: words segmented by the lattice, and total words across the task's documents.
LATTICE_WORDS_PER_TASK = 40_000
WORDS_PER_TASK = 4_000_000

# Each invalid UTF-8 byte decodes to one replacement character.
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class _Vocabulary:
    """Common words by descending frequency, their token ids, and the task count for the corpus."""

    words: pa.Array
    ids: pa.Array
    tasks: int


def encode(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    common_words: int = MAX_COMMON_WORDS,
    also_decode: bool = False,
) -> DataFrame:
    """Replace the text column with `token_ids`, without BOS or EOS tokens.

    The ids match the SentencePiece library regardless of `common_words`, except where rounding
    breaks near-ties in a unigram model. Null text yields null and empty text yields an empty array.
    Duplicate rows are each encoded, and empty input yields an empty DataFrame. `also_decode` adds
    `decoded_text` as `decode` would, but without a second Python worker in every task.
    """
    spark = docs.sparkSession
    splitter = model.splitter()
    lattice = Lattice(spark, model)
    vocabulary = _build_common_vocabulary(
        docs.select(text_col), splitter, lattice, common_words
    )
    broadcast_words, broadcast_ids = map(
        spark.sparkContext.broadcast, (vocabulary.words, vocabulary.ids)
    )

    output_types = {"token_ids": ArrayType(IntegerType())}
    if also_decode:
        output_types["decoded_text"] = StringType()
    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in (text_col.lower(), *output_types)
    ]
    indexed_words = map_text_blocks(
        lambda texts: _index_words(splitter.split(texts), broadcast_words.value),
        "struct<packed binary, rare array<string>>",
        text_col,
    )
    # Salt the key with the input partition id so that duplicate rows do not all land in one task.
    partition_key = F.xxhash64(
        "draft", F.col("row").cast("string"), F.spark_partition_id()
    )
    indexed_df = (
        docs.select(
            F.struct(*map(quoted, passthrough_cols)), F.isnull(text_col), indexed_words
        )
        .toDF("row", "is_null", "draft")
        .withColumn("spread", partition_key)
        .repartition(vocabulary.tasks, "spread")
        # This id distinguishes duplicate rows. It is task-local, so it can safely change on retry.
        .withColumn("number", F.monotonically_increasing_id())
    )
    # Prepend a sentinel word to hold the document payload, even if there are no rare words.
    rare_words_df = indexed_df.selectExpr(
        "*", "posexplode(array_prepend(draft.rare, ' ')) AS (slot, word)"
    ).withColumn(
        "cargo", F.expr("if(slot = 0, struct(row, is_null, draft.packed), NULL)")
    )
    grouped_df = (
        lattice.segment(rare_words_df, ["number", "slot", "spread"])
        .groupBy("number", "spread")
        .agg(
            F.first("cargo", ignorenulls=True).alias("cargo"),
            F.expr(
                "sort_array(collect_list(if(slot > 0, struct(slot, ids), NULL))).ids AS rare"
            ),
        )
    )
    unknown_id = model.unknown_id
    decoder = _make_decoder(model) if also_decode else None

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Token ids are several times larger than the packed words, so emit them block by block.
        for batch in batches:
            for block in iter_blocks(
                batch, 4 * pc.binary_length(batch["packed"]).to_numpy()
            ):
                token_ids = _assemble_token_ids(block, broadcast_ids.value, unknown_id)
                encoded = block.select(["row"]).append_column("token_ids", token_ids)
                yield (
                    encoded.append_column("decoded_text", decoder(token_ids))
                    if decoder
                    else encoded
                )

    segmented_df = grouped_df.select("cargo.*", "rare")
    schema = StructType(
        [
            segmented_df.schema["row"],
            *map(StructField, output_types, output_types.values()),
        ]
    )
    return segmented_df.mapInArrow(assemble_batches, schema).select(
        "row.*", *output_types
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. Return null for a null array or any null or out-of-range id.

    The result is the normalized text. For a model with byte fallback and no normalization, that is
    the original text, except that the word boundary marker U+2581 becomes a space.
    """

    def estimate_sizes(lists: pa.Array) -> np.ndarray:
        return 4 * pc.list_value_length(lists).fill_null(0).to_numpy()

    return map_blocks(_make_decoder(model), "string", token_ids, estimate_sizes)


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    opens_word = np.zeros(len(model.surfaces), bool)
    opens_word[
        [piece_id for piece, (piece_id, _) in model.pieces.items() if piece[0] == " "]
    ] = True
    surfaces = pa.array(model.surfaces, pa.binary())
    return partial(
        _decode, surfaces=surfaces, opens_word=opens_word & model.has_dummy_prefix
    )


def _build_common_vocabulary(
    texts: DataFrame, splitter: WordSplitter, lattice: Lattice, max_words: int
) -> _Vocabulary:
    """Count all words in the corpus and segment up to `max_words` of the most frequent."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (batch,) in (batch.columns for batch in batches):
            for block in iter_blocks(batch, pc.binary_length(batch).to_numpy()):
                counts = pc.value_counts(splitter.split(block).flatten())
                yield pa.record_batch(counts.flatten(), ["word", "uses"])

    valid_texts_df = texts.toDF("text").dropna().select(F.make_valid_utf8("text"))
    partial_counts_df = valid_texts_df.mapInArrow(
        count_words, "word string, uses bigint"
    )
    # Bucket words by log frequency so that finding the cutoff needs no global sort.
    is_eligible = f"uses >= {MIN_COMMON_WORD_FREQUENCY} AND octet_length(word) <= {MAX_COMMON_WORD_BYTES}"
    bucket_expr = f"if({is_eligible}, int(8 * log2(uses)), -1) AS level"
    min_tasks = texts.sparkSession.sparkContext.defaultParallelism
    with Scratch(texts.sparkSession, "words") as scratch:
        word_counts_df = scratch.hold(
            partial_counts_df.groupBy("word")
            .agg(F.sum("uses").alias("uses"))
            .selectExpr("*", bucket_expr)
        )
        buckets = sorted(
            word_counts_df.groupBy("level").agg(F.count("*"), F.sum("uses")).collect()
        )
        total_occurrences = sum(count for _, _, count in buckets)
        n_common, min_bucket = 0, math.inf
        while (
            buckets and buckets[-1][0] >= 0 and n_common + buckets[-1][1] <= max_words
        ):
            min_bucket, n_words, _ = buckets.pop()
            n_common += n_words

        common_df = word_counts_df.filter(F.col("level") >= min_bucket).selectExpr(
            "word", "uses AS cargo"
        )
        common_df = common_df.repartition(
            max(min_tasks, n_common // LATTICE_WORDS_PER_TASK), "word"
        )
        table = lattice.segment(
            common_df.sortWithinPartitions("word"), ["word"]
        ).toArrow()
    table = table.sort_by([("cargo", "descending"), ("word", "ascending")])
    rare_occurrences = sum(count for _, _, count in buckets)
    n_tasks = max(
        min_tasks,
        rare_occurrences // LATTICE_WORDS_PER_TASK,
        total_occurrences // WORDS_PER_TASK,
    )
    return _Vocabulary(
        table["word"].combine_chunks(), table["ids"].combine_chunks(), n_tasks
    )


def _index_words(word_lists: pa.ListArray, vocabulary: pa.Array) -> pa.Array:
    """Return each text's compressed word ids (1-based, 0 for a rare word) and its rare words."""
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    dict_encoded = words.dictionary_encode()
    dict_indices = (
        pc.index_in(vocabulary, dict_encoded.dictionary).fill_null(-1).to_numpy()
    )
    id_lookup = np.zeros(len(dict_encoded.dictionary), "<u4")
    id_lookup[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0) + 1
    word_ids = id_lookup[dict_encoded.indices.to_numpy()]

    # Byte-shuffle the ids (all first bytes, then all second bytes, etc.) for better compression.
    id_bytes = word_ids.view(np.uint8).reshape(-1, 4)
    compress = zstandard.ZstdCompressor(1).compress
    packed = [
        compress(id_bytes[start:stop].tobytes("F")) for start, stop in pairwise(offsets)
    ]
    rare_positions = np.flatnonzero(word_ids == 0)
    rare_offsets = np.searchsorted(rare_positions, offsets).astype(np.int32)
    rare_words = pa.ListArray.from_arrays(rare_offsets, words.take(rare_positions))
    return to_struct_array(packed=pa.array(packed, pa.binary()), rare=rare_words)


def _assemble_token_ids(
    batch: pa.RecordBatch, common_ids: pa.Array, unknown_id: int
) -> pa.Array:
    """Assemble each text's token ids from its compressed word ids and its rare words' tokens."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(packed), np.uint8).reshape(4, -1)
        for packed in batch["packed"].to_pylist()
    ]
    word_indices = (
        np.frombuffer(np.hstack(byte_planes).tobytes("F"), "<u4").astype(np.int64) - 1
    )
    rare_ids = batch["rare"].flatten().cast(common_ids.type)
    word_indices[word_indices < 0] = len(common_ids) + np.arange(len(rare_ids))

    ids_by_word = pa.concat_arrays([common_ids, rare_ids]).take(word_indices)
    word_offsets = np.cumsum([0, *(planes.shape[1] for planes in byte_planes)])
    offsets = ids_by_word.offsets.to_numpy()[word_offsets]
    ids = ids_by_word.values.to_numpy()

    # Collapse consecutive unknown tokens within a text into one.
    unknown_positions = np.flatnonzero(ids == unknown_id)
    duplicate_positions = np.setdiff1d(
        unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
    )
    offsets = (offsets - np.searchsorted(duplicate_positions, offsets)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.delete(ids, duplicate_positions), mask=batch["is_null"]
    )


def _decode(lists: pa.Array, surfaces: pa.Array, opens_word: np.ndarray) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    is_valid = (ids >= 0) & (ids < len(surfaces))
    token_bytes = surfaces.take(ids * is_valid)
    data = memoryview(token_bytes.buffers()[2] or b"")
    sizes = pc.binary_length(token_bytes).to_numpy()
    offsets = np.append(0, np.cumsum(sizes))

    texts, stop = [], 0
    for n_tokens in pc.list_value_length(lists).to_pylist():
        start, stop = stop, stop + (n_tokens or 0)
        if n_tokens is None or not is_valid[start:stop].all():
            texts.append(None)
            continue
        # Strip the encoder's dummy prefix space from the first non-empty piece.
        first_nonempty = np.searchsorted(offsets, offsets[start], "right") - 1
        prefix_length = int(first_nonempty < stop and opens_word[ids[first_nonempty]])
        # Bytes separated by a control piece must not combine into one character.
        control_offsets = offsets[start:stop][sizes[start:stop] == 0]
        boundaries = [
            offsets[start] + prefix_length,
            *control_offsets[control_offsets > offsets[start]],
            offsets[stop],
        ]
        texts.append(
            "".join(_decode_utf8_lossy(data[lo:hi]) for lo, hi in pairwise(boundaries))
        )
    return pa.array(texts, pa.string())


def _decode_utf8_lossy(data: memoryview) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return str(data, "utf-8", "surrogateescape").translate(_ESCAPED_BYTES)
