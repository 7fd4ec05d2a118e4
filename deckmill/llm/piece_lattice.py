"""Segment words into SentencePiece tokens using a DataFrame-based lattice.

Each word is exploded into substrings up to the maximum piece length and equi-joined to the piece
table. The resulting edges are grouped by word, and `aggregate` runs the Viterbi algorithm on them.

A path is an array of integer steps, and the lexicographically smallest path is the best. For a
unigram model it starts with the total cost of its pieces. For a BPE model it is the sorted list of
merges that build its pieces: BPE greedily applies the best available merge, so its result is the
path with the smallest merge list, and the same aggregation yields exactly its tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmill.llm.expressions import let
from deckmill.llm.piece_model import PieceModel

# A step is packed as rank << 40 | offset in the word << 24 | payload. Token steps sort after all
# merges, and their payload is the token id.
_RANK, _PLACE = 1 << 40, 1 << 24
_TOKEN = 1 << 62
# Fixed-point unit for summing unigram scores as integers.
_COST_UNIT = 2.0**-32


class Lattice:
    """Segments words by joining their substrings against a model's piece table."""

    def __init__(self, spark: SparkSession, model: PieceModel):
        self._model = model
        steps = _merge_steps(model) if model.is_bpe else _cost_steps(model)
        paths = [
            [*prefix, _TOKEN + model.pieces[piece][0]]
            for piece, prefix in steps.items()
        ]
        table = pa.table({"piece": list(steps), "steps": paths})
        # Safe to broadcast: the table is bounded by the vocabulary size.
        self._pieces = F.broadcast(spark.createDataFrame(table))
        self._longest = max(map(len, steps))

    def segment(self, words: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replace the `word` column, whose values must be non-empty, with its token `ids`.

        `keys` must uniquely identify each row. No shuffle is needed if the input is partitioned by
        a subset of them. The `cargo` column is passed through unchanged.
        """
        unknown_steps = f"array({'' if self._model.is_bpe else '0, '}{_TOKEN + self._model.unknown_id})"
        edges = (
            words.withColumn("stop", F.expr("explode(sequence(1, length(word)))"))
            .withColumn(
                "size", F.expr(f"explode(sequence(1, least(stop, {self._longest})))")
            )
            .withColumn("piece", F.expr("substring(word, stop - size + 1, size)"))
            .join(self._pieces, "piece", "left")
            .filter("steps IS NOT NULL OR size = 1")
            .selectExpr(
                *keys,
                f"struct(stop * {self._longest} + size AS turn, size = 1 AS is_single,"
                f" stop - size AS start, bigint(stop - size) * {_PLACE} AS shift,"
                f" coalesce(steps, {unknown_steps}) AS steps) AS edge",
                "if(stop = 1, struct(word, cargo), NULL) AS once",
            )
        )
        lattices = edges.groupBy(*keys).agg(
            F.sort_array(F.collect_list("edge")).alias("edges"),
            F.first("once", ignorenulls=True).alias("once"),
        )
        return lattices.selectExpr(
            *keys, "once.cargo", f"{self._ids(self._best_path())} AS ids"
        )

    def _best_path(self) -> str:
        """Build SQL that reduces `edges`, sorted by end position and length, to the best path.

        The accumulator holds the best path to the current position and to each earlier one. The
        first edge ending at a new position is always the single-character edge.
        """
        if self._model.is_bpe:
            initial = "array()"
            shifted_steps = "transform(edge.steps, step -> step + edge.shift)"
            piece_path = (
                f"sort_array(concat(so_far.earlier[edge.start], {shifted_steps}))"
            )
            char_path = "array_append(so_far.best, edge.steps[0] + edge.shift)"
        else:
            initial = "array(0L)"
            # Put the latest token first to break cost ties in favour of the longest final piece.
            piece_path, char_path = (
                f"concat(array({path}[0] + edge.steps[0], edge.steps[1] + edge.shift),"
                f" slice({path}, 2, edge.start))"
                for path in ("so_far.earlier[edge.start]", "so_far.best")
            )
        return f"""aggregate(
            edges,
            cast(struct({initial}, array()) AS struct<best array<long>, earlier array<array<long>>>),
            (so_far, edge) -> if(
                edge.is_single,
                struct(
                    {char_path} AS best, array_append(so_far.earlier, so_far.best) AS earlier),
                struct(least(so_far.best, {piece_path}) AS best, so_far.earlier AS earlier)),
            so_far -> so_far.best)"""

    def _ids(self, path: str) -> str:
        """Build SQL for a path's token ids, with byte fallback if the model supports it."""
        tokens = f"sort_array(filter({path}, step -> step >= {_TOKEN}))"
        ids = f"transform(tokens, step -> int(step & {_PLACE - 1}))"
        if not self._model.byte_ids:
            return let(ids, tokens=tokens)
        character = (
            f"substring(once.word, int((tokens[n] - {_TOKEN}) DIV {_PLACE}) + 1, 1)"
        )
        byte_ids = f"array({', '.join(map(str, self._model.byte_ids))})"
        as_bytes = (
            f"transform(regexp_extract_all(hex({character}), '..', 0),"
            f" digits -> {byte_ids}[int(conv(digits, 16, 10))])"
        )
        unk_id = self._model.unknown_id
        fallback = f"flatten(transform(ids, (id, n) -> if(id = {unk_id}, {as_bytes}, array(id))))"
        return let(
            f"if(array_contains(ids, {unk_id}), {fallback}, ids)",
            tokens=tokens,
            ids=ids,
        )


def _cost_steps(model: PieceModel) -> dict[str, list[int]]:
    return {
        piece: [round(-score / _COST_UNIT)]
        for piece, (_, score) in model.pieces.items()
    }


def _merge_steps(model: PieceModel) -> dict[str, list[int]]:
    """Encode the merges that build each piece as steps, omitting pieces that BPE cannot reach."""
    scores = sorted({score for _, score in model.pieces.values()}, reverse=True)
    rank_by_score = {score: rank for rank, score in enumerate(scores)}
    ranks = {piece: rank_by_score[score] for piece, (_, score) in model.pieces.items()}
    merges_by_piece = {piece: _merges(piece, ranks) for piece in ranks}
    payloads = sorted(
        {merge[2:] for merges in merges_by_piece.values() for merge in merges}
    )
    payload_ids = {payload: i for i, payload in enumerate(payloads)}
    return {
        piece: [
            merge[0] * _RANK + merge[1] * _PLACE + payload_ids[merge[2:]]
            for merge in merges
        ]
        for piece, merges in merges_by_piece.items()
        if len(merges) == len(piece) - 1
    }


def _merges(piece: str, ranks: dict[str, int]) -> list[tuple[int, ...]]:
    """Return a key for each BPE merge within a piece; the keys sort in merge order.

    A key is the (rank, start, length) of the merged span. If a merge enables a higher-priority one,
    that merge is applied immediately, so its key is appended to the key of the enabling merge.
    """
    boundaries, keys = list(range(len(piece) + 1)), []
    while candidates := [
        (ranks[piece[start:stop]], start, stop - start)
        for start, stop in zip(boundaries, boundaries[2:])
        if piece[start:stop] in ranks
    ]:
        rank, start, length = key = min(candidates)
        del boundaries[boundaries.index(start) + 1]
        if keys and key < keys[-1]:
            key = (*keys[-1], rank, start - keys[-1][1], length)
        keys.append(key)
    return keys
