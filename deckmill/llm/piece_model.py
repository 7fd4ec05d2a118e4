"""Load a SentencePiece model file and split texts into words that can be encoded independently.

All strings in this module use a space in place of the model's word boundary marker, U+2581.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "▁"
# Maximum word length in characters; the cost of lattice evaluation is quadratic in this.
MAX_WORD_LENGTH = 128

# Field numbers and enum values from sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE, _MARK_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_UNIGRAM, _BPE = 1, 2
_CHARACTER_MAP, _DUMMY_PREFIX, _TRIMS_SPACES = 2, 3, 4
# Appending this message to a model disables its character map, dummy prefix and trimming.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_PAIR_HASH_BITS = 22


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece unigram or BPE model.

    `pieces` maps the text of each normal piece to its id and score. `surfaces` holds the bytes
    that each id decodes to, and `byte_ids` is empty unless the model uses byte fallback.
    `only_prefixes` is true if normalization does nothing but prepend a space.
    """

    serialized: bytes
    is_bpe: bool
    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    unknown_id: int
    byte_ids: list[int]
    has_dummy_prefix: bool
    only_prefixes: bool

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a model from a file.

        Raises ValueError for unsupported model types and for user-defined or unused pieces.
        """
        serialized = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field, b"")))
            for field in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer_spec.get(_MARK_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models with leading word marks are supported"
            )

        pieces = {}
        surfaces = []
        byte_to_id = {}
        unknown_id = 0
        for piece in (
            dict(_iter_protobuf_fields(value))
            for field, value in fields
            if field == _PIECES
        ):
            text = piece[_TEXT].decode().replace(WORD_BOUNDARY_MARKER, " ")
            piece_type = piece.get(_KIND, _NORMAL)
            if piece_type == _NORMAL:
                pieces[text] = (
                    len(surfaces),
                    struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0],
                )
                surface = text.encode()
            elif piece_type == _BYTE:
                surface = bytes.fromhex(text[3:5])
                byte_to_id[surface] = len(surfaces)
            elif piece_type == _UNKNOWN:
                unknown_id = len(surfaces)
                surface = trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
            elif piece_type == _CONTROL:
                surface = b""
            else:
                raise ValueError(
                    f"user-defined and unused pieces are not supported: {text!r}"
                )
            surfaces.append(surface)
        byte_ids = [byte_to_id[byte] for byte in sorted(byte_to_id)]
        adds_prefix, trims_spaces = (
            bool(normalizer_spec.get(flag, 1))
            for flag in (_DUMMY_PREFIX, _TRIMS_SPACES)
        )
        return cls(
            serialized,
            is_bpe=model_type == _BPE,
            pieces=pieces,
            surfaces=surfaces,
            unknown_id=unknown_id,
            byte_ids=byte_ids,
            has_dummy_prefix=adds_prefix or trims_spaces,
            only_prefixes=adds_prefix
            and not trims_spaces
            and not normalizer_spec.get(_CHARACTER_MAP),
        )

    def splitter(self) -> WordSplitter:
        pair_hashes = [
            _hash_char_pairs(_code_points(text))
            for text in ["", *self.pieces]
            if len(text) != 1
        ]
        return WordSplitter(
            self.serialized, np.unique(np.concatenate(pair_hashes)), self.only_prefixes
        )


class WordSplitter:
    """Applies the model's normalization and splits texts at boundaries that no token can span.

    A split is safe between two characters that are never adjacent in any piece, so concatenating
    the tokens of the words gives exactly the tokens of the full text.
    """

    def __init__(self, serialized: bytes, pair_hashes: np.ndarray, only_prefixes: bool):
        self._serialized = serialized
        self._joined_slots = pair_hashes
        self._only_prefixes = only_prefixes
        self._processors: dict[bytes, SentencePieceProcessor] = {}

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into a list of words."""
        normalize = (
            _add_dummy_prefix if self._only_prefixes else self._processor().normalize
        )
        normalized = [
            normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        text_offsets = np.fromiter(
            accumulate(map(len, normalized), initial=0), np.int64
        )
        concatenated = "".join(normalized)

        can_split = np.ones(1 << _PAIR_HASH_BITS, bool)
        can_split[self._joined_slots] = False
        is_boundary = np.ones(len(concatenated) + 1, bool)
        is_boundary[1:-1] = can_split.take(_hash_char_pairs(_code_points(concatenated)))
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        for word_index in np.flatnonzero(np.diff(boundaries) > MAX_WORD_LENGTH):
            start, stop = boundaries[word_index : word_index + 2]
            is_boundary[start + self._token_ends(concatenated[start:stop])] = True

        data = concatenated.encode()
        is_char_start = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
        boundaries = np.flatnonzero(is_boundary)
        byte_offsets = np.flatnonzero(is_char_start)[boundaries].astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (byte_offsets, data))
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets).astype(np.int32), words
        )

    def _processor(self, overrides: bytes = b"") -> SentencePieceProcessor:
        if overrides not in self._processors:
            model_proto = self._serialized + overrides
            self._processors[overrides] = SentencePieceProcessor(
                model_proto=model_proto
            )
        return self._processors[overrides]

    def _token_ends(self, word: str) -> np.ndarray:
        """Return the token end offsets of an overlong word; splitting there preserves its tokens."""
        processor = self._processor(_NO_NORMALIZATION)

        def count_chars(piece: str) -> int:
            if processor.is_byte(processor.piece_to_id(piece)):
                return int(int(piece[3:5], 16) & 0xC0 != 0x80)
            return len(piece)

        return np.cumsum(
            [count_chars(piece) for piece in processor.encode(word, out_type=str)]
        )


def _add_dummy_prefix(text: str) -> str:
    return text and f" {text}"


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_char_pairs(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters. A collision only loses a potential split point."""
    hashes = (code_points[:-1] * np.uint32(0x10FFFF) + code_points[1:]) * np.uint32(
        0x9E3779B1
    )
    return hashes >> np.uint32(32 - _PAIR_HASH_BITS)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
