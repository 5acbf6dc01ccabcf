"""A SentencePiece BPE tokenizer that encodes text with a prefix table.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is the BPE encoding of its own
text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Of all pieces that end at a given position,
exactly one is therefore compatible with the last piece of the preceding prefix. Storing that piece for every prefix
encodes a text in one pass, and the token ids are then recovered by backtracking.
"""

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from faremill.llm.batches import to_list_array, sizes_to_offsets

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
CACHED_SEGMENTS = 400_000
MAX_CACHED_SEGMENT_LENGTH = 48
CACHED_PAIRS = 400_000

# Protobuf field numbers and enum values used in the model file.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2

# During decoding, lone surrogates are placeholders for control pieces and for bytes above 127.
_CONTROL_MARK = "\ud800"
_BYTE_RUN = re.compile("[\udc80-\udcff]+")
_REPLACE_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


class PieceModel:
    """A parsed SentencePiece model: BPE with byte fallback and no normalisation other than whitespace escaping."""

    def __init__(self, content: bytes):
        fields = list(_fields(content))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec_field, b"")))
            for spec_field in (TRAINER, NORMALIZER)
        )
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        pieces = [
            (entry[PIECE_TEXT].decode(), entry.get(PIECE_KIND, NORMAL))
            for entry in entries
        ]
        _validate_model_support(trainer, normalizer, pieces)

        self._prefix = " " if normalizer.get(DUMMY_PREFIX, 1) else ""
        self._kinds = np.array([kind for _, kind in pieces])
        self._surfaces = np.array(
            [_get_surface_form(text, kind) for text, kind in pieces], object
        )
        self._byte_ids = {
            int(text[1:-1], 16): piece_id
            for piece_id, (text, kind) in enumerate(pieces)
            if kind == BYTE
        }
        self._scores: dict[str, float] = {}
        self._automaton = ahocorasick.Automaton()
        for piece_id in np.flatnonzero(self._kinds == NORMAL).tolist():
            text = self._surfaces[piece_id]
            (self._scores[text],) = struct.unpack(
                "<f", entries[piece_id].get(PIECE_SCORE, bytes(4))
            )
            self._automaton.add_word(text, (piece_id, len(text)))
        self._automaton.make_automaton()
        self._joinable = pd.Index(
            {ord(a) << 21 | ord(b) for text in self._scores for a, b in pairwise(text)}
        )
        self._compatible: dict[int, bool] = {}
        self._encode_cached = lru_cache(CACHED_SEGMENTS)(self._encode_by_table)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text. Duplicate segments are encoded only once."""
        segments, segment_offsets = self._segments(
            [self._prefix + text if text else "" for text in texts]
        )
        dict_encoded = segments.dictionary_encode()
        packed_ids = [
            (
                self._encode_cached(segment)
                if len(segment) <= MAX_CACHED_SEGMENT_LENGTH
                else self._encode_by_table(segment)
            )
            for segment in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        ids = to_list_array(np.frombuffer(b"".join(packed_ids), np.int32), sizes).take(
            dict_encoded.indices
        )
        token_offsets = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        return to_list_array(ids.flatten(), np.diff(token_offsets[segment_offsets]))

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, dropping control pieces and replacing each invalid UTF-8 byte with U+FFFD."""
        text = _BYTE_RUN.sub(
            _decode_bytes, "".join(self._surfaces[ids].tolist())
        ).replace(_CONTROL_MARK, "")
        first_kind = next((kind for kind in self._kinds[ids] if kind != CONTROL), None)
        return text.removeprefix(self._prefix) if first_kind == NORMAL else text

    def __len__(self) -> int:
        return len(self._kinds)

    def _segments(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split at character pairs that occur in no piece. Return the segments and each text's offset into them."""
        joined = "".join(texts).replace(SPACE, " ")
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        text_starts = sizes_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts))
        )
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._joinable.get_indexer(code_points[:-1] << 21 | code_points[1:]) < 0
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        utf8 = joined.encode() + b" "
        byte_offsets = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)[
            boundaries
        ]
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(utf8)
        )
        return segments, np.searchsorted(boundaries, text_starts)

    def _encode_by_table(self, segment: str) -> bytes:
        """Return a segment's token ids, packed as 32-bit integers."""
        pair_cache = self._compatible
        vocab_size = len(self._kinds)
        last_piece = [-1] * (len(segment) + 1)
        for end, (piece_id, length) in self._automaton.iter(segment):
            end += 1
            if last_piece[end] < 0:
                pair_key = last_piece[end - length] * vocab_size + piece_id
                is_compatible = pair_cache.get(pair_key)
                if is_compatible or is_compatible is None and self._test_pair(pair_key):
                    last_piece[end] = piece_id
        if last_piece[-1] < 0:
            ids = [self._byte_ids[byte] for byte in segment.encode()]
        else:
            ids, end = [], len(segment)
            while end:
                ids.append(last_piece[end])
                end -= len(self._surfaces[last_piece[end]])
            ids.reverse()
        return struct.pack(f"{len(ids)}i", *ids)

    def _test_pair(self, pair_key: int) -> bool:
        """Check whether BPE merges (highest score first, leftmost on ties) reproduce two pieces from their text."""
        pieces = [
            self._surfaces[piece_id]
            for piece_id in divmod(pair_key, len(self._kinds))
            if piece_id >= 0
        ]
        symbols = list("".join(pieces))
        scores = self._scores
        while merges := [
            (-scores[a + b], idx)
            for idx, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            _, idx = min(merges)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        if len(self._compatible) >= CACHED_PAIRS:
            self._compatible.clear()
        self._compatible[pair_key] = symbols == pieces
        return symbols == pieces


@lru_cache(1)
def load_model(content: bytes) -> PieceModel:
    """Parse a serialised model. Each Python worker caches the result across tasks."""
    return PieceModel(content)


def _validate_model_support(
    trainer: dict, normalizer: dict, pieces: list[tuple[str, int]]
) -> None:
    normal_pieces = {text for text, kind in pieces if kind == NORMAL}
    error_conditions = {
        "is not a BPE model": trainer.get(MODEL_TYPE) != BPE,
        "has no byte fallback": not trainer.get(BYTE_FALLBACK),
        "normalises text": normalizer.get(CHARACTER_MAP)
        or normalizer.get(SQUEEZE_SPACES, 1),
        "does not mark spaces before words": trainer.get(SPACE_AS_SUFFIX)
        or not normalizer.get(ESCAPE_SPACES, 1),
        "has user-defined or unused pieces": {kind for _, kind in pieces}
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "has pieces whose characters are not pieces": set("".join(normal_pieces))
        - normal_pieces,
    }
    if errors := [message for message, applies in error_conditions.items() if applies]:
        raise ValueError(f"unsupported SentencePiece model: it {' and '.join(errors)}")


def _get_surface_form(text: str, kind: int) -> str:
    if kind == BYTE:
        return bytes([int(text[1:-1], 16)]).decode(errors="surrogateescape")
    return {UNKNOWN: UNKNOWN_TEXT, CONTROL: _CONTROL_MARK}.get(
        kind, text.replace(SPACE, " ")
    )


def _decode_bytes(run: re.Match) -> str:
    return (
        run[0]
        .encode(errors="surrogateescape")
        .decode(errors="surrogateescape")
        .translate(_REPLACE_BYTES)
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
