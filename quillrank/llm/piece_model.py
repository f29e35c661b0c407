"""Read the vocabulary of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np

# Piece types, the unigram model type and field numbers, as defined in the public sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM = 1
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_VARINT = 0
_FIXED_64 = 1
_LENGTH_DELIMITED = 2
_FIXED_32 = 5


class PieceModel(NamedTuple):
    """Pieces, log probabilities and types indexed by token id, and whether to prepend a space to each text."""

    pieces: list[str]
    scores: np.ndarray
    types: list[int]
    dummy_prefix: bool = True


def read_piece_model(path: str | Path) -> PieceModel:
    """Load a SentencePiece model from a local file. Raise ``ValueError`` if the model normalises text.

    Unigram models store log probabilities. Other model types only rank their pieces, so their
    log probabilities are derived from the ranks using Zipf's law.
    """
    fields = list(_fields(Path(path).read_bytes()))
    entries = [
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normalizer = (
        dict(_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    if normalizer.get(_CHARACTER_MAP) or normalizer.get(
        _REMOVE_EXTRA_WHITESPACES, True
    ):
        raise ValueError(f"{path} normalises text, so decoding could not restore it")
    types = [entry.get(_TYPE, NORMAL) for entry in entries]
    scores = np.array(
        [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries]
    )
    if trainer.get(_MODEL_TYPE, _UNIGRAM) != _UNIGRAM:
        is_normal = np.equal(types, NORMAL)
        weights = 1 / np.arange(1, is_normal.sum() + 1)
        scores[is_normal] = np.log(weights / weights.sum())
    pieces = [entry[_TEXT].decode() for entry in entries]
    return PieceModel(
        pieces, scores, types, bool(normalizer.get(_ADD_DUMMY_PREFIX, True))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == _LENGTH_DELIMITED
                else ({_FIXED_64: 8, _FIXED_32: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
