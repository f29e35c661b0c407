"""Tokenize a batch of texts and hash the tokens, without creating a Python object per token."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quillrank.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
)

_SPACE, _LETTER, _MARK = range(3)
_SPACES = string.whitespace.encode()
_MARKS = string.punctuation.encode()
_WHITESPACE_TABLE = bytes(_SPACE if byte in _SPACES else _LETTER for byte in range(256))
_BYTE_CLASS_TABLE = bytes(
    _MARK if byte in _MARKS else byte_class
    for byte, byte_class in enumerate(_WHITESPACE_TABLE)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Latin-1 symbols, general punctuation and CJK punctuation in UTF-8: (lead byte, min and max second byte, length).
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0xA0, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)


class TokenizedTexts(NamedTuple):
    """Token ``j`` is ``data[starts[j]:stops[j]]``; text ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def room(self) -> np.ndarray:
        """Return, for each token, the number of tokens remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.hashes)
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def stems(self, length: int) -> TokenizedTexts:
        """Truncate tokens to ``length`` bytes, dropping shorter ones. Stem hashes differ from whole-token hashes."""
        indices = np.flatnonzero(self.stops - self.starts >= length)
        starts = self.starts[indices]
        hashes = ~_hash_bytes(self.data, starts, np.full(len(indices), length))
        return TokenizedTexts(
            self.data,
            starts,
            starts + length,
            hashes,
            np.searchsorted(indices, self.bounds),
        )


def split_words(texts: pa.Array, lower_ascii: bool = False) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    data, bounds = from_binary(texts)
    byte_classes = np.frombuffer(data.translate(_WHITESPACE_TABLE), np.uint8)
    return _runs(data.lower() if lower_ascii else data, bounds, byte_classes)


def split_terms(texts: pa.Array, keep_punctuation: bool = False) -> TokenizedTexts:
    """Split texts into lowercase words. Punctuation runs are dropped, or become tokens if ``keep_punctuation``."""
    data, bounds = from_binary(pc.utf8_lower(texts))
    raw = np.frombuffer(data, np.uint8)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8).copy()
    for lead_byte, low, high, length in _MULTIBYTE_PUNCTUATION:
        offsets = np.flatnonzero(raw == lead_byte)
        offsets = offsets[(raw[offsets + 1] >= low) & (raw[offsets + 1] <= high)]
        byte_classes[offsets[:, None] + np.arange(length)] = _MARK
    return _runs(
        data, bounds, byte_classes if keep_punctuation else byte_classes == _LETTER
    )


def hash_skipgrams(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the skip-gram of tokens at ``offsets`` from each position. Skip-grams can cross text boundaries."""
    padded = np.concatenate((hashes, np.zeros(max(offsets), np.uint64)))
    combined = np.full(
        len(hashes), sum(1 << offset % 59 for offset in offsets), np.uint64
    )
    for offset in offsets:
        combined *= GOLDEN_GAMMA
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def _runs(data: bytes, bounds: np.ndarray, byte_classes: np.ndarray) -> TokenizedTexts:
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[run_bounds[:-1]] != _SPACE)
    starts = run_bounds[token_runs]
    stops = run_bounds[token_runs + 1]
    return TokenizedTexts(
        data,
        starts,
        stops,
        _hash_bytes(data, starts, stops - starts),
        np.searchsorted(starts, bounds),
    )


def _hash_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash tokens in 8-byte chunks: the first chunk of every token, then the remaining chunks of longer tokens."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_tokens = np.flatnonzero(lengths > 8)
    counts = (lengths[long_tokens] - 1) // 8
    token_indices = np.repeat(long_tokens, counts)
    offsets = 8 * concat_ranges(np.ones_like(counts), counts)
    tail = (
        chunks[starts[token_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[token_indices] - offsets, 8)]
    )
    hashes[long_tokens] += np.add.reduceat(
        mix64(mix64(tail) + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_bounds(counts)[:-1],
    )
    return mix64(hashes)
