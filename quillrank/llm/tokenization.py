"""SentencePiece encoding and decoding, using the most likely segmentation under a unigram model (Kudo, 2018)."""

from __future__ import annotations

import re
from array import array
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quillrank.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    from_lists,
    concat_ranges,
    to_binary,
    to_lists,
)
from quillrank.llm.double_array import DoubleArrayTrie
from quillrank.llm.frames import make_arrow_udf, text_or_empty
from quillrank.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

# SentencePiece's whitespace marker, decoded text for an unknown id, and score penalty for an unknown character.
WHITESPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

_SPACE = ord(" ")
_NO_PIECE = -1
_MAX_VECTORIZED_STEPS = 128


class UnigramTokenizer(NamedTuple):
    """Vectorized unigram tokenizer that encodes and decodes whole Arrow columns.

    Whitespace markers in pieces are matched as literal spaces. A marker character in the input is therefore
    encoded as bytes, so with byte fallback every text round-trips losslessly.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    fallback_ids: np.ndarray
    surfaces: pa.Array
    marked: np.ndarray
    dummy_prefix: bool
    stays_within_words: bool

    @classmethod
    def of(cls, model: PieceModel) -> UnigramTokenizer:
        surfaces = [
            _decode_piece(piece, piece_type)
            for piece, piece_type in zip(model.pieces, model.types)
        ]
        vocab = {
            surfaces[piece_id]: piece_id
            for piece_id, piece_type in enumerate(model.types)
            if piece_type in (NORMAL, USER_DEFINED)
        }
        # Without byte pieces, an unknown character emits a single unknown id, at its first byte.
        fallback_ids = np.where(
            _is_utf8_start_byte(np.arange(256)), model.types.index(UNKNOWN), _NO_PIECE
        )
        for piece_id in np.flatnonzero(np.equal(model.types, BYTE)):
            fallback_ids[surfaces[piece_id][0]] = piece_id
        return cls(
            DoubleArrayTrie.build(vocab),
            np.append(model.scores, model.scores.min() - _UNKNOWN_PENALTY),
            fallback_ids.astype(np.int32),
            pa.array([*surfaces, UNKNOWN_TEXT.encode()], pa.large_binary()),
            np.array(
                [
                    *(piece.startswith(WHITESPACE_MARKER) for piece in model.pieces),
                    False,
                ]
            ),
            model.dummy_prefix,
            not any(re.search(b"[^ ] ", piece) for piece in vocab),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids (none for null or empty text). Each distinct word is segmented once per batch."""
        raw, bounds = from_binary(texts)
        data = np.frombuffer(raw, np.uint8)
        is_nonempty = np.diff(bounds) > 0
        if self.dummy_prefix:
            data = np.insert(data, bounds[:-1][is_nonempty], _SPACE)
            bounds = bounds + lengths_to_bounds(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.stays_within_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary(data, word_bounds).dictionary_encode()
        ids, id_bounds = from_lists(self._segment(words.dictionary).take(words.indices))
        return to_lists(ids, id_bounds[np.searchsorted(word_bounds, bounds)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. A null list decodes to an empty string.

        Control ids are skipped, null and unknown ids become ``UNKNOWN_TEXT``, and invalid UTF-8 becomes U+FFFD.
        """
        ids, bounds = from_lists(id_lists)
        unknown_id = len(self.surfaces) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, offsets = from_binary(self.surfaces.take(ids))
        starts = offsets[bounds[:-1]]
        stops = offsets[bounds[1:]]
        if self.dummy_prefix:
            is_nonempty = starts < stops
            starts[is_nonempty] += self.marked[
                ids[np.searchsorted(offsets, starts[is_nonempty], side="right") - 1]
            ]
        texts = (
            data[start:stop].decode(errors="replace")
            for start, stop in zip(starts.tolist(), stops.tolist())
        )
        return pa.array(texts, pa.string())

    def _segment(self, words: pa.Array) -> pa.ListArray:
        raw, bounds = from_binary(words)
        data = np.frombuffer(raw, np.uint8)
        starts, stops, piece_ids = self._lattice(data, bounds)
        path = _find_viterbi_path(starts, stops, self.scores[piece_ids], len(data))
        starts = starts[path]
        stops = stops[path]
        piece_ids = piece_ids[path]
        id_by_position = np.full(len(data), _NO_PIECE, np.int32)
        id_by_position[starts] = piece_ids
        fallback_positions = concat_ranges(
            starts[piece_ids == _NO_PIECE], (stops - starts)[piece_ids == _NO_PIECE]
        )
        id_by_position[fallback_positions] = self.fallback_ids[data[fallback_positions]]
        token_positions = np.flatnonzero(id_by_position != _NO_PIECE)
        return to_lists(
            id_by_position[token_positions], np.searchsorted(token_positions, bounds)
        )

    def _lattice(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``starts, stops, piece_ids`` for all matches, plus a fallback edge per out-of-vocabulary character."""
        remaining_bytes = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
        char_starts = np.flatnonzero(_is_utf8_start_byte(data))
        unmatched_lengths = np.zeros(len(data), np.int32)
        unmatched_lengths[char_starts] = np.diff(char_starts, append=len(data))
        edges = []
        for length, starts, piece_ids in self.trie.matches(data, remaining_bytes):
            edges.append((starts, starts + length, piece_ids))
            unmatched_lengths[starts[unmatched_lengths[starts] == length]] = 0
        starts = np.flatnonzero(unmatched_lengths)
        edges.append(
            (
                starts,
                starts + unmatched_lengths[starts],
                np.full(len(starts), _NO_PIECE),
            )
        )
        return tuple(np.concatenate(column, dtype=np.int32) for column in zip(*edges))


def encode_texts(docs: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns to ``docs``. A null or empty text has no tokens."""
    encoded = docs.withColumn(
        "token_ids", make_arrow_udf(tokenizer.encode, "array<int>")(text_or_empty())
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def decode_tokens(df: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Decode the ``token_ids`` column into a ``text`` column."""
    return df.withColumn(
        "text", make_arrow_udf(tokenizer.decode, "string")("token_ids")
    )


def encode_and_verify(docs: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Encode like :func:`encode_texts` and, in the same pass, add ``round_trip``: whether the ids decode to the text."""

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(tokenizer.decode(ids), texts)], ["ids", "restored"]
        )

    round_trip_udf = make_arrow_udf(
        encode_and_verify_batch, "ids array<int>, restored boolean"
    )
    encoded = docs.withColumn("token_ids", round_trip_udf(text_or_empty()))
    ids = col("token_ids")["ids"]
    is_lossless = col("token_ids")["restored"]
    return encoded.withColumns(
        {
            "token_ids": ids,
            "n_tokens": F.size(ids).cast("bigint"),
            "round_trip": is_lossless,
        }
    )


def _find_viterbi_path(
    starts: np.ndarray, stops: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indices, in no particular order, of the highest-scoring path from 0 to ``size``.

    Positions that no edge crosses split the lattice into independent segments, which all start from the
    score of position 0. Ties between paths to a position are broken in favor of the longest last edge.
    """
    n_crossing = np.cumsum(
        np.bincount(starts + 1, minlength=size + 1)
        - np.bincount(stops, minlength=size + 1)
    )
    split_points = np.flatnonzero(n_crossing == 0)
    depth = np.concatenate(
        (
            [0],
            concat_ranges(
                np.ones(len(split_points) - 1, np.int64), np.diff(split_points)
            ),
        )
    )
    origins = np.where(n_crossing[starts] == 0, 0, starts)
    backpointers = _compute_backpointers(
        origins, stops, scores, depth.astype(np.min_scalar_type(depth.max()))
    )

    path, positions = [], split_points[1:]
    for _ in range(_MAX_VECTORIZED_STEPS):
        path.append(backpointers[positions])
        positions = origins[path[-1]]
        positions = positions[positions > 0]
    remaining_edges = array("q")
    backpointers = memoryview(backpointers)
    origins = memoryview(origins)
    for position in positions.tolist():
        while position:
            remaining_edges.append(backpointers[position])
            position = origins[remaining_edges[-1]]
    return np.concatenate([*path, remaining_edges])


def _compute_backpointers(
    origins: np.ndarray, stops: np.ndarray, scores: np.ndarray, depth: np.ndarray
) -> np.ndarray:
    """Return the last edge of the best path to each position. ``depth`` is a position's offset within its segment.

    The pass is vectorized across segments, one byte per step. Rare, very long segments finish in a scalar loop.
    """
    edge_depths = depth[stops]
    order = np.argsort(edge_depths, kind="stable")
    step_bounds = lengths_to_bounds(
        np.bincount(edge_depths)[:_MAX_VECTORIZED_STEPS]
    ).tolist()
    best_scores = np.full(len(depth), -np.inf)
    backpointers = np.zeros(len(depth), np.int64)
    best_scores[0] = 0
    for step_start, step_stop in pairwise(step_bounds):
        edges = order[step_start:step_stop]
        targets = stops[edges]
        path_scores = best_scores[origins[edges]] + scores[edges]
        np.maximum.at(best_scores, targets, path_scores)
        is_best = path_scores == best_scores[targets]
        backpointers[targets[is_best]] = edges[is_best]

    origins, stops, scores, best_scores, backpointers_view = map(
        memoryview, (origins, stops, scores, best_scores, backpointers)
    )
    for edge in memoryview(order[step_bounds[-1] :]):
        stop = stops[edge]
        path_score = best_scores[origins[edge]] + scores[edge]
        if path_score >= best_scores[stop]:
            best_scores[stop], backpointers_view[stop] = path_score, edge
    return backpointers


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _decode_piece(piece: str, piece_type: int) -> bytes:
    if piece_type == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}
        .get(piece_type, piece.replace(WHITESPACE_MARKER, " "))
        .encode()
    )
