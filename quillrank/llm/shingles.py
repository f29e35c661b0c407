"""Executor-side word shingling: sketch documents and link the similar ones within each cell."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from quillrank.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    bounds_to_row_indices,
    iter_bounded_slices,
    to_lists,
)
from quillrank.llm.set_sketch import Banding, JointLikelihood, sketch_sets
from quillrank.llm.words import hash_skipgrams, split_words

_PAIRS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Similarity:
    """Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles reaches ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words forms a single shingle.
    ``miss_chance`` bounds the false negative rate of banding, and of the likelihood test, at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"invalid {self}")

    def banding(self) -> Banding:
        return Banding.for_threshold(self.threshold, self.miss_chance)

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        width = self.shingle_words
        return {
            b" ".join(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }

    def hashed_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ``hashes, bounds`` of each text's distinct shingles, sorted by hash within each text."""
        words = split_words(texts, lower_ascii=True)
        width = self.shingle_words
        hashes = hash_skipgrams(words.hashes, range(width))
        remaining_words = words.room()
        lengths = np.diff(words.bounds)
        short_text_starts = words.bounds[:-1][(lengths > 0) & (lengths < width)]
        hashes[short_text_starts] = 0
        for offset in range(width - 1):
            active = short_text_starts[remaining_words[short_text_starts] > offset]
            hashes[active] = mix64(
                hashes[active] * GOLDEN_GAMMA + words.hashes[active + offset]
            )
        remaining_words[short_text_starts] = width
        hashes = hashes[remaining_words >= width]
        bounds = lengths_to_bounds(np.maximum(lengths - width + 1, lengths > 0))
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = np.ones(len(hashes) + 1, bool)
        is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
        is_first_occurrence[bounds] = True
        distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
        return hashes[distinct_indices], np.searchsorted(distinct_indices, bounds)


def sketch_documents(batch: pa.RecordBatch, similarity: Similarity) -> list:
    """Return ``doc_id, n_shingles, digest, bands``, where ``digest`` is a 128-bit hash of the whole shingle set."""
    hashes, bounds = similarity.hashed_shingles(batch["text"])
    digests = [
        xxhash.xxh3_128_digest(hashes[start:stop].tobytes())
        for start, stop in pairwise(bounds.tolist())
    ]
    bands = similarity.banding().values(sketch_sets(hashes, bounds)).astype(np.int64)
    band_lists = to_lists(bands.reshape(-1), np.arange(len(bands) + 1) * bands.shape[1])
    return [batch["doc_id"], np.diff(bounds), digests, band_lists]


def list_holders(batch: pa.RecordBatch, similarity: Similarity) -> list:
    """Build a batch's inverted index: each shingle, its min and max ``label``, and its ``is_stray`` document ids."""
    hashes, bounds = similarity.hashed_shingles(batch["text"])
    order = np.argsort(hashes)
    rows, (shingles, starts) = bounds_to_row_indices(bounds)[order], np.unique(
        hashes[order], return_index=True
    )
    labels = batch["label"].to_numpy()[rows]
    stray_indices = np.flatnonzero(
        batch["is_stray"].to_numpy(zero_copy_only=False)[rows]
    )
    postings = to_lists(
        batch["doc_id"].to_numpy()[rows[stray_indices]],
        np.searchsorted(stray_indices, np.append(starts, len(rows))),
    )
    return [
        shingles.view(np.int64),
        np.minimum.reduceat(labels, starts),
        np.maximum.reduceat(labels, starts),
        postings,
    ]


def link_cells(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield ``node, parent`` edges between labels that span the connected components of each cell's similar pairs.

    Input rows are ``cell, label, is_target, is_seeker, text``, sorted by cell with targets first. Each probe row
    (``is_seeker``) is compared with the preceding targets, unless the two share a label or are already connected.
    """
    for cell_batch in _rebatch_by_cell(batches):
        nodes, parents = _link_similar_rows(cell_batch, similarity)
        yield pa.record_batch({"node": nodes, "parent": parents})


def _link_similar_rows(
    batch: pa.RecordBatch, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    texts = batch["text"]
    banding = similarity.banding()
    hashes, bounds = similarity.hashed_shingles(texts)
    sketches = sketch_sets(hashes, bounds)
    sizes = np.diff(bounds)
    bands = banding.values(sketches)
    labels, nodes = np.unique(batch["label"].to_numpy(), return_inverse=True)
    union_find = _UnionFind(len(labels))
    numerator, denominator = Fraction(str(similarity.threshold)).as_integer_ratio()

    @cache
    def get_shingles(row: int) -> set[bytes]:
        return similarity.shingles(texts[row].as_buffer().to_pybytes())

    for left, right in _iter_pair_batches(batch):
        roots = union_find.roots()[nodes]
        left, right = _filter_pairs(roots[left] != roots[right], left, right)
        left, right = _filter_pairs(
            (bands[left] == bands[right]).sum(axis=1) >= banding.quorum, left, right
        )
        if not len(left):
            continue
        likelihood = JointLikelihood.of(
            sketches[left], sketches[right], sizes[left], sizes[right]
        )
        left, right = _filter_pairs(
            likelihood.may_reach(similarity.threshold, similarity.miss_chance),
            left,
            right,
        )
        for a, b in zip(left.tolist(), right.tolist()):
            if union_find.root(nodes[a]) != union_find.root(nodes[b]):
                n_shared = len(get_shingles(a) & get_shingles(b))
                if denominator * n_shared >= numerator * (
                    len(get_shingles(a)) + len(get_shingles(b)) - n_shared
                ):
                    union_find.join(nodes[a], nodes[b])
    parents = labels[union_find.roots()]
    return _filter_pairs(parents != labels, labels, parents)


def _iter_pair_batches(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs: all probe rows with their cell's first target, then with growing chunks of the rest."""
    bounds = _cell_bounds(batch)
    is_target, is_probe = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("is_target", "is_seeker")
    )
    cell_starts = np.repeat(bounds[:-1], np.diff(bounds))
    targets_before = lengths_to_bounds(is_target)
    n_candidates = (targets_before[:-1] - targets_before[cell_starts]) * is_probe
    offset = 0
    while len(probe_rows := np.flatnonzero(n_candidates > offset)):
        chunk_size = max(1, min(3 * offset, _PAIRS_PER_BATCH // len(probe_rows)))
        counts = np.minimum(n_candidates[probe_rows] - offset, chunk_size)
        yield concat_ranges(cell_starts[probe_rows] + offset, counts), np.repeat(
            probe_rows, counts
        )
        offset += chunk_size


def _cell_bounds(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([field.to_numpy() for field in batch["cell"].flatten()])
    return np.concatenate(
        (
            [0],
            np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1,
            [len(batch)],
        )
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into small batches without splitting a cell across batches."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        cell_starts = _cell_bounds(rows)[:-1]
        slice_starts = [
            text_slice.start for text_slice in iter_bounded_slices(rows["text"])
        ]
        split_points = np.unique(
            cell_starts[np.searchsorted(cell_starts, slice_starts, side="right") - 1]
        ).tolist()
        for start, stop in pairwise(split_points):
            yield rows[start:stop]
        remainder = rows[split_points[-1] :]
    if remainder:
        yield remainder


def _filter_pairs(
    mask: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return left[mask], right[mask]


class _UnionFind:
    """Disjoint sets of ``0 .. size - 1``, each rooted at its smallest member."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def root(self, node: int) -> int:
        parents = self._parents
        while (parent := parents[node]) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.root(a), self.root(b)))
        self._parents[high] = low

    def roots(self) -> np.ndarray:
        while not np.array_equal(
            grandparents := self._parents[self._parents], self._parents
        ):
            self._parents = grandparents
        return self._parents
