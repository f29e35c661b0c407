"""Sparse hashed text features, linear scoring helpers, and training set sampling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from quillrank.llm.arrays import lengths_to_bounds, concat_ranges, bounds_to_row_indices
from quillrank.llm.frames import text_or_empty

MAX_EXAMPLES = 30_000
_MAX_BROADCAST_LABELS = 1_000_000


class SparseRows(NamedTuple):
    """A CSR sparse matrix: row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def count(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> SparseRows:
        """Build a matrix counting the occurrences of each (row, column) pair."""
        packed_keys = np.sort(rows << 32 | columns)
        run_bounds = np.flatnonzero(np.diff(packed_keys, prepend=-1, append=-1))
        packed_keys = packed_keys[run_bounds[:-1]]
        bounds = np.searchsorted(packed_keys, np.arange(n_rows + 1) << 32)
        return cls(
            packed_keys.astype(np.int32), np.diff(run_bounds).astype(np.float32), bounds
        )

    @classmethod
    def stack(cls, matrices: list[SparseRows]) -> SparseRows:
        columns, values, bounds = zip(*matrices)
        return cls(
            np.concatenate(columns),
            np.concatenate(values),
            lengths_to_bounds(np.concatenate([*map(np.diff, bounds)])),
        )

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], lengths)
        return SparseRows(
            self.columns[indices], self.values[indices], lengths_to_bounds(lengths)
        )

    def sum_rows(self, entries: np.ndarray) -> np.ndarray:
        return np.bincount(
            bounds_to_row_indices(self.bounds), entries, len(self.bounds) - 1
        ).astype(float)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.sum_rows(weights[self.columns] * self.values)

    def scaled(self, factors: np.ndarray) -> np.ndarray:
        """Return the values, each multiplied by its row's factor."""
        return self.values * np.repeat(factors, np.diff(self.bounds))


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)


def is_held_out(folds: int = 5) -> Column:
    """Flag one in ``folds`` documents as held out, by the CRC-32 of ``doc_id`` as a string; null if the id is null."""
    return crc32(col("doc_id").cast("string")) % folds == 0


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text, label`` for at most ``max_examples`` of the documents in ``labels`` (``doc_id, label``).

    Sampling is deterministic, based on a hash of the id. Null labels and ids are dropped, an id with
    several labels takes the highest, and identical ``text, label`` rows are deduplicated.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    if max_examples <= _MAX_BROADCAST_LABELS:
        sampled_labels = broadcast(sampled_labels)
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(sampled_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
