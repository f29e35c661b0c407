"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from quillrank.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_to_row_indices,
    iter_bounded_slices,
)
from quillrank.llm.features import (
    MAX_EXAMPLES,
    SparseRows,
    sample_labelled_documents,
    sigmoid,
)
from quillrank.llm.frames import make_arrow_udf, text_or_empty
from quillrank.llm.words import hash_skipgrams, split_terms
from quillrank.workspace import materialize, temporary_results

THRESHOLD = 0.3
_EXAMPLES_PER_SHARD = 2_500
_REPEATED_WORD_HASH = GOLDEN_GAMMA


@dataclass(frozen=True)
class NgramFeatures:
    """Word n-grams of up to ``max_words`` words, hashed into ``2 ** bits`` buckets.

    Punctuation sequences count as words, and a word that repeats the previous one is replaced by a shared
    sentinel token. Values are square roots of relative frequencies, so feature vectors have unit L2 norm.
    """

    max_words: int = 2
    bits: int = 20

    def of(self, texts: pa.Array) -> SparseRows:
        words = split_terms(texts, keep_punctuation=True)
        n_remaining = words.room()
        rows = bounds_to_row_indices(words.bounds)
        terms = words.hashes.copy()
        terms[1:][
            (words.hashes[1:] == words.hashes[:-1]) & (n_remaining[:-1] > 1)
        ] = _REPEATED_WORD_HASH
        ngram_sizes = range(1, self.max_words + 1)
        hashes = np.concatenate(
            [hash_skipgrams(terms, range(n))[n_remaining >= n] for n in ngram_sizes]
        )
        buckets = (hashes >> np.uint64(64 - self.bits)).view(np.int64)
        counts = SparseRows.count(
            np.concatenate([rows[n_remaining >= n] for n in ngram_sizes]),
            buckets,
            len(texts),
        )
        frequencies = counts.scaled(1 / np.maximum(counts.sum_rows(counts.values), 1))
        return counts._replace(values=np.sqrt(frequencies, dtype=np.float32))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.001
    epochs: int = 4
    batch_size: int = 8

    def fit(self, rows: SparseRows, labels: np.ndarray, n_features: int) -> np.ndarray:
        """Fit the model and return ``n_features`` weights followed by the intercept."""
        z = np.zeros(n_features + 1)
        grad_sq_sums = np.zeros(n_features + 1)
        shuffle = np.random.default_rng(0).permutation
        for _ in range(self.epochs):
            for batch_indices in np.array_split(
                shuffle(len(labels)), math.ceil(len(labels) / self.batch_size)
            ):
                batch = rows.take(batch_indices)
                active_features, local_indices = np.unique(
                    np.append(batch.columns, n_features), return_inverse=True
                )
                batch = batch._replace(columns=local_indices[:-1])
                old_sq_sums = grad_sq_sums[active_features]
                weights = self._leader(z[active_features], old_sq_sums)
                errors = (
                    sigmoid(batch.dot(weights) + weights[-1]) - labels[batch_indices]
                )
                gradient = np.bincount(
                    local_indices, np.append(batch.scaled(errors), errors.sum())
                )
                grad_sq_sums[active_features] = new_sq_sums = old_sq_sums + gradient**2
                z[active_features] += (
                    gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / self.alpha
                    * weights
                )
        return self._leader(z, grad_sq_sums)

    def _leader(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality. Null or empty texts use only the intercept."""
        return sigmoid(self.features.of(texts).dot(self.weights) + self.intercept)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    optimiser: Ftrl = Ftrl(),
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train on at most ``max_examples`` documents using ``labels`` (``doc_id, label``; 1 is high quality).

    Shards of a few thousand examples are trained in parallel, and their weights are averaged.
    With no training examples, every text scores 0.5.
    """
    n_features = 1 << features.bits

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
        texts = shard["text"].combine_chunks()
        rows = SparseRows.stack(
            [
                features.of(texts[batch_slice])
                for batch_slice in iter_bounded_slices(texts)
            ]
        )
        weights = optimiser.fit(rows, shard["label"].to_numpy() > 0, n_features)
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    with temporary_results(docs.sparkSession):
        examples = materialize(sample_labelled_documents(docs, labels, max_examples))
        n_shards = max(1, math.ceil(examples.count() / _EXAMPLES_PER_SHARD))
        avg_weights = (
            examples.withColumn("shard", pmod(xxhash64("text"), n_shards))
            .repartition(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(fit_shard, "feature bigint, weight double")
            .groupBy("feature")
            .agg(F.sum("weight") / n_shards)
            .toArrow()
        )
    weights = np.zeros(n_features + 1, np.float32)
    weights[avg_weights[0].to_numpy()] = avg_weights[1].to_numpy()
    return QualityModel(features, weights[:-1], float(weights[-1]))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (between 0 and 1) and ``predicted`` (1 if ``score >= threshold``, else 0) to ``docs``."""
    scored = docs.withColumn("score", _build_score_column(docs, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose quality score is at least ``threshold``."""
    return docs.filter(_build_score_column(docs, model) >= threshold)


def _build_score_column(docs: DataFrame, model: QualityModel) -> Column:
    features = model.features
    intercept = model.intercept
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            QualityModel(features, broadcast_weights.value, intercept).predict(texts)
        )

    return make_arrow_udf(quality_score, "double")(text_or_empty())
