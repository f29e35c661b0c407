"""Score text toxicity with cumulative-link ordinal regression (McCullagh's proportional odds model).

A single weight vector maps a text's word and stem counts to a latent score, and ordered thresholds
map that score to a grade: ``P(grade > k) = sigmoid(score - thresholds[k])``. Grade 0 means clean.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, when

from quillrank.llm.arrays import from_lists, bounds_to_row_indices, to_lists
from quillrank.llm.features import (
    MAX_EXAMPLES,
    SparseRows,
    sample_labelled_documents,
    sigmoid,
)
from quillrank.llm.frames import make_arrow_udf, map_text_batches, text_or_empty
from quillrank.llm.words import split_terms
from quillrank.workspace import materialize, temporary_results

MAX_CUES = 20_000
# A term's count is halved when its expected count in clean texts of the same length equals this value.
_HALF_WEIGHT_AT = 1 / 32
_STEM_BYTE_LENGTHS = (5, 7)
_PREFILTER_BITS = 18
_TRAINING_STEPS = 400
_SCORE_SCHEMA = "severity double, grade int, toxic_probability double"


class Vocabulary(NamedTuple):
    """Sorted ``hashes`` of the selected terms (words and stems), with ``clean_rates`` per byte of clean text."""

    hashes: np.ndarray
    clean_rates: np.ndarray

    def features(self, texts: pa.Array) -> SparseRows:
        """Return ``log2(1 + count)`` features, discounting each term by its expected count in equally long clean text.

        This keeps a long text from scoring as toxic just by accumulating ambiguous words. A term that never
        occurs in clean text is not discounted at any length.
        """
        (rows, hashes), prefilter_mask = (
            _hash_words_and_stems(texts),
            (1 << _PREFILTER_BITS) - 1,
        )
        prefilter = np.zeros(prefilter_mask + 1, bool)
        prefilter[self.hashes & prefilter_mask] = True
        candidates = np.flatnonzero(prefilter[hashes & prefilter_mask])
        columns = np.searchsorted(self.hashes, hashes[candidates])
        in_vocabulary = self.hashes.take(columns, mode="clip") == hashes[candidates]
        counts = SparseRows.count(
            rows[candidates[in_vocabulary]], columns[in_vocabulary], len(texts)
        )
        lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        expected = (
            self.clean_rates[counts.columns]
            * lengths[bounds_to_row_indices(counts.bounds)]
        )
        return counts._replace(
            values=np.log2(
                1 + counts.values / (1 + expected / _HALF_WEIGHT_AT), dtype=np.float32
            )
        )


class TrainingSet(NamedTuple):
    """Sparse feature ``rows`` over the vocabulary ``cues``, labelled with ``grades``."""

    cues: Vocabulary
    rows: SparseRows
    grades: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    cues: Vocabulary
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and ``k``. A null or empty text has a latent score of 0."""
        return sigmoid(
            self.cues.features(texts).dot(self.weights)[:, None] - self.thresholds
        )


def build_training_set(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_CUES,
) -> TrainingSet:
    """Build sparse features for up to ``max_examples`` documents graded by ``labels`` (``doc_id, label``: 0, 1, ...).

    Spark counts all terms in the sample and selects up to ``max_features`` of them, those most significantly
    overrepresented in toxic texts. Only these features are collected to the driver.
    """
    with temporary_results(docs.sparkSession):
        sample = materialize(sample_labelled_documents(docs, labels, max_examples))
        vocab = _select_vocabulary(sample, max_features)
        schema = "label int, columns array<int>, values array<float>"
        table = map_text_batches(
            sample, partial(_extract_features, cues=vocab), schema
        ).toArrow()
    (columns, bounds), (values, _) = from_lists(table["columns"]), from_lists(
        table["values"]
    )
    return TrainingSet(
        vocab,
        SparseRows(columns, values, bounds),
        np.maximum(table["label"].to_numpy(), 0),
    )


def fit_severity(
    examples: TrainingSet, l1: float = 0.35, l2: float = 0.02
) -> SeverityModel:
    """Fit the ordinal model by maximum likelihood with an elastic-net penalty on the weights, using projected Adam.

    Weights are non-negative, so adding harmless text cannot cancel out a toxic term. One all-zero pseudo-example
    per grade keeps the thresholds finite and distinct when a grade is missing from the data. With an empty
    training set, the model classifies every text as clean.
    """
    max_grade = max(int(examples.grades.max(initial=0)), 1)
    zero_weights = np.zeros(len(examples.cues.hashes))
    grades = np.concatenate((examples.grades, [0], np.arange(max_grade + 1)))
    rows = examples.rows._replace(
        bounds=np.pad(examples.rows.bounds, (0, max_grade + 2), "edge")
    )
    grade_cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    # Parameter layout: the first threshold, the gaps between consecutive thresholds, then the weights.
    params = np.concatenate(
        (np.diff(np.log(grade_cdf / (1 - grade_cdf)), prepend=0), zero_weights)
    )
    lower_bounds = np.concatenate(
        ([-np.inf], np.full(max_grade - 1, 1e-3), zero_weights)
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        threshold_grad, weight_grad = ordinal_gradient(
            rows, grades, np.cumsum(params[:max_grade]), params[max_grade:]
        )
        gradient = np.concatenate(
            (
                np.cumsum(threshold_grad[::-1])[::-1],
                weight_grad + l1 + l2 * params[max_grade:],
            )
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        learning_rate = 0.3 * (1 - step / (_TRAINING_STEPS + 1))
        params = np.maximum(
            params - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8),
            lower_bounds,
        )
    nonzero = params[max_grade:] > 0
    vocab = Vocabulary(
        examples.cues.hashes[nonzero], examples.cues.clean_rates[nonzero]
    )
    return SeverityModel(
        vocab, params[max_grade:][nonzero], np.cumsum(params[:max_grade])
    )


def ordinal_gradient(
    rows: SparseRows, grades: np.ndarray, thresholds: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the thresholds and the weights."""
    scores = rows.dot(weights)
    cutpoints = np.concatenate(([-np.inf], thresholds, [np.inf]))
    lower_cdf = sigmoid(cutpoints[grades] - scores)
    upper_cdf = sigmoid(cutpoints[grades + 1] - scores)
    gap_term = 1 / np.expm1(np.minimum(np.diff(cutpoints), 700))[grades]
    cutpoint_grad = np.bincount(grades, lower_cdf + gap_term, len(cutpoints))
    cutpoint_grad += np.bincount(grades + 1, upper_cdf - 1 - gap_term, len(cutpoints))
    return cutpoint_grad[1:-1], np.bincount(
        rows.columns, rows.scaled(1 - lower_cdf - upper_cdf), len(weights)
    )


def grade_by_intensity(examples: TrainingSet, num_grades: int = 3) -> TrainingSet:
    """Derive ordinal grades from binary toxicity labels.

    Toxic texts are scored by a binary model, then split by score into ``num_grades`` quantile buckets,
    numbered from grade 1.
    """
    binarized = examples._replace(grades=np.minimum(examples.grades, 1))
    model = fit_severity(binarized)
    weights = np.zeros(len(examples.cues.hashes))
    weights[np.isin(examples.cues.hashes, model.cues.hashes)] = model.weights
    scores = examples.rows.dot(weights)
    sorted_toxic_scores = np.sort(scores[binarized.grades > 0])
    buckets = (
        np.searchsorted(sorted_toxic_scores, scores)
        * num_grades
        // max(len(sorted_toxic_scores), 1)
    )
    return examples._replace(grades=binarized.grades * (1 + buckets))


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median), ``toxic_probability`` and ``toxic`` to ``docs``.

    A null or empty text has no features, so it gets the model's minimum severity.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        exceedance = model.exceedance(texts)
        fields = (
            exceedance.sum(axis=1),
            (exceedance > 0.5).sum(axis=1, dtype=np.int32),
            exceedance[:, 0].copy(),
        )
        return pa.StructArray.from_arrays(
            fields, ["severity", "grade", "toxic_probability"]
        )

    scored = docs.withColumn(
        "severity", make_arrow_udf(score_batch, _SCORE_SCHEMA)(text_or_empty())
    )
    fields = {
        name: col("severity")[name]
        for name in ("severity", "grade", "toxic_probability")
    }
    return scored.withColumns({**fields, "toxic": fields["grade"] > 0})


def _select_vocabulary(sample: DataFrame, max_features: int) -> Vocabulary:
    """Select the top toxic terms whose G statistic is at least ``ln(num_texts)`` (Bayesian information criterion)."""
    totals = sample.selectExpr(
        "count(*)", "count_if(label > 0)", "sum(if(label > 0, 0, octet_length(text)))"
    )
    num_texts, num_toxic, clean_bytes = totals.first()
    if not 0 < num_toxic < num_texts:
        return Vocabulary(np.zeros(0, np.int64), np.zeros(0))
    counts = map_text_batches(
        sample,
        _count_words,
        "word bigint, texts bigint, graded bigint, clean_uses bigint",
    )
    counts = counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    doc_freq = col("texts")
    toxic_doc_freq = col("graded")
    g_statistic = 2 * (
        _log_likelihood(toxic_doc_freq, doc_freq)
        + _log_likelihood(num_toxic - toxic_doc_freq, num_texts - doc_freq)
        - _log_likelihood(lit(num_toxic), lit(num_texts))
    )
    top_terms = (
        counts.filter(
            (toxic_doc_freq * num_texts > doc_freq * num_toxic)
            & (g_statistic >= math.log(num_texts))
        )
        .orderBy(g_statistic.desc(), "word")
        .limit(max_features)
    )
    vocab_table = top_terms.select("word", "clean_uses").toArrow().sort_by("word")
    return Vocabulary(
        vocab_table["word"].to_numpy(),
        vocab_table["clean_uses"].to_numpy() / max(clean_bytes, 1),
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the maximum-likelihood estimate."""
    pos_term, neg_term = (
        when(n > 0, n * log(n / trials)).otherwise(0)
        for n in (successes, trials - successes)
    )
    return pos_term + neg_term


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each word and stem. Stems let word forms unseen in training match too."""
    words = split_terms(texts)
    forms = [words, *map(words.stems, _STEM_BYTE_LENGTHS)]
    rows, hashes = zip(
        *(
            (bounds_to_row_indices(form.bounds), form.hashes.view(np.int64))
            for form in forms
        )
    )
    return np.concatenate(rows), np.concatenate(hashes)


def _count_words(batch: pa.RecordBatch) -> list:
    """Return each term's hash, document frequency, toxic document frequency and total count in clean texts."""
    doc_terms = pa.table(list(_hash_words_and_stems(batch["text"])), ["row", "word"])
    doc_terms = doc_terms.group_by(["word", "row"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    term_hashes, term_indices = np.unique(
        doc_terms["word"].to_numpy(), return_inverse=True
    )
    is_toxic = batch["label"].to_numpy()[doc_terms["row"].to_numpy()] > 0
    count_weights = None, is_toxic, doc_terms["count_all"].to_numpy() * ~is_toxic
    return [
        term_hashes,
        *(
            np.bincount(term_indices, weights).astype(np.int64)
            for weights in count_weights
        ),
    ]


def _extract_features(batch: pa.RecordBatch, cues: Vocabulary) -> list:
    rows = cues.features(batch["text"])
    return [
        batch["label"],
        to_lists(rows.columns, rows.bounds),
        to_lists(rows.values, rows.bounds),
    ]
