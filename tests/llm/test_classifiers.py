"""Tests for the quality and toxicity classifiers. The low-quality text and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quillrank.llm.features import SparseRows, sample_labelled_documents, sigmoid
from quillrank.llm.quality import (
    Ftrl,
    NgramFeatures,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from quillrank.llm.toxicity import (
    Vocabulary,
    TrainingSet,
    fit_severity,
    build_training_set,
    ordinal_gradient,
    score_toxicity,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
)

INSULTS = ["gribbler", "snotwing", "mudlump"]
JUNK_GENERATORS = [
    " | ".join,
    "!! ".join,
    lambda words: " ".join(word for word in words[:6] for _ in range(7)),
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def sparse_rows_from_dense(matrix):
    n_rows, n_cols = matrix.shape
    return SparseRows(
        np.tile(np.arange(n_cols), n_rows),
        matrix.reshape(-1),
        np.arange(n_rows + 1) * n_cols,
    )


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(1)
    optimizer = Ftrl(alpha=0.5, beta=1.0, l1=0.4, l2=0.1, epochs=1, batch_size=1)
    inputs = rng.normal(size=(200, 4))
    targets = inputs[:, 0] > inputs[:, 1]
    z, n = np.zeros(5), np.zeros(5)

    def compute_weights():
        return np.where(
            abs(z) <= 0.4, 0, -(z - np.sign(z) * 0.4) / ((1.0 + np.sqrt(n)) / 0.5 + 0.1)
        )

    for row in np.random.default_rng(0).permutation(200):
        x = np.append(inputs[row], 1)
        w = compute_weights()
        g = (sigmoid(x @ w) - targets[row]) * x
        z, n = z + g - (np.sqrt(n + g**2) - np.sqrt(n)) / 0.5 * w, n + g**2
    assert optimizer.fit(sparse_rows_from_dense(inputs), targets, 4) == pytest.approx(
        compute_weights()
    )


def test_features_are_independent_of_other_rows_in_batch():
    texts = ["b a", "a a b!", None, "! c"]
    batch_features = NgramFeatures().of(pa.array(texts))
    for row, text in enumerate(texts):
        row_features = NgramFeatures().of(pa.array([text], pa.string()))
        assert all(
            map(np.array_equal, batch_features.take(np.array([row])), row_features)
        )
    assert batch_features.sum_rows(batch_features.values**2) == pytest.approx(
        [1, 1, 0, 1]
    )


def test_quality_model_generalizes_and_scores_edge_cases(spark):
    docs = {
        i: (JUNK_GENERATORS[i % 3] if i % 4 == 0 else " ".join)(random_words(i, 40))
        for i in range(400)
    }
    labels = [(i, int(i % 4 > 0)) for i in range(300)] + [
        (0, None),
        (None, 1),
        (1, 1),
        (9999, 0),
    ]
    docs_df = make_documents_df(spark, docs | dict(enumerate(EDGE_CASE_TEXTS, 1000)))
    model = fit_quality(docs_df, make_labels_df(spark, labels))
    scored = collect_by_id(score_quality(docs_df, model), "score", "predicted")
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for score, predicted in scored.values()
    )
    assert all(scored[i][1] == (i % 4 > 0) for i in range(300, 400))
    assert scored[1000][0] == scored[1001][0] == pytest.approx(sigmoid(model.intercept))
    filtered_df = drop_low_quality(docs_df, model)
    assert collect_by_id(filtered_df, "score") == {
        doc_id: "extra" for doc_id, (_, predicted) in scored.items() if predicted
    }


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, [(i, f"text {i}") for i in range(100)] * 2)
    labels_df = make_labels_df(spark, ((i, i % 2) for i in range(100)))
    first, second = (
        sorted(sample_labelled_documents(docs_df, df, 30).collect())
        for df in (labels_df, labels_df.repartition(3))
    )
    assert first == second and len(first) == 30


def test_ordinal_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    inputs = rng.random((50, 2))
    grades = rng.integers(4, size=50)
    point = np.array([-1.0, 0.2, 1.5, 0.7, -0.3])

    def loss(parameters):
        edges = np.concatenate(([-np.inf], parameters[:3], [np.inf]))
        scores = inputs @ parameters[3:]
        return -np.log(
            sigmoid(edges[grades + 1] - scores) - sigmoid(edges[grades] - scores)
        ).sum()

    numeric = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in np.eye(5) * 1e-6
    ]
    analytic = np.concatenate(
        ordinal_gradient(sparse_rows_from_dense(inputs), grades, point[:3], point[3:])
    )
    assert analytic == pytest.approx(numeric, rel=1e-5)


def test_fit_severity_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(3)
    weights = np.array([2.0, 0.7])
    thresholds = np.array([1.0, 2.5, 4.0])
    inputs = rng.integers(3, size=(20_000, 2)).astype(float)
    grades = np.searchsorted(
        thresholds, inputs @ weights + rng.logistic(size=len(inputs))
    )
    model = fit_severity(
        TrainingSet(
            Vocabulary(np.arange(2), np.zeros(2)),
            sparse_rows_from_dense(inputs),
            grades,
        )
    )
    assert (model.weights, model.thresholds) == (
        pytest.approx(weights, abs=0.1),
        pytest.approx(thresholds, abs=0.1),
    )


def test_severity_matches_held_out_grades(spark):
    rng = random.Random(4)
    grades = {i: max(i % 7 - 3, 0) for i in range(700)}
    insults_by_id = {
        i: rng.choices(INSULTS, k=3**grade - 1) for i, grade in grades.items()
    }
    docs = {
        i: " ".join(random_words(i, 30) + words) for i, words in insults_by_id.items()
    }
    long_toxic_text = " ".join(
        [*random_words("long", 50_000), "Gribbler!", "SNOTWING", "mudlumps"]
    )
    docs_df = make_documents_df(
        spark, docs | dict(enumerate([long_toxic_text, *EDGE_CASE_TEXTS], 999))
    )
    labels_df = make_labels_df(spark, list(grades.items())[:500])
    model = fit_severity(
        build_training_set(docs_df, labels_df.withColumn("text", labels_df["doc_id"]))
    )
    scored = collect_by_id(score_toxicity(docs_df, model), "severity", "grade", "toxic")
    assert np.mean([abs(scored[i][0] - grades[i]) for i in range(500, 700)]) < 0.1
    assert np.mean([scored[i][1] == grades[i] for i in range(500, 700)]) > 0.95
    assert [scored[i][2] for i in range(999, 1000 + len(EDGE_CASE_TEXTS))] == [True] + [
        False
    ] * len(EDGE_CASE_TEXTS)


def test_ambiguous_word_is_toxic_only_above_baseline_frequency(spark):
    def make_text(seed, length, occurrences):
        return " ".join(random_words(seed, length) + ["weasel"] * occurrences)

    clean = {i: make_text(i, 300, i % 5 == 0) for i in range(200)}
    abusive = {i: make_text(i, 20, 3) for i in range(200, 260)}
    docs_df = make_documents_df(
        spark,
        clean
        | abusive
        | {998: make_text("rant", 20, 3), 999: make_text("field guide", 30_000, 20)},
    )
    labels_df = make_labels_df(spark, [(i, int(i in abusive)) for i in clean | abusive])
    scored = collect_by_id(
        score_toxicity(docs_df, fit_severity(build_training_set(docs_df, labels_df))),
        "toxic",
    )
    assert (scored[998], scored[999]) == (True, False)


@pytest.mark.parametrize("known", [[], [(1, 0)]])
def test_models_handle_empty_or_single_class_labels(spark, known):
    docs_df = make_documents_df(
        spark, [(1, "some text"), (1, "some text"), (None, "more")]
    )
    toxicity = score_toxicity(
        docs_df, fit_severity(build_training_set(docs_df, make_labels_df(spark, known)))
    )
    assert [row.toxic for row in toxicity.collect()] == [False] * 3
    quality = score_quality(docs_df, fit_quality(docs_df, make_labels_df(spark, known)))
    assert all(
        row.score < 0.5 if known else row.score == 0.5 for row in quality.collect()
    )
