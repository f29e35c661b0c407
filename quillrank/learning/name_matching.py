"""Predict whether two names refer to the same person, using a model trained on curator-labeled pairs."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    get,
    levenshtein,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    try_element_at,
)

from quillrank.learning.logistic import LogisticModel, fit_logistic

_LATIN_LETTERS = "".join(map(chr, range(0xC0, 0x250)))
_BASE_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_LETTERS
)
_ACCENT_ENTITY = "&([a-z])(?:acute|grave|circ|uml|tilde|ring|cedil|slash|caron);"

# All features are symmetric in the two names.
_FEATURES = {
    "edit_share": "edits / greatest(length(letters_a), length(letters_b), 1)",
    "one_edit": "edits <= 1",
    "same_words": "array_sort(words_a) = array_sort(words_b)",
    "same_first": "first_a = first_b",
    "first_edits": "least(levenshtein(first_a, first_b), 3)",
    "initial_fits": "least(length(first_a), length(first_b)) = 1 AND left(first_a, 1) = left(first_b, 1)",
    "same_last": "last_a = last_b",
    "last_edits": "least(levenshtein(last_a, last_b), 3)",
    "middle_clash": "least(size(words_a), size(words_b)) > 2 AND left(get(words_a, 1), 1) <> left(get(words_b, 1), 1)",
    "extra_words": "least(abs(size(words_a) - size(words_b)), 2)",
    "number_differs": "number_a <> number_b",
    "number_clash": "number_a <> number_b AND number_a <> '' AND number_b <> ''",
    "only_number_differs": "number_a <> number_b AND edits = 0",
}
_DEFAULT_MODEL = LogisticModel(
    {**dict.fromkeys(_FEATURES, 0.0), "edit_share": -20.0}, intercept=3.0
)


def fit_name_matcher(labeled_pairs: DataFrame) -> LogisticModel:
    """Fit a model on ``name_a, name_b, same_person``. Conflicting labels are kept and offset each other."""
    examples = _with_features(labeled_pairs).selectExpr(
        "*", "same_person AS label", "1 AS weight"
    )
    return fit_logistic(examples, _DEFAULT_MODEL)


def score_name_pairs(pairs: DataFrame, model: LogisticModel) -> DataFrame:
    """Add the match probability ``score`` and the ``predicted`` label to ``pairs``."""
    scored = _with_features(pairs).select(
        *pairs.columns, model.probability().alias("score")
    )
    return scored.withColumn("predicted", col("score") >= 0.5)


def _normalize_words(name_col: str) -> Column:
    """Split a name into lowercase words, stripping accents (entities, precomposed letters or combining marks)."""
    normalized = translate(
        regexp_replace(lower(name_col), _ACCENT_ENTITY, "$1"),
        _LATIN_LETTERS,
        _BASE_LETTERS,
    )
    return regexp_extract_all(
        regexp_replace(normalized, r"&#?\w+;|\p{M}", ""), lit(r"\p{L}+"), 0
    )


def _with_features(pairs: DataFrame) -> DataFrame:
    for side in "ab":
        words = col(f"words_{side}")
        pairs = pairs.withColumn(
            f"words_{side}", _normalize_words(f"name_{side}")
        ).withColumns(
            {
                f"letters_{side}": array_join(words, ""),
                f"first_{side}": coalesce(get(words, 0), lit("")),
                f"last_{side}": coalesce(try_element_at(words, lit(-1)), lit("")),
                f"number_{side}": regexp_extract(f"name_{side}", r"\s([0-9]+)\s*$", 1),
            }
        )
    features = {
        name: expr(expression).cast("double") for name, expression in _FEATURES.items()
    }
    return pairs.withColumn("edits", levenshtein("letters_a", "letters_b")).withColumns(
        features
    )
