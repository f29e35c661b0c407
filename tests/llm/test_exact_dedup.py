import pytest
from pyspark.sql.functions import length

from quillrank.llm import frames
from quillrank.llm.exact_dedup import exact_duplicates
from tests.llm.brute_force import exact_groups
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    build_corpus,
    random_sentence,
)
from tests.support.compare import assert_rows

DOCS = build_corpus(
    [random_sentence(i % 12) for i in range(20)]
    + ["hot"] * 15
    + ["hot ", "x" * 100_000, None]
)
RESULT = ("keep_id", "group_size", "kept")


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_keeps_one_row_per_distinct_text(spark, keep, pick):
    assert collect_by_id(
        exact_duplicates(make_documents_df(spark, DOCS), keep), *RESULT
    ) == exact_groups(DOCS, pick)


def test_handles_hash_collisions_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    result_df = exact_duplicates(
        make_documents_df(spark, DOCS), content_hash=lambda text: length(text) % 2
    )
    assert collect_by_id(result_df, *RESULT) == exact_groups(DOCS)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b"), (2, "c")]
    expected = [(1, 1, 4, True)] * 2 + [
        (2, 1, 4, False),
        (None, 1, 4, False),
        (None, None, 1, True),
        (2, 2, 1, True),
    ]
    assert_rows(
        exact_duplicates(make_documents_df(spark, rows), carry=["hash"]),
        [(*row, "extra") for row in expected],
    )


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError, match="keep"):
        exact_duplicates(make_documents_df(spark, []), "first")
